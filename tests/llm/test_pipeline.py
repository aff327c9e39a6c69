"""The corpus pipeline: each stage acts on what the one before kept."""

from pyspark.sql import functions as F

import corpus_pipeline as p
from meshlens.llm import language_id
from meshlens.llm.common import documents
from meshlens.sources.tables import read_table


def test_stages(spark, small):
    docs = documents(spark, small, *p.COLUMNS)
    left = [docs.count()]
    for name, stage in p.STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        assert docs.columns == p.COLUMNS
        left.append(docs.count())
    assert left[0] >= left[1] == left[2] > left[3] > left[4] > 0
    assert p.run(spark, small).select("doc_id").count() == left[4]


def test_odd_rows(spark, small):
    # Made-up rows: nulls in every column, no letters, a repeated row, an empty table.
    rows = [(1, "some words of no meaning here", "en", "a", 29), (1, "some words of no meaning here", "en", "a", 29), (2, None, "en", "a", 0),
            (None, "words without an id at all", None, None, None), (4, "12 34", None, "b", 5), (5, "", "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for left, frame in ((2, docs), (0, docs.limit(0))):
        for name, stage in p.STAGES:
            frame = stage(spark, frame, small).checkpoint()
        assert frame.count() == left


def test_null_and_repeated_ids(spark, small):
    # Made-up rows: copies without an id, a repeated row, one id with two texts, and benchmark items in rows without an id.
    leak, other = (r.text for r in read_table(spark, small, "benchmark").filter("length(text) > 80").orderBy("item_id").limit(2).collect())
    copied, own = "one text that stands here in three rows", "another text that has an id of its own"
    rows = [(None, copied), (7, copied), (3, copied), (None, own), (None, own), (5, f"so they asked: {leak}"), (5, "a clean text under the same id"),
            (None, f"and again: {other} was the question")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = p.drop_near_duplicates(spark, docs, small).checkpoint()
    assert {(r.doc_id, r.text) for r in left.collect()} == {(3, copied), (None, own), *rows[5:]}
    assert left.count() == 5
    left = p.drop_benchmark_leaks(spark, docs, small)
    assert sorted((r.text for r in left.collect())) == sorted(t for _, t in rows if leak not in t and other not in t)


def test_unknown_language_is_rejected(spark, small, monkeypatch):
    # Made-up rows; the answer of the language operator is made up too.
    docs = spark.createDataFrame([(1, "known words", None, "a", 11), (2, "labelled words", "de", "a", 14), (3, "odd words", "en", "a", 9)], "doc_id long, text string, lang string, source string, n_chars long")
    answer = lambda model, text: F.struct(F.when(text.startswith("odd"), "und").otherwise("en").alias("lang"), F.lit(1.0).alias("score"))
    monkeypatch.setattr(language_id, "identify", answer)
    assert {(r.doc_id, r.lang) for r in p.keep_known_languages(spark, docs, small).collect()} == {(1, "en"), (2, "de")}
    monkeypatch.undo()
    # Nothing to learn from: texts with letters stay.
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert p.keep_known_languages(spark, bare, small).count() == 3
