"""From raw documents to token ids, in five stages.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.llm import bpe, decontamination, language_id, line_dedup, near_dedup
from meshlens.llm.common import documents, saved
from meshlens.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAK_BYTES = 20


def numbered(docs: DataFrame) -> DataFrame:
    """The rows, saved with a number of their own (``row``), since a doc_id may be
    null or stand in several rows."""
    return saved(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents without a language: those without text or any letter.
    ``lang`` stays as labelled; where it is null it becomes the predicted one."""
    model = language_id.fit(docs)
    # A generated column keeps the filter behind the network, which would otherwise read every text twice.
    found = docs.select(*COLUMNS, F.inline(F.array(language_id.identify(model, F.col("text")))).alias("found", "score"))
    known = F.when(F.col("found") != language_id.UNKNOWN, F.col("found"))
    # Without any label to learn from, texts are unknown with score 0, which is no reason to reject them.
    found = found.filter(known.isNotNull() | (F.col("score") == 0))
    return found.withColumn("lang", F.coalesce("lang", known)).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave long lines that many documents share in one of them only.  All
    documents stay, also those that lose every line."""
    out = line_dedup.drop_common_lines(docs, line_dedup.build_index(docs), indexed=True)
    return out.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that of the smallest doc_id,
    or any if all are null.  Repeated rows are duplicates like any other."""
    rows = numbered(docs)
    groups = near_dedup.near_duplicates(rows, doc_id="row").select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(first.alias("row"))
    return rows.join(kept, "row", "left_semi").select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item or a long excerpt of one.  Items
    of fewer than LEAK_BYTES bytes, such as "yes", stand in clean texts too."""
    rows = numbered(docs)
    leaks = decontamination.benchmark_matches(rows, read_table(spark, folder, "benchmark"), doc_id="row")
    leaks = leaks.filter(F.col("n_bytes") >= LEAK_BYTES)
    return rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document (little-endian unsigned 32-bit integers),
    their number, and the text that they stand for."""
    out = bpe.encode_and_decode(docs, bpe.tokenizer_text("word_bpe_49k.json"))
    return out.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``.  Each stage's result is
    written to the shared checkpoint folder and read again by the next."""
    docs = documents(spark, folder, *COLUMNS)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), f"stage-{name}")
    return STAGES[-1][1](spark, docs, folder)
