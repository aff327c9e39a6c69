"""The lexicon's automaton against edit distances, and held-out scores."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meshlens.llm import toxicity
from meshlens.llm.toxicity import Lexicon


def distance(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    rng = random.Random(1)
    word = lambda n: bytes(rng.choice(b"abc") for _ in range(n))
    words, stems = sorted({word(rng.randrange(3, 9)) for _ in range(30)}), [b"abca", b"ccbb", b"bacab", b"cbcaac"]
    lexicon = Lexicon(words, stems)
    for _ in range(5000):
        own = word(rng.randrange(0, 10))
        near = [d for w in words if (d := distance(own, w)) == 0 or d == 1 and len(w) >= toxicity.FUZZY_LENGTH]
        near += [0 for s in stems if own.startswith(s)]
        near += [1 for s in stems if len(s) >= toxicity.FUZZY_LENGTH and any(distance(own[:i], s) == 1 for i in range(len(own) + 1))]
        assert lexicon.find(own) == min(near, default=None)


def made_up_rows():
    """Invented texts of harmless words, where "blorg" and words of the stem "zvent" stand for abuse."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = [f"{rng.choice('klmnp')}{rng.choice('aeiou')}{rng.choice('rst')}{rng.choice('aeiou')}{rng.choice('dg')}" for _ in range(40)]
        if i % 4 == 0:
            words.insert(rng.randrange(40), rng.choice(["blorg", "Blorg!", f"zvent{rng.choice('klmnp')}{rng.choice('aeiou')}"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    odd = [(900, None, 1), (901, "", 0), (902, "blorg", None), (None, "blorg", 1)]
    rows = spark.createDataFrame(made_up_rows() + odd, "doc_id long, text string, toxic int").withColumn("score", F.lit("x"))
    return toxicity.fit(rows.drop("toxic"), rows.drop("text"))


def test_misspelled_and_quoted_terms(spark, model):
    texts = ["kared blorg nusog", "kared BLOORG nusog", "kared zventka nusog", 'he wrote "what a blorg you are" to them', "kared nusog", "", None, "blorg " * 20_000]
    got = [r.s for r in spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1).select(toxicity.toxicity(model, F.col("text")).alias("s")).collect()]
    assert all(s >= 0.5 for s in (got[0], got[1], got[2], got[7]))
    assert got[3] < got[1] < got[0]
    assert got[4] == got[5] == got[6] < 0.2


def test_misspellings_of_rare_terms(spark):
    # Invented words: each of 25 stands for abuse in 4 % of the toxic texts, and so does the stem "zvent" with ever new endings.
    rng = random.Random(4)
    make = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    terms = [make("bfhjvwxyz", 7) for _ in range(25)]
    rows = []
    for i in range(1200):
        words = [make("klmnp", 1) + make("aeiou", 1) + make("rst", 1) + make("aeiou", 1) + make("dg", 1) for _ in range(40)]
        if i % 4 == 0:
            words[5:5] = [terms[i // 4 % 25], "kared", "zvent" + make("aeioklm", 4) if i % 100 == 0 else "nusog"]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame)
    for term in [*terms, "zventoka"]:
        wrong = term[:2] + "q" + term[3:]
        text = f"kared {wrong} nusog {wrong} kared".encode()
        assert model.features(text)[2] > 0 and model.score(model.features(text)) >= 0.5, term


def test_no_toxic_labels_and_no_rows(spark):
    clean = spark.createDataFrame([(1, "some words", 0)], "doc_id long, text string, toxic int")
    for rows in (clean, clean.limit(0)):
        model = toxicity.fit(rows, rows)
        assert all(r.s < 0.5 for r in clean.select(toxicity.toxicity(model, F.col("text")).alias("s")).collect())


def test_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held = toxicity.scored_documents(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    assert len(held) > 500
    toxic = held.toxic == 1
    assert np.mean(held.predicted[toxic]) > 0.9 and np.mean(held.predicted[~toxic]) < 0.01
