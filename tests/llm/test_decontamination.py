"""Benchmark matches against alignment of every item with every text."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from meshlens.llm import decontamination as d
from meshlens.llm.common import documents
from meshlens.sources.tables import read_table


def edits(item: bytes, text: bytes) -> int:
    """Fewest edits between the item and any part of the text."""
    own = np.frombuffer(text, np.uint8)
    row, line = np.zeros(len(own) + 1, int), np.arange(len(own) + 1)
    for i, letter in enumerate(item, start=1):
        step = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (own != letter)]))
        row = np.minimum.accumulate(step - line) + line
    return int(row.min())


def plain(docs, items):
    """Document, item, fewest edits of a passage and length of the longest one found."""
    out = set()
    for i, item in items:
        item = d.normal((item or "").encode())
        for doc, text in docs:
            text, found = d.normal((text or "").encode()), []
            if 0 < len(item) < d.SHORT and re.search(rb"(?<![a-z0-9])" * item[:1].isalnum() + re.escape(item) + rb"(?![a-z0-9])" * item[-1:].isalnum(), text):
                found = [(0, len(item))]
            elif len(item) >= d.SHORT:
                found = [(n, len(p)) for p in d.passages(item) if (n := edits(p, text)) <= min(int(len(p) * d.BUDGET), (len(p) - d.Q) // d.Q)]
            if found:
                out.add((doc, i, min(n for n, _ in found), max(n for _, n in found)))
    return out


def test_edited_items(spark, monkeypatch):
    # Made-up items, and texts that hold them whole, edited to different degrees, or in part.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeinrst") for _ in range(rng.randrange(1, 8)))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([12, 15, 30, 60, 90])] + [(50, "not there"), (51, None), (52, "É" * 30), (53, "")]
    docs = []
    for i, item in items[:5]:
        for n in range(0, 14, 1):
            own = list(item)
            for _ in range(n):
                at = rng.randrange(len(own))
                own[at:at + 1] = rng.choice([[], [own[at], "x"], ["y"]])
            docs.append(" ".join(word() for _ in range(rng.randrange(60))) + "\n" + "".join(own).upper().replace(" ", " \t") + " " + " ".join(word() for _ in range(rng.randrange(60))))
        docs += [item, item[:len(item) // 2], item[3:], item + item]
    docs = list(enumerate([*docs, None, "", "É" * 40, "z" * 30_000]))
    frames = spark.createDataFrame(docs, "doc_id long, text string").withColumn("edits", F.lit("x")), spark.createDataFrame(items, "item_id long, text string")
    want = plain(docs, items)
    assert len(want) > 30
    assert {tuple(r) for r in d.benchmark_matches(*frames).collect()} == want
    for name, value in [("BLOCK_BYTES", 300), ("SHARE_BYTES", 5_000), ("STRETCH", 250)]:
        monkeypatch.setattr(d, name, value)
    assert {tuple(r) for r in d.benchmark_matches(*frames).collect()} == want
    assert d.benchmark_matches(frames[0].limit(0), frames[1]).count() == d.benchmark_matches(frames[0], frames[1].limit(0)).count() == 0


def test_documents(spark, small):
    docs = documents(spark, small).filter("length(text) < 1500")
    items = read_table(spark, small, "benchmark")
    pairs = [[(r[0], r[1]) for r in x.collect()] for x in (docs, items)]
    assert {tuple(r) for r in d.benchmark_matches(docs, items).collect()} == plain(*pairs)


def test_short_items_and_excerpts(spark):
    # Made-up questions: short ones count verbatim and as whole words, long ones also in part.
    rng = random.Random(5)
    long = " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randrange(2, 9))) for _ in range(400))
    items = [(1, "Capital of\nFrance?"), (2, "Rome"), (3, "首都"), (4, long), (4, long), (None, "2+2=?")]
    docs = [(1, "The capital of  france? Paris."), (2, "capital of france"), (3, "Romeo"), (4, "(ROME)"), (5, "法国首都是巴黎"), (6, "x" * 50 + long[900:1200] + "y" * 50),
            (7, long[900:980]), (8, "so 2+2=? 4"), (8, "so 2+2=? 4"), (None, "rome"), (9, None), (10, "")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in d.benchmark_matches(*frames).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(docs, items)
    assert {r[:2] for r in got} == {(1, 1), (4, 2), (5, 3), (6, 4), (8, None), (None, 2)}
