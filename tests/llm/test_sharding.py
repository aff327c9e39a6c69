"""Shards: near-equal bytes, gapless slots, equal texts together."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meshlens.llm import sharding


def size(text):
    return len((text or "").encode()) + 8


def check(rows, got, shards, slack):
    """``slack``: bytes that a shard may differ from the mean."""
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted((i, size(t), zlib.crc32((t or "").encode())) for i, t in rows)
    slots, total = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        total[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    mean = sum(total.values()) / shards
    assert all(abs(total[s] - mean) <= slack for s in range(shards))


def test_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = [(r.doc_id, r.text) for r in sharding.documents(spark, folder).collect()]
    got = sharding.sharded_documents(spark, folder).collect()
    check(rows, got, 24, max(size(t) for _, t in rows) + 0.01 * sum(size(t) for _, t in rows) / 24)
    assert {r.law for r in got} == {"bytes"} and {r.grown_shard for r in got} == {None}


def test_a_hot_text_is_split_by_id(spark):
    # Invented rows: a third of them share one text; nulls, empty texts and a long one.
    rows = [(i, "the same text again and again" if i % 3 == 0 else f"text {i}" * (i % 9)) for i in range(3000)] + [(5000, None), (5001, ""), (5002, "x" * 2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"shard": F.lit("x"), "k1": F.lit(1)})
    got = sharding.shard_by_bytes(df, 10)
    assert {"text", "k1"} <= set(got.columns)
    check(rows, got.collect(), 10, 2100)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_rows(spark, count):
    df = spark.createDataFrame([(1, "a")] * count, "doc_id long, text string")
    got = sharding.shard_by_bytes(df, 4).collect()
    assert sorted(r.slot for r in got) == list(range(count))
