"""Exact search and hard negatives against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meshlens.llm import vector_scan
from meshlens.llm.exact_search import embedding_search, top_products
from meshlens.llm.hard_negatives import hard_negatives

ODD = [(9001, None, 1), (9002, [], 1), (9003, [None] + [1.0] * 7, 1), (9004, [float("nan")] * 8, 1), (9005, [float("inf")] * 8, 1), (9006, [1.0, 2.0], 1), (None, [1.0] * 8, 1)]


def whole(rows, scale, labelled=False):
    size = len(rows[0][1])
    kept = {}
    for i, v, label in rows:
        if i is not None and v and len(v) == size and None not in v and np.isfinite(v).all() and not (labelled and label is None):
            held = (label, [int(np.floor(scale * float(x))) for x in v])
            kept[i] = min(kept.get(i, held), held) if labelled else (None, min(kept.get(i, held)[1], held[1]))
    return kept


def ranked(rows, query, keep):
    v = np.array(rows[query][1])
    scored = ((int(v @ np.array(w)), i, label) for i, (label, w) in rows.items() if i != query)
    return sorted((x for x in scored if keep(x)), key=lambda x: (-x[0], x[1]))


def plain_search(rows, queries, count, scale):
    rows = whole(rows, scale)
    return {(q, rank, i, s) for q in queries if q in rows for rank, (s, i, _) in enumerate(ranked(rows, q, lambda x: True)[:count], 1)}


def plain_negatives(rows, anchors, scale):
    rows, out = whole(rows, scale, True), set()
    for a in anchors:
        if a in rows:
            own = rows[a][0]
            for p, positive, _ in ranked(rows, a, lambda x: x[2] == own)[:5]:
                near = ranked(rows, a, lambda x: x[2] != own and 80 * p <= 100 * x[0] <= 100 * p)[:5]
                out |= {(a, positive, rank, i, p, s) for rank, (s, i, _) in enumerate(near, 1)}
    return out


def result(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture
def invented(spark):
    # Invented vectors: tight groups, one vector 700 times, a repeated id, null labels and odd rows.
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=8) * 0.2 + 2 * np.eye(8)[i % 3]).tolist(), i % 4 if i % 50 else None) for i in range(1, 1500)]
    rows += [(2000 + i, [1.0] * 8, i % 2) for i in range(700)] + [(3000, [0.0] * 8, 1), (1, [9.0] * 8, 0)]
    df = spark.createDataFrame(rows + ODD, "vec_id long, embedding array<double>, label int")
    return rows + ODD, df.withColumns({"id": F.lit("x"), "score": F.lit(1), "v": F.lit(2)})


@pytest.mark.parametrize("block, cut", [(16_384, 8_192), (20, 256)])
def test_search_equals_all_products(spark, monkeypatch, invented, block, cut):
    monkeypatch.setattr(vector_scan, "BLOCK", block)
    monkeypatch.setattr(vector_scan, "PIECE", cut)
    rows, df = invented
    want = plain_search(rows, [i for i, _, _ in rows if i and i % 20 == 0], 7, 64)
    assert result(top_products(df, df.filter("vec_id % 20 = 0"), 7, 64)) == want


@pytest.mark.parametrize("block, cut", [(16_384, 8_192), (20, 256)])
def test_negatives_equal_all_products(spark, monkeypatch, invented, block, cut):
    monkeypatch.setattr(vector_scan, "BLOCK", block)
    monkeypatch.setattr(vector_scan, "PIECE", cut)
    rows, df = invented
    want = plain_negatives(rows, [i for i, _, _ in rows if i and i % 30 == 0], 256)
    assert want and result(hard_negatives(df, df.filter("vec_id % 30 = 0"))) == want


def test_given_embeddings(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert result(embedding_search(spark, small)) == plain_search(rows, [i for i, _, _ in rows if i % 20 == 0], 20, 64)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [0.5, 0.5], 1), (3, [0.45, 9.0], 2)], "vec_id long, embedding array<double>, label int")
    assert result(top_products(df, df.filter("vec_id = 1"), 20, 10)) == {(1, 1, 2, 50), (1, 2, 3, 40)}
    assert result(hard_negatives(df, df.filter("vec_id = 1"), scale=10)) == {(1, 2, 1, 3, 50, 40)}
    for left, right in ((df.limit(0), df), (df, df.limit(0))):
        assert top_products(left, right, 20, 10).count() == hard_negatives(left, right).count() == 0
