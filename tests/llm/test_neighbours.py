"""Neighbours found against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from meshlens.llm import neighbours as nb


def plain(rows, queries, k):
    usable = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)]
    ids, matrix = np.array([i for i, _ in usable]), np.stack([v for _, v in usable])
    out = {}
    for i, v in usable:
        if i in queries:
            score = (matrix * v).sum(1)
            out[i] = [(int(ids[j]), score[j]) for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def recall(got, want):
    return np.mean([len({i for i, _ in got.get(q, [])} & {i for i, _ in w}) / len(w) for q, w in want.items()])


def test_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want = plain(rows, {i for i, _ in rows if i % 20 == 0}, 20)
    got = found(nb.embedding_neighbours(spark, folder))
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert recall(got, want) >= 0.9
    scores = dict(rows)
    for q, pairs in got.items():
        assert all(np.isclose(s, np.dot(np.array(scores[q], float), np.array(scores[i], float)), rtol=1e-12) for i, s in pairs)


def test_many_equal_vectors_and_cut_lists(spark, monkeypatch):
    # Invented vectors: three tight groups of different lengths, one vector 400 times, and odd ones.
    monkeypatch.setattr(nb, "BLOCK", 150)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=8) * 0.1 + 3 * np.eye(8)[i % 3] * (1 + i % 3)).tolist()) for i in range(1500)]
    rows += [(2000 + i, [1.0] * 8) for i in range(400)]
    odd = [(3000, None), (3001, []), (3002, [0.0] * 8), (3003, [None] + [1.0] * 7), (3004, [float("nan")] * 8), (3005, [float("inf")] * 8), (3006, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("list", F.lit("x"))
    want = plain(rows, {i for i, _ in rows if i % 20 == 0}, 5)
    got = found(nb.nearest(df, df.filter("vec_id % 20 = 0"), 5))
    assert got.keys() == want.keys()
    assert recall(got, want) >= 0.9
    assert [i for i, _ in got[2000]] == [i for i, _ in want[2000]]


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [i for i, _ in found(nb.nearest(df, df, 20))[1]] == [2, 3]
    assert nb.nearest(df.limit(0), df, 20).count() == nb.nearest(df, df.limit(0), 20).count() == 0


def test_questions_compared_at_once_are_bounded(spark, monkeypatch):
    # Invented vectors without clusters, of which every one is a question.  No product holds all questions of a list.
    monkeypatch.setattr(nb, "BLOCK", 700)
    monkeypatch.setattr(nb, "ASKED", 600)
    monkeypatch.setattr(nb, "TOGETHER", 50)
    best = nb._best

    def bounded(scores, count):
        assert len(scores) <= 50
        return best(scores, count)

    monkeypatch.setattr(nb, "_best", bounded)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(2).normal(size=(2000, 8)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want, got = plain(rows, set(range(2000)), 5), found(nb.nearest(df, df, 5))
    assert got.keys() == want.keys() and all(len(x) == 5 for x in got.values())
    assert recall(got, want) >= 0.9
