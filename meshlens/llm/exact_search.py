"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, each described by its mean and deviation.  The
squared distance between two such descriptions, segment means and deviations
taken as coordinates, never exceeds that between the vectors.  Lower bounds go
from few long segments to many short ones; only the pairs that could still enter
the question's list at the finest level are compared in full.

Scores are whole numbers, since components are stored as floor(scale * x), so
the result doesn't depend on the order of summation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from meshlens.llm.common import saved
from meshlens.llm.vector_scan import TOGETHER, Ranking, compared, pieces, products, summaries, whole_numbers
from meshlens.sources.tables import read_table

SEGMENTS = (16, 4, 2)     # components of a segment, coarse to fine


class _Search:
    """One block of questions and what it has found so far."""

    def __init__(self, questions: pd.DataFrame, count: int):
        self.ids, self.vectors = questions["id"].to_numpy(), np.stack(questions["v"])
        self.levels, self.squares = self._described(self.vectors)
        self.found, self.seen = Ranking(len(questions), count), 0

    @staticmethod
    def _described(vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        exact = vectors.astype(float)
        return [np.hstack(summaries(exact, length)) for length in SEGMENTS], (exact ** 2).sum(1)

    def see(self, rows: pd.DataFrame) -> None:
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["v"])
        for cut in pieces(len(ids), self.seen):
            self._compare(ids[cut], vectors[cut])
        self.seen += len(ids)

    def _compare(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        levels, squares = self._described(vectors)
        new = []
        for at in range(0, len(self.ids), TOGETHER):
            own = slice(at, at + TOGETHER)
            both = self.squares[own, None] + squares
            # Squared distance = both - 2 * score, so a row enters the list only within this distance.
            within = both * (1 + 1e-9) - 2.0 * self.found.least[own, None]
            left = np.arange(len(ids))
            for mine, others in zip(self.levels, levels, strict=True):
                near = both[:, left] - 2 * (mine[own] @ others[left].T) <= within[:, left]
                some = near.any(0)
                left, near = left[some], near[:, some]
            i, j = np.nonzero(near)
            i, j = i + at, left[j]
            score = products(self.vectors, vectors, i, j)
            good = (score >= self.found.least[i]) & (self.ids[i] != ids[j])
            new.append((i[good], score[good], ids[j[good]]))
        self.found.add(*map(np.concatenate, zip(*new, strict=True)))

    def result(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": self.ids[self.found.question], "vec_id": self.found.id, "score": self.found.score})


def top_products(vectors: DataFrame, queries: DataFrame, count: int, scale: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row of ``queries`` the ``count`` other rows of ``vectors`` with the
    largest inner products: query_id, rank (from 1), vec_id, score.  Equal scores
    go by the smaller id; all rows are returned if there are fewer.

    Vectors that are null or empty, hold null or non-finite components, or have
    another number of components than most, take no part; zero vectors do.  Of
    several rows with one id the smallest vector counts.  Sums must fit 64 bits.
    """
    rows = saved(whole_numbers(vectors, scale, vec_id, vector), "searched")
    asked = rows.join(queries.select(F.col(vec_id).cast("long").alias("id")).distinct(), "id", "left_semi")
    found = compared(rows, asked, lambda questions: _Search(questions, count), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all, components in 64ths."""
    rows = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return top_products(rows, rows.filter(F.col("vec_id") % 20 == 0), 20, 64)
