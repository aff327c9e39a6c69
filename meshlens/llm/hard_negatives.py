"""Hard negatives for contrastive training, by segment summary filtering.

For an anchor and one of its positives (nearest rows of the same label), a hard
negative has another label and scores almost as well as the positive, but not
better.  Each vector segment is stored as its mean and deviation.  The product of
two segments lies within the product of their deviations around the product of
their means, which bounds a pair's score from both sides.  Pairs whose bounds
miss the wanted range are dropped, segments are halved for the rest, and the
pairs left at the end are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from meshlens.llm.common import saved
from meshlens.llm.vector_scan import TOGETHER, Ranking, compared, pieces, products, summaries, whole_numbers

SEGMENTS = (16, 8, 4, 2)  # components of a segment, halved at each level
SCORES = "anchor_id long, most long, vec_id long, score long"


class _Scores:
    """The best rows of a block of anchors within each anchor's range of scores,
    with the anchor's label (``same``) or with any other."""

    def __init__(self, anchors: pd.DataFrame, count: int, same: bool):
        self.same, self.seen = same, 0
        self.ids, self.labels, self.vectors = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy(), np.stack(anchors["v"])
        self.fewest, self.most = anchors["fewest"].to_numpy(np.int64), anchors["most"].to_numpy(np.int64)
        self.levels = self._described(self.vectors)
        self.found = Ranking(len(anchors), count)

    @staticmethod
    def _described(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        exact = vectors.astype(float)
        return [summaries(exact, length) for length in SEGMENTS]

    def see(self, rows: pd.DataFrame) -> None:
        ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["v"])
        for cut in pieces(len(ids), self.seen):
            self._compare(ids[cut], labels[cut], vectors[cut])
        self.seen += len(ids)

    def _compare(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        levels = self._described(vectors)
        size = np.sqrt((vectors.astype(float) ** 2).sum(1))
        new = []
        for at in range(0, len(self.ids), TOGETHER):
            own = slice(at, at + TOGETHER)
            fewest = np.maximum(self.fewest[own], self.found.least[own])
            slack = 1e-9 * size.max() * np.sqrt((self.vectors[own].astype(float) ** 2).sum(1))[:, None]
            low, high = fewest[:, None] - slack, self.most[own, None] + slack
            near, left = (self.labels[own, None] == labels) == self.same, np.arange(len(ids))
            for (mean, deviation), (means, deviations) in zip(self.levels, levels, strict=True):
                middle, spread = mean[own] @ means[left].T, deviation[own] @ deviations[left].T
                near &= (middle + spread >= low) & (middle - spread <= high)
                some = near.any(0)
                left, near = left[some], near[:, some]
            i, j = np.nonzero(near)
            score = products(self.vectors[own], vectors, i, left[j])
            good = (score >= fewest[i]) & (score <= self.most[own][i]) & (self.ids[own][i] != ids[left[j]])
            new.append((i[good] + at, score[good], ids[left[j[good]]]))
        self.found.add(*map(np.concatenate, zip(*new, strict=True)))

    def result(self) -> pd.DataFrame:
        at = self.found.question
        return pd.DataFrame({"anchor_id": self.ids[at], "most": self.most[at], "vec_id": self.found.id, "score": self.found.score})


def _first(found: DataFrame, count: int, *keys: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each row of ``anchors`` its ``positives`` best other rows of the same
    label, and for each of them the ``negatives`` best rows of other labels that
    score at least ``percent`` per cent of the positive and at most as much:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Scores are inner products of vectors whose components are floor(scale * x);
    equal scores go by the smaller id.  A positive without such rows, or with a
    score below zero, returns none.  Rows with a null label, id or vector, with a null or
    non-finite component, or with another number of components than most, take no
    part.  Of several rows with one id the smallest (label, vector) counts.  Sums
    must fit 64 bits.
    """
    rows = saved(whole_numbers(vectors, scale, vec_id, vector, label), "mined")
    ends = np.iinfo(np.int64)
    asked = rows.join(anchors.select(F.col(vec_id).cast("long").alias("id")).distinct(), "id", "left_semi")
    asked = asked.withColumns({"anchor_id": F.col("id"), "fewest": F.lit(ends.min), "most": F.lit(ends.max)})
    found = compared(rows, asked, lambda block: _Scores(block, positives, True), SCORES)
    near = saved(_first(found, positives, "anchor_id").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Positives with one score share their negatives.
    ranges = near.filter("positive_score >= 0").select("anchor_id", F.col("positive_score").alias("most")).distinct()
    ranges = ranges.withColumn("fewest", F.expr(f"({percent} * most + 99) div 100"))
    asked = saved(asked.drop("fewest", "most").join(ranges, "anchor_id"), "ranges")
    found = _first(compared(rows, asked, lambda block: _Scores(block, negatives, False), SCORES), negatives, "anchor_id", "most")
    found = found.select("anchor_id", F.col("most").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(found, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
