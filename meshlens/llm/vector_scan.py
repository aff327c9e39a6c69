"""Streaming a table of vectors past blocks of questions.

Questions are dealt into blocks and the table into slices.  One task reads one
slice for one block, batch by batch, so its memory is bounded by the block,
whatever the slice holds; every question meets every row once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

BLOCK = 16_384            # questions of a task
SLICE = 1_000_000         # rows that a task reads for them
PIECE = 8_192             # rows compared at once
TOGETHER = 256            # questions compared at once


def whole_numbers(df: DataFrame, scale: int, vec_id: str, vector: str, label: str | None = None) -> DataFrame:
    """``id``, ``v`` (each component x as floor(scale * x)) and ``label``.

    Rows without an id, a vector or (if asked for) a label, with a null or
    non-finite component, or with another number of components than most rows
    have, are left out.  Of several rows with one id the smallest counts.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    bad = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.filter(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & ~bad)
    held = [whole.alias("v")]
    if label:
        rows, held = rows.filter(F.col(label).isNotNull()), [F.col(label).alias("label"), *held]
    rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.struct(*held).alias("held"))
    rows = rows.groupBy("id").agg(F.min("held").alias("held")).select("id", "held.*")
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("v") == (usual.n if usual else 0))


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def compared(rows: DataFrame, questions: DataFrame, start: Callable[[pd.DataFrame], object], schema: str) -> DataFrame:
    """Results of all tasks.  ``start`` gets a block of questions and returns an
    object whose ``see(rows)`` is called for each batch of the slice and whose
    ``result()`` gives the task's answer.  Both tables should be saved ones."""
    n_rows, n_questions = rows.count(), questions.count()
    blocks = max(1, -(-n_questions // BLOCK))
    wanted = 2 * rows.sparkSession.sparkContext.defaultParallelism
    slices = max(1, -(-n_rows // SLICE), min(-(-wanted // blocks), n_rows // PIECE))
    asked = questions.withColumns({"asks": F.lit(True), "block": _part(blocks), "slice": F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))})
    read = rows.withColumns({"asks": F.lit(False), "slice": _part(slices), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    both = asked.unionByName(read, allowMissingColumns=True).fillna(0).withColumn("task", F.col("block") * slices + F.col("slice"))
    both = both.repartitionById(blocks * slices, F.col("task")).sortWithinPartitions(F.desc("asks")).drop("block", "slice", "task")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, task = [], None
        for batch in batches:
            if batch["asks"].any():
                held.append(batch[batch["asks"]])
            batch = batch[~batch["asks"]]
            if held and len(batch):
                task = task or start(pd.concat(held, ignore_index=True))
                task.see(batch)
        if task:
            yield task.result()

    return both.mapInPandas(run, schema)


def pieces(count: int, seen: int) -> Iterator[slice]:
    """Cuts a batch.  The first rows of a task come in small pieces, since they are
    compared in full until there is a score to beat."""
    at = 0
    while at < count:
        end = min(count, at + min(PIECE, max(64, seen + at)))
        yield slice(at, end)
        at = end


def summaries(matrix: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment of ``length`` components, scaled so that
    products of them add up to products of the vectors."""
    parts = np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % length))).reshape(len(matrix), -1, length)
    mean = parts.mean(2)
    deviation = np.sqrt(((parts - mean[:, :, None]) ** 2).sum(2))
    return mean * np.sqrt(length), deviation


def products(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact products of the row pairs (i, j)."""
    at = range(0, len(i), 1 << 16)
    return np.concatenate([np.einsum("ij,ij->i", left[i[a:a + (1 << 16)]], right[j[a:a + (1 << 16)]]) for a in at] or [np.empty(0, np.int64)])


class Ranking:
    """The ``size`` best rows of each question so far: larger scores first, ties by smaller id."""

    def __init__(self, questions: int, size: int):
        self.size = size
        self.question, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(questions, np.iinfo(np.int64).min)  # what a further row must score

    def add(self, question: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        question, score, ids = np.r_[self.question, question], np.r_[self.score, score], np.r_[self.id, ids]
        order = np.lexsort((ids, ~score, question))  # ~ turns the order round without overflow
        question, score, ids = question[order], score[order], ids[order]
        place = np.arange(len(question)) - np.searchsorted(question, question)
        last = place == self.size - 1
        self.least[question[last]] = score[last]
        self.question, self.score, self.id = (x[place < self.size] for x in (question, score, ids))
