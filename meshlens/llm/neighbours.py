"""Nearest neighbours by inner product from balanced posting lists.

A sample of the vectors is halved again and again along its main direction,
which gives lists of equal size; each list has a centroid.  Vectors near the border of several lists stand in each of them.  A query reads
the lists whose centroid is not much farther away than the nearest.  How wide the
border is and how far a query reads, is measured on the sample: copies at borders
spare a query some lists, but only where the vectors form clusters are they worth
their place.  The lists found are then compared exactly, some questions at a time.

Inner products turn into distances by one more coordinate, which gives all
stored vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from meshlens.llm.common import saved
from meshlens.sources.tables import read_table

SAMPLE = 20_000           # vectors that the lists are fitted on
LIST_SIZE = 400           # vectors of a list, about
MAX_LISTS = 2_000
BORDERS = (1.0, 1.02, 1.05)  # a vector joins lists whose centroid is at most so much farther than its nearest
RECALL = 0.97             # share of the sample's true neighbours that a query's lists must hold
BLOCK = 20_000            # vectors that a task compares with its queries
ASKED = 100_000           # queries of a task
TOGETHER = 256            # queries compared at once


class PostingLists:
    """Centroids of the lists, the border within which vectors are copied and the
    ratio that prunes lists."""

    def __init__(self, sample: np.ndarray, lists: int, neighbours: int, length: float):
        self.length = max(length, 1e-300)
        points = self.stored(sample)
        parts = [np.arange(len(points))]
        while len(parts) < lists:
            parts = [half for part in parts for half in self._halves(points, part)]
        self.centroids = np.stack([points[p].mean(0) for p in parts])
        self.border, self.ratio = self._measured(points, sample, neighbours)

    @staticmethod
    def _halves(points: np.ndarray, part: np.ndarray) -> list[np.ndarray]:
        if len(part) < 2:
            return [part]
        own = points[part] - points[part].mean(0)
        along = own[np.argmax((own ** 2).sum(1))]
        for _ in range(5):  # towards the direction in which the points differ most
            along = own.T @ (own @ along)
            along /= max(np.linalg.norm(along), 1e-300)
        order = np.argsort(own @ along, kind="stable")
        return [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.length
        return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(1, keepdims=True)))])

    def query(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
        return np.hstack([scaled, np.zeros((len(vectors), 1))])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """From each point to each centroid."""
        squares = (points ** 2).sum(1)[:, None] + (self.centroids ** 2).sum(1) - 2 * points @ self.centroids.T
        return np.sqrt(np.maximum(squares, 1e-24))

    def homes(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """The lists that hold each vector, nearest first."""
        for i in range(0, len(vectors), TOGETHER):
            far = self.distances(self.stored(vectors[i:i + TOGETHER]))
            for row, joined in zip(far, far <= far.min(1, keepdims=True) * self.border, strict=True):
                lists = np.flatnonzero(joined)
                yield lists[np.argsort(row[lists], kind="stable")]

    def to_read(self, vectors: np.ndarray, own: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """The lists for each query: those that pruning leaves, and farther ones if
        fewer than ``enough`` vectors have their home in them."""
        for i in range(0, len(vectors), TOGETHER):
            far = self.distances(self.query(vectors[i:i + TOGETHER]))
            for row, read in zip(far, far <= far.min(1, keepdims=True) * self.ratio, strict=True):
                if own[read].sum() < enough:
                    order = np.argsort(row, kind="stable")
                    read[order[:np.searchsorted(np.cumsum(own[order]), enough) + 1]] = True
                yield np.flatnonzero(read)

    def _measured(self, points: np.ndarray, sample: np.ndarray, neighbours: int, queries: int = 300) -> tuple[float, float]:
        """The border with which a query reads the fewest vectors, and the ratio at
        which RECALL of the true neighbours of some sampled vectors then stand in a
        list that is read."""
        chosen = np.random.default_rng(3).permutation(len(sample))[:queries]
        true = np.argsort(-(sample[chosen] @ sample.T), axis=1, kind="stable")[:, 1:neighbours + 1]
        far = self.distances(self.query(sample[chosen]))
        nearest = far.min(1, keepdims=True)
        found, of = np.unique(true, return_inverse=True)
        stored = self.distances(points[found]) if len(found) else np.empty((0, len(self.centroids)))
        best = (np.inf, 1.0, 1.0)
        for border in BORDERS if len(found) else ():
            joined = stored <= stored.min(1, keepdims=True) * border
            needed = [np.where(joined[js], row, np.inf).min(1) for row, js in zip(far / nearest, of.reshape(true.shape), strict=True)]
            ratio = float(np.quantile(np.concatenate(needed), RECALL)) * 1.001
            best = min(best, (joined.sum(1).mean() * (far <= nearest * ratio).sum(), border, ratio))
        return best[1:]


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components and isn't zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``count`` largest scores of each row, and of all equal to the last."""
    if scores.shape[1] > count:
        last = np.partition(scores, -count, axis=1)[:, -count:-count + 1]
        return np.nonzero(scores >= last - 1e-9 * np.maximum(1, np.abs(last)))
    return np.nonzero(np.ones(scores.shape, bool))


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row of ``queries`` its ``neighbours`` rows of ``vectors`` with the
    largest inner products: query_id, rank (from 1), vec_id, score.  A row is no
    neighbour of its own id; equal scores go by the smaller id.

    Vectors that are null, empty or zero, hold null or non-finite components, or
    have another number of components than most, take no part.  Of vectors equal
    in all components only the smallest ids can be among a result, so only those
    are compared.
    """
    spark = vectors.sparkSession
    clean = lambda df: df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).filter("id is not null").filter(_usable(F.col("v")))
    rows = clean(vectors)
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    equal = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    rows = saved(rows.filter(F.size("v") == sizes.n).withColumn("equal", equal).filter(F.col("equal") <= neighbours + 1).drop("equal"), "vectors")
    length, count = rows.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))), F.count("*")).first()
    sample = np.array([r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()])
    lists = spark.sparkContext.broadcast(PostingLists(sample, min(MAX_LISTS, count // LIST_SIZE), neighbours, length))

    def store(batches):
        for batch in batches:
            vectors = np.array(batch["v"].tolist(), float).reshape(len(batch), -1)
            yield batch.assign(list=[x.tolist() for x in lists.value.homes(vectors)])

    stored = rows.mapInPandas(store, "id long, v array<double>, list array<int>")
    stored = saved(stored.select("id", "v", F.posexplode("list").alias("place", "list")), "posting-lists")
    sizes_of_lists = sorted(stored.groupBy("list").agg(F.count("*").alias("n"), F.count_if(F.col("place") == 0).alias("own")).collect())
    own = np.zeros(len(lists.value.centroids), int)
    own[[r.list for r in sizes_of_lists]] = [r.own for r in sizes_of_lists]

    # Neighbouring lists share a task; a list larger than a task is cut by id.
    at, tasks = 0, {}
    for r in sizes_of_lists:
        cuts = -(-r.n // BLOCK)
        tasks[r.list] = (at // BLOCK if cuts == 1 else -r.list - 1, cuts)
        at += r.n

    def ask(batches):
        """One row for each task that holds lists of a query."""
        columns = ["id", "v", "task", "cut", "lists"]
        for batch in batches:
            vectors, out = np.array(batch["v"].tolist(), float).reshape(len(batch), -1), []
            for number, v, chosen in zip(batch["id"], batch["v"], lists.value.to_read(vectors, own, neighbours + 1), strict=True):
                read = {}
                for x in chosen.tolist():
                    if x in tasks:
                        read.setdefault(tasks[x], []).append(x)
                out += [(number, v, task, cut, found) for (task, cuts), found in read.items() for cut in range(cuts)]
                if len(out) > BLOCK:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)

    asked = clean(queries).filter(F.size("v") == sizes.n).groupBy("id").agg(F.min("v").alias("v"))
    asked = saved(asked.mapInPandas(ask, "id long, v array<double>, task int, cut int, lists array<int>"), "queries")
    # Many queries of one task are dealt into parts, each of which meets the task's lists.
    parts = asked.groupBy("task").agg(F.ceil(F.count("*") / ASKED).cast("int").alias("parts"))
    part_of = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    asked = asked.join(F.broadcast(parts), "task").withColumn("part", part_of("parts")).drop("parts")
    of_list = spark.createDataFrame([(x, *task) for x, task in tasks.items()], "list int, task int, cuts int").join(parts, "task")
    stored = stored.join(F.broadcast(of_list), "list").withColumn("cut", part_of("cuts"))
    stored = stored.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("cuts", "parts")

    def compare(own: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(questions):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = own.sort_values(["list", "id"], ignore_index=True)
        matrix, ids, places = np.array(own["v"].tolist(), float), own["id"].to_numpy(), own.groupby("list").indices
        numbers = pd.factorize(ids)[0]
        return pd.concat([among(matrix, ids, numbers, places, questions[i:i + TOGETHER]) for i in range(0, len(questions), TOGETHER)])

    def among(matrix: np.ndarray, ids: np.ndarray, numbers: np.ndarray, places: dict[int, np.ndarray], questions: pd.DataFrame) -> pd.DataFrame:
        """The best rows of the lists for a few questions."""
        asked_v, asked_id = np.array(questions["v"].tolist(), float), questions["id"].to_numpy()
        who, wanted = np.repeat(np.arange(len(questions)), questions["lists"].map(len)), np.concatenate(questions["lists"].tolist())
        parts = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for number, at in places.items():
            q = who[wanted == number]
            if len(q):
                rough = asked_v[q] @ matrix[at[0]:at[-1] + 1].T
                rough[asked_id[q][:, None] == ids[at]] = -np.inf
                i, j = _best(rough, neighbours)
                parts.append((q[i], at[j], rough[i, j]))
        q, at, rough = map(np.concatenate, zip(*parts, strict=True))
        once = np.unique(q * (len(numbers) + 1) + numbers[at], return_index=True)[1]  # a vector may stand in several lists
        q, at, rough = q[once], at[once], rough[once]
        order = np.lexsort((-rough, q))
        q, at, rough = q[order], at[order], rough[order]
        first = np.searchsorted(q, np.arange(len(questions)))
        last = rough[np.minimum(first[q] + neighbours, np.searchsorted(q, q, "right")) - 1]
        near = (rough > -np.inf) & (rough >= last - 1e-9 * np.maximum(1, np.abs(last)))
        # Summed in one order, so that equal vectors tie.
        score = (matrix[at[near]] * asked_v[q[near]]).sum(1)
        return pd.DataFrame({"query_id": asked_id[q[near]], "vec_id": ids[at[near]], "score": score})

    pairs = stored.groupBy("task", "cut", "part").cogroup(asked.groupBy("task", "cut", "part")).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.distinct().withColumn("rank", rank).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    rows = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest(rows, rows.filter(F.col("vec_id") % 20 == 0), 20)
