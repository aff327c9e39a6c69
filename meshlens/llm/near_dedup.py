"""Groups of near-duplicate documents by SetSketch registers.

A document is the set of its word shingles.  Its sketch holds, for each of many
hash functions, the smallest value over the set, kept only as an exponent on a
fine exponential scale.  Equal registers become likelier with similarity, so
documents that agree in a whole band of registers are compared.  Within a band
the number of larger, smaller and equal registers gives the likelihood of the
similarity; pairs that may be similar enough form families.  Each family is
then decided on the full shingle sets.

No step lists all pairs of a group: tasks compare arrays of registers or
shingles in memory and return a spanning forest of the links that they found.
Groups too large for a task are split into blocks, and every two blocks meet in
some task, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.llm.common import documents, saved
from meshlens.llm.graph import components

BANDS, ROWS = 28, 5           # two documents of similarity 0.8 share no band with probability 1.5e-5
BASE = 1.001                  # of the exponential scale of registers
RATE = 20.0                   # keeps the exponents of sets of up to 2^32 shingles above 0
LIKELY = 0.65                 # registers must speak for this similarity at least; 4 deviations below 0.8
BLOCK_DOCUMENTS = 1_500       # sketches of one block
BLOCK_SHINGLES = 1_000_000    # shingles of one block
EDGES = "a long, b long"

_SEEDS = np.random.default_rng(20240229).integers(1, 2**63, 600, dtype=np.uint64)
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (x >> np.uint64(32))


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``words`` words.  Words are
    parted by white space and compared with A-Z in lower case; a text of fewer
    words is one shingle, a text without any has none."""
    parts = (text or b"").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    joined = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    starts = ends - np.fromiter(map(len, parts), np.int64, len(parts))
    # Word hash: bytes weighted by powers of an odd number, by their place in the word.
    places = np.arange(len(joined)) - np.repeat(starts, ends - starts)
    powers = np.cumprod(np.full(int(places.max()) + 1, _STEP))
    hashes = _mixed(np.add.reduceat(_BYTE[joined] * powers[places], starts) + (ends - starts).astype(np.uint64))
    n = min(words, len(hashes))
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out = _mixed(out * _SEEDS[0] + hashes[i:len(hashes) - n + 1 + i])
    return np.unique(out + np.uint64(n < words))


def registers(values: np.ndarray) -> np.ndarray:
    """SetSketch of a set: BANDS x ROWS exponents of truncated minima."""
    m = BANDS * ROWS
    odd, shift = (_SEEDS[1:m + 1] | np.uint64(1)).astype(np.uint32), (_SEEDS[m + 1:2 * m + 1] >> np.uint64(31)).astype(np.uint32)
    small, least = _mixed(values).astype(np.uint32), np.full(m, 2**32 - 1, np.uint32)
    for part in np.array_split(small, len(small) // 2048 + 1):
        np.minimum(least, (part[:, None] * odd + shift).min(0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _may_be_similar(more: np.ndarray, less: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Whether the likeliest similarity is LIKELY or more, where ``more`` and
    ``less`` registers of a are above and below those of b.  The likelihood has
    one peak, so its slope at LIKELY tells on which side the peak lies."""
    u = sizes_a / (sizes_a + sizes_b)
    v, m = 1 - u, BANDS * ROWS
    possible = np.minimum(u / v, v / u) >= LIKELY
    with np.errstate(divide="ignore", invalid="ignore"):
        slope = (m - more - less) / LIKELY - more * v / (u - v * LIKELY) - less * u / (v - u * LIKELY)
    return possible & (slope >= 0)


def _forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each member's component, where ``linked(i, rest)``
    tells which of ``rest`` are linked with i."""
    root, left = np.full(n, -1), np.arange(n)
    for first in range(n):
        if root[first] >= 0:
            continue
        root[first], queue = first, [first]
        left = left[left != first]
        while queue and len(left):
            hit = linked(queue.pop(), left)
            root[left[hit]] = first
            queue += left[hit].tolist()
            left = left[~hit]
    return root


def _runs(keys: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    return [x for x in np.split(order, cuts) if len(x) > 1]


def _link_sketches(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the sketches of each bucket (columns bucket, doc, n, sketch)."""
    ids, sizes = rows["doc"].to_numpy(), rows["n"].to_numpy(float)
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(len(rows), -1)
    found = set()
    for run in _runs(rows["bucket"].to_numpy()):
        own, n = sketches[run], sizes[run]

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            return _may_be_similar((own[i] > own[rest]).sum(1), (own[i] < own[rest]).sum(1), n[i], n[rest])

        root = _forest(len(run), linked)
        found.update(zip(ids[run].tolist(), ids[run[root]].tolist(), strict=True))
    return pd.DataFrame([x for x in found if x[0] != x[1]], columns=["a", "b"], dtype="int64")


def _link_texts(words: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """Exact links inside each family (columns bucket, doc, text)."""
        ids, edges = rows["doc"].to_numpy(), []
        for run in _runs(rows["bucket"].to_numpy()):
            sets = [shingles(rows["text"].iat[i], words) for i in run]
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            owner, value = np.repeat(np.arange(len(run)), sizes), np.unique(np.concatenate(sets), return_inverse=True)[1]
            holders, starts = owner[np.argsort(value, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(value))])
            begins = np.concatenate([[0], np.cumsum(sizes)])

            def linked(i: int, rest: np.ndarray) -> np.ndarray:
                own = value[begins[i]:begins[i + 1]]
                shared = np.bincount(np.concatenate([holders[a:b] for a, b in zip(starts[own], starts[own + 1], strict=True)]), minlength=len(run))[rest]
                return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

            root = _forest(len(run), linked)
            edges.append(np.stack([ids[run], ids[run[root]]], 1)[root != np.arange(len(run))])
        return pd.DataFrame(np.concatenate(edges) if edges else np.zeros((0, 2), np.int64), columns=["a", "b"])

    return link


def _in_tasks(members: DataFrame, weight: str, block: int) -> DataFrame:
    """Give the members of each bucket a ``task``.  Small buckets share tasks; a
    bucket heavier than ``block`` is cut into blocks, and each pair of its blocks
    is a task."""
    buckets = members.groupBy("bucket").agg(F.count("*").alias("count"), F.sum(weight).alias("total")).filter("count > 1").drop("count")
    buckets = saved(buckets, "buckets")
    tasks = 1 + int((buckets.agg(F.sum("total")).first()[0] or 0) // (4 * block))
    out = members.join(buckets, "bucket").withColumn("blocks", F.ceil(F.col("total") / block))
    own = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    out = out.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("bucket"), F.lit(tasks))).otherwise(pair)
    return out.withColumn("task", task).drop("total", "blocks", "own", "other")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Groups of documents linked by shingle sets of at least ``percent`` %
    similarity (shared shingles to all shingles).

    Returns, for each row: doc_id (long), n_shingles, component_id (the smallest
    doc_id that links lead to) and kept (whether that is the row's own).
    Documents without words, or of a null id, stand alone and are kept.  Repeated rows of one
    doc_id come out alike.  An empty table gives an empty result.
    """
    def sketch(batches):
        for batch in batches:
            rows = []
            for i, one in zip(batch["doc"], batch["text"], strict=True):
                values = shingles(one, words)
                if len(values):
                    total = np.bitwise_xor.reduce(_mixed(values ^ _SEEDS[-1])), values.sum(dtype=np.uint64)
                    rows.append((i, len(values), *(int(x.astype(np.int64)) for x in total), registers(values).tobytes()))
                else:
                    rows.append((i, 0, 0, 0, None))
            out = pd.DataFrame(rows, columns=["doc", "n", "h1", "h2", "sketch"])
            yield out.astype({"doc": "Int64"})

    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    sketches = saved(texts.mapInPandas(sketch, "doc long, n long, h1 long, h2 long, sketch binary"), "sketches")
    # Documents of equal sets are one from here on: the smallest of them.
    sets = saved(sketches.filter("n > 0").groupBy("h1", "h2").agg(F.min("doc").alias("first")), "sets")
    single = saved(sketches.join(sets.select(F.col("first").alias("doc")).distinct(), "doc").dropDuplicates(["doc"]).drop("h1", "h2"), "single-sketches")

    size = 2 * ROWS
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("sketch", i * size + 1, size)) for i in range(BANDS)))
    banded = single.select("doc", F.explode(bands).alias("bucket"), F.lit(1).alias("one"))
    placed = saved(_in_tasks(banded, "one", BLOCK_DOCUMENTS).select("task", "bucket", "doc"), "bands")
    likely = placed.join(single, "doc").groupBy("task").applyInPandas(_link_sketches, EDGES)

    families = components(likely).withColumnsRenamed({"node": "doc", "component": "bucket"})
    families = saved(_in_tasks(families.join(single.select("doc", "n"), "doc"), "n", BLOCK_SHINGLES).select("task", "bucket", "doc"), "families")
    links = families.join(texts, "doc").groupBy("task").applyInPandas(_link_texts(words, percent), EDGES)
    linked = components(links)

    out = sketches.drop("sketch").join(sets, ["h1", "h2"], "left").join(linked.withColumnRenamed("node", "first"), "first", "left")
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "first", "doc"))
    return out.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("doc")).alias("kept"))


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, over shingles of four words."""
    return near_duplicates(documents(spark, folder), words=4)
