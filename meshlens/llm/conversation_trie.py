"""Shared beginnings of conversations as a trie, with the tokens that sharing saves.

Conversations become sequences of turn digests.  Equal sequences are counted
once, all others are sorted and cut into shards.  A shard holds its part of the
trie as balanced parentheses: the matching parenthesis delimits a subtree, leaf
pairs within it are its leaves, and differences of running sums give its members
and savings.  Only the beginnings that a shard shares with its neighbours (its
spines) occur more than once; their sums are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from meshlens.llm.common import saved
from meshlens.llm.parentheses import Parentheses

SHARD_BYTES = 16 << 20    # digests of a shard, about
SMALL_SHARD = 2_000       # sequences that are not worth another shard
TURN = np.dtype([("digest", "V16"), ("words", ">u4")])
NODES = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "spine string, parent_spine string, parent_conv_id long, ended string")
WORD = r"[^\x20\x09-\x0D]+"


def _turn(role: Column, text: Column) -> Column:
    """Digest and word count of a turn as 40 hexadecimal digits."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.concat(digest, F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long")), 8, "0"))


def _shared(one: bytes | None, other: bytes | None) -> int:
    """Number of turns that two sequences begin with together; -1 if one is missing."""
    if one is None or other is None:
        return -1
    size = min(len(one), len(other))
    differs = np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size)
    return (int(differs.argmax()) if differs.any() else size) // TURN.itemsize


def _spine(path: bytes, depth: int) -> list[str]:
    """Names of the first ``depth`` + 1 nodes along a sequence, the root's first."""
    running, names = md5(), []
    for at in range(depth + 1):
        if at:
            running.update(path[(at - 1) * TURN.itemsize:at * TURN.itemsize])
        names.append(running.copy().hexdigest())
    return names


def _smallest(values: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The smallest value in each node's subtree."""
    out, order = values.copy(), np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[:-1]:
        np.minimum.at(out, parent[level], out[level])
    return out


def _shard_nodes(shard: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard.  Rows without a count are the neighbours' nearest sequences."""
    shard = shard.sort_values("path", ignore_index=True)
    own = np.flatnonzero(shard["n"] > 0)
    before = shard["path"][own[0] - 1] if own[0] else None
    after = shard["path"][own[-1] + 1] if own[-1] + 1 < len(shard) else None
    paths = shard["path"][own].tolist()
    length = np.array([len(p) // TURN.itemsize for p in paths])
    shared = np.array([0] + [_shared(a, b) for a, b in zip(paths, paths[1:], strict=False)])

    # Nodes in depth-first order, the root first.
    first = np.r_[1, 1 + np.cumsum(length - shared)]
    parent, ends, line = np.zeros(first[-1], int), np.zeros(len(paths), int), np.zeros(length.max() + 1, int)
    words, depth = np.zeros(first[-1], int), np.zeros(first[-1], int)
    for k, path in enumerate(paths):
        new, at = slice(shared[k] + 1, length[k] + 1), slice(first[k], first[k + 1])
        line[new] = np.arange(first[k], first[k + 1])
        parent[at] = line[shared[k]:length[k]]
        depth[at] = np.arange(shared[k] + 1, length[k] + 1)
        words[at] = np.frombuffer(path, TURN)["words"][shared[k]:]
        ends[k] = line[length[k]]
    parent[0] = -1

    closing = np.r_[length[:-1] - shared[1:], length[-1] + 1]
    opening = length - shared
    opening[0] += 1
    tree = Parentheses(np.repeat(np.tile([1, -1], len(paths)), np.stack([opening, closing], 1).ravel()))
    close, node = tree.closes(), np.arange(first[-1])
    last = node + (close - tree.opens + 1) // 2
    within = lambda values: (lambda total: total[last] - total[node])(np.r_[0, np.cumsum(values)])

    earlier, later = _shared(before, paths[0]), _shared(paths[-1], after)
    spines: dict[int, str] = {}
    ours = np.ones(len(node), int)
    if earlier >= 0:
        ours[:earlier + 1] = 0  # an earlier shard counts these nodes
        spines |= dict(enumerate(_spine(paths[0], earlier)))
    if later >= 0:
        spines |= dict(zip(line.tolist(), _spine(paths[-1], later), strict=False))

    leaf = np.zeros(len(node), int)
    leaf[np.searchsorted(tree.opens, tree.leaf_pairs())] = 1
    if later == length[-1]:
        leaf[ends[-1]] = 0  # it goes on in the next shard
    members = np.zeros(len(node), int)
    members[ends] = shard["n"][own]
    n_convs = within(members)
    smallest = np.full(len(node), np.iinfo(np.int64).max)
    smallest[ends] = shard["conv_id"][own]
    smallest = _smallest(smallest, parent, depth)
    names = np.array([spines.get(i) for i in range(len(node))] + [None], object)  # the last is the root's parent
    ended = np.full(len(node), None, object)
    ended[ends] = shard["key"][own]
    above = pd.Series(smallest[parent], dtype="Int64").mask((parent < 0) | pd.notna(names[parent]))
    return pd.DataFrame({
        "conv_id": smallest, "depth": depth, "n_convs": n_convs, "n_children": np.bincount(parent[1:][ours[1:] > 0], minlength=len(node)),
        "n_leaves": within(leaf), "saved_tokens": within(n_convs * words - ours * words),
        "spine": names[:-1], "parent_spine": names[parent], "parent_conv_id": above, "ended": ended})


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, its turns' digests one after the other, and a name for that sequence."""
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", _turn(F.col("role"), F.col("text")).alias("digest")).alias("turn"))
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        rows = rows.join(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), "conv_id", "full")
    path = F.unhex(F.array_join(F.coalesce(F.col("turns.digest"), F.array().cast("array<string>")), ""))
    return rows.select("conv_id", path.alias("path")).withColumn("key", F.md5("path"))


def _shards(sequences: DataFrame) -> DataFrame:
    """Distinct sequences in sorted shards, each with the nearest sequences of its neighbours."""
    spark = sequences.sparkSession
    paths = saved(sequences.groupBy("path", "key").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")), "sequences")
    size, count = paths.agg(F.coalesce(F.sum(F.octet_length("path")), F.lit(0)), F.count("*")).first()
    shards = max(1, -(-size // SHARD_BYTES), min(2 * spark.sparkContext.defaultParallelism, count // SMALL_SHARD))
    paths = saved(paths.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()), "shards")
    ends = paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("shard")  # one row for each shard
    ends = ends.select("shard", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("ends"))
    ends = ends.select("shard", F.explode("ends").alias("path")).filter("path is not null")
    return paths.unionByName(ends.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)


def _end_digests(sequences: DataFrame) -> DataFrame:
    """Per sequence the SHA-256 digest of its conversations' ids, ascending and
    joined by commas.  Ids are sorted and joined in parallel, also those of one
    sequence; only the hashing of the joined pieces follows their order."""
    shuffles = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start = np.flatnonzero(np.r_[True, batch["key"].to_numpy()[1:] != batch["key"].to_numpy()[:-1]])
            ids = batch["conv_id"].tolist()
            yield pd.DataFrame({"key": batch["key"].to_numpy()[start], "first": batch["conv_id"].to_numpy()[start],
                                "ids": [",".join(map(str, ids[a:b])) for a, b in zip(start, [*start[1:], len(ids)], strict=True)]})

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, running = None, None
        for batch in batches:
            out = []
            for name, ids in zip(batch["key"], batch["ids"], strict=True):
                if name == key:
                    running.update(f",{ids}".encode())
                else:
                    out.append((key, running))
                    key, running = name, sha256(ids.encode())
            yield pd.DataFrame([(k, r.hexdigest()) for k, r in out if k], columns=["ended", "ends_sha256"])
        if key:
            yield pd.DataFrame({"ended": [key], "ends_sha256": [running.hexdigest()]})

    joined = sequences.select("key", "conv_id").repartitionByRange(shuffles, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    joined = joined.mapInPandas(pieces, "key string, first long, ids string")
    return joined.repartition(shuffles, "key").sortWithinPartitions("key", "first").mapInPandas(digests, "ended string, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), from the
    empty one (the root) on: conv_id (smallest conversation that begins so), depth,
    parent_conv_id (the parent's conv_id), n_convs, n_children, n_leaves,
    saved_tokens and ends_sha256.

    ``turns`` has conv_id, turn, role and text.  Turns go by their number, null
    first, equal numbers by role and text in an arbitrary but fixed order; repeated
    rows are turns of their own.  A null role or text is empty; rows without a conv_id are left out.
    ``conversations`` may list further conv_ids, which have no turns and end at
    the root.  Without any conversation there are no rows.

    saved_tokens: the words that need not be read again if each beginning in the
    subtree is kept once.  ends_sha256: digest of the conv_ids that end here.  One
    conversation's digests (20 bytes a turn) are held at once.
    """
    sequences = saved(_sequences(turns, conversations), "conversations")
    nodes = saved(_shards(sequences).groupBy("shard").applyInPandas(_shard_nodes, NODES), "nodes")
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spines = nodes.filter("spine is not null").groupBy("spine").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max("parent_spine").alias("parent_spine"), F.max("ended").alias("ended"), *total)
    above = spines.select(F.col("spine").alias("parent_spine"), F.col("conv_id").alias("spine_conv_id"))
    every = nodes.filter("spine is null").unionByName(spines, allowMissingColumns=True).join(above, "parent_spine", "left")
    every = every.join(_end_digests(sequences), "ended", "left")
    return every.select("conv_id", "depth", F.coalesce("parent_conv_id", "spine_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
