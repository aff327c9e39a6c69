"""Reversible removal of lines that many documents repeat.

An index keeps, for every long line, one reference for each document that holds
it, and exact reference counts made from them.  Lines that enough documents
share also stand in cuckoo filters, one for each shard of the key space.  A
filter answers "surely not common" for nearly every line of a new batch, so
only the rest is looked up in the exact counts.  Documents can be taken out
again: their references go, the counts are made anew for the lines they held,
and lines that are no longer common leave the filters.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meshlens.llm.common import documents, saved

SPACE = " \t\n\x0b\x0c\r"
MIN_LENGTH = 40           # code points of a line that may be removed
MIN_DOCUMENTS = 5         # documents that must hold it
KEYS_PER_SHARD = 200_000  # lines that one filter task sees at a time, about
SLOTS = 4
MAX_KICKS = 200


class CuckooFilter:
    """Set of 16-bit fingerprints in buckets of four, each with two possible
    buckets.  Keys are pairs of 64-bit hashes.  What finds no place after
    ``MAX_KICKS`` moves goes to ``spare``, so no key is ever lost."""

    def __init__(self, buckets: int):
        self.table = np.zeros((1 << max(0, (buckets - 1).bit_length()), SLOTS), np.uint16)
        self.spare = np.zeros((0, 2), np.int64)

    @classmethod
    def from_bytes(cls, table: bytes, spare: bytes) -> CuckooFilter:
        out = cls(1)
        out.table = np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy()
        out.spare = np.frombuffer(spare, np.int64).reshape(-1, 2).copy()
        return out

    def _places(self, k1, k2):
        mask = np.int64(len(self.table) - 1)
        mark = (k2 & 0xFFFF).astype(np.uint16)
        mark = np.where(mark == 0, np.uint16(1), mark)
        first = (k1 >> 20) & mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket, mark):
        return (bucket ^ (mark.astype(np.int64) * 0x5BD1E995)) & np.int64(len(self.table) - 1)

    def contains(self, k1: np.ndarray, k2: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(k1, k2)
        found = (self.table[first] == mark[:, None]).any(1) | (self.table[second] == mark[:, None]).any(1)
        for bucket, spare in self.spare:
            found |= (mark == spare) & ((first == bucket) | (second == bucket))
        return found

    def insert(self, k1: np.ndarray, k2: np.ndarray) -> None:
        for mark, first, second in zip(*self._places(k1, k2), strict=True):
            bucket = first if (self.table[first] == 0).any() else second
            for kick in range(MAX_KICKS):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
                slot = kick % SLOTS
                mark, self.table[bucket, slot] = self.table[bucket, slot], mark
                bucket = self._other(bucket, mark)
            else:
                self.spare = np.vstack([self.spare, [[bucket, mark]]])

    def delete(self, k1: np.ndarray, k2: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        for mark, first, second in zip(*self._places(k1, k2), strict=True):
            for bucket in (first, second):
                slot = np.flatnonzero(self.table[bucket] == mark)
                if len(slot):
                    self.table[bucket, slot[0]] = 0
                    break
            else:
                at = np.flatnonzero((self.spare[:, 1] == mark) & np.isin(self.spare[:, 0], (first, second)))
                self.spare = np.delete(self.spare, at[:1], axis=0)


@dataclass(frozen=True)
class LineIndex:
    """references: shard, k1, k2, doc_id; counts: shard, k1, k2, n_docs, last_doc;
    filters: shard, cells, spare (the common lines of the shard)."""
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int
    min_length: int


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """A line as it is compared: no white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), ascii_uppercase, ascii_lowercase)


def _hashes(key: Column) -> Column:
    """128 bits that stand for a line."""
    return F.struct(F.xxhash64(key).alias("k1"), F.xxhash64(F.lit(1), key).alias("k2"))


def _references(docs: DataFrame, min_length: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row for each document and different long line in it."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    lines = rows.select("doc_id", "row", F.explode(_lines(F.col("text"))).alias("line"))
    keys = lines.filter(F.length("line") >= min_length).withColumn("key", _key(F.col("line"))).filter(F.length("key") >= min_length)
    return keys.select(_hashes(F.col("key")).alias("k"), "doc_id", "row").select("k.k1", "k.k2", "doc_id", "row").distinct().drop("row")


def _with_shard(df: DataFrame, shards: int) -> DataFrame:
    return df.withColumn("shard", F.pmod(F.col("k1"), F.lit(shards)).cast("int"))


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("shard", "k1", "k2").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _refilter(filters: DataFrame, changes: DataFrame) -> DataFrame:
    """Filters after lines became common (change 1) or ceased to be (-1)."""
    def update(old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if len(old):
            shard, own = old.shard[0], CuckooFilter.from_bytes(old.cells[0], old.spare[0])
        else:
            shard, own = rows.shard[0], CuckooFilter(len(rows) // 2 + 1)
        gone, new = rows[rows.change < 0], rows[rows.change > 0]
        own.delete(gone.k1.to_numpy(), gone.k2.to_numpy())
        own.insert(new.k1.to_numpy(), new.k2.to_numpy())
        return pd.DataFrame({"shard": [shard], "cells": [own.table.tobytes()], "spare": [own.spare.tobytes()]})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, "shard int, cells binary, spare binary")


def build_index(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH) -> LineIndex:
    """Index of the long lines of ``docs`` (doc_id, text).  The documents of a
    null id count as holders of a line but can't be taken out again."""
    spark = docs.sparkSession
    references = saved(_references(docs, min_length), "line-references")
    shards = 1 + references.count() // KEYS_PER_SHARD
    references = _with_shard(references, shards)
    counts = saved(_count(references), "line-counts")
    none = spark.createDataFrame([], "shard int, cells binary, spare binary")
    common = counts.filter(F.col("n_docs") >= min_documents).select("shard", "k1", "k2", F.lit(1).alias("change"))
    return LineIndex(references, counts, saved(_refilter(none, common), "line-filters"), shards, min_documents, min_length)


def _after(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """The index with new references, where only the lines ``touched`` changed."""
    key = ["shard", "k1", "k2"]
    touched = touched.select(*key).distinct()
    references = saved(references, "line-references")
    fresh = saved(_count(references.join(touched, key, "left_semi")), "line-counts-new")
    old = index.counts.join(touched, key, "left_semi").select(*key, F.col("n_docs").alias("before"))
    change = (F.coalesce("n_docs", F.lit(0)) >= index.min_documents).cast("int") - (F.coalesce("before", F.lit(0)) >= index.min_documents).cast("int")
    changes = old.join(fresh, key, "full").select(*key, change.alias("change")).filter("change != 0")
    counts = saved(index.counts.join(touched, key, "left_anti").unionByName(fresh), "line-counts")
    return replace(index, references=references, counts=counts, filters=saved(_refilter(index.filters, changes), "line-filters"))


def insert_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after new documents came."""
    new = saved(_with_shard(_references(docs, index.min_length), index.shards), "line-references-new")
    return _after(index, index.references.unionByName(new), new)


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents of ``doc_ids`` (doc_id) had never come."""
    gone = doc_ids.select("doc_id").distinct()
    return _after(index, index.references.join(gone, "doc_id", "left_anti"), index.references.join(gone, "doc_id", "left_semi"))


def _common(index: LineIndex, keys: DataFrame) -> DataFrame:
    """The common lines among ``keys`` (shard, k1, k2): the filters pass few
    others, and the exact counts remove those."""
    def passing(filters: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(filters):
            return rows[:0]
        own = CuckooFilter.from_bytes(filters.cells[0], filters.spare[0])
        return rows[own.contains(rows.k1.to_numpy(), rows.k2.to_numpy())]

    likely = index.filters.groupBy("shard").cogroup(keys.groupBy("shard")).applyInPandas(passing, "shard int, k1 long, k2 long")
    return likely.join(index.counts.filter(F.col("n_docs") >= index.min_documents), ["shard", "k1", "k2"])


def drop_common_lines(docs: DataFrame, index: LineIndex, text: str = "text", doc_id: str = "doc_id",
                      indexed: bool = False) -> DataFrame:
    """``docs`` without the lines that are common in the index, each of which
    stays only in the largest doc_id that holds it.

    Adds ``n_lines`` (before) and ``n_dropped``; columns of those names are
    replaced, all others are kept.  Short lines always stay.  A null or empty
    text is one empty line and comes back empty.  Repeated rows with one doc_id
    count as several documents and are treated alike.

    ``indexed`` says that the index holds exactly these documents, so that its
    references and counts serve instead of a second pass over the texts.
    """
    if indexed:
        held, lines = index.references, index.counts
    else:
        held = saved(_with_shard(_references(docs, index.min_length, text, doc_id), index.shards), "lines-held")
        lines = held.select("shard", "k1", "k2").distinct()
    common = _common(index, lines.select("shard", "k1", "k2"))
    drops = (held.join(common.select("k1", "k2", "last_doc"), ["k1", "k2"]).filter(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
             .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set(F.struct("k1", "k2")).alias("_drops")))
    out = docs.drop("n_lines", "n_dropped").join(drops, F.col(doc_id).eqNullSafe(F.col("_doc")), "left").withColumn("_lines", _lines(F.col(text)))
    kept = F.filter("_lines", lambda x: ~F.array_contains(F.col("_drops"), _hashes(_key(x))))
    out = out.withColumn("_kept", F.when(F.col("_drops").isNull(), F.col("_lines")).otherwise(kept))
    return out.withColumns({text: F.array_join("_kept", "\n"), "n_lines": F.size("_lines").cast("long"),
                            "n_dropped": (F.size("_lines") - F.size("_kept")).cast("long")}).drop("_doc", "_drops", "_lines", "_kept")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after lines of 40 or more characters that five or more
    documents share were left in one of them: its line counts and a digest of
    what stays."""
    docs = documents(spark, folder)
    out = drop_common_lines(docs, build_index(docs), indexed=True)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
