"""Remove long strings that stand more than once in a corpus.

Every string of LENGTH bytes is anchored at the smallest of the hashes of its
inner grams, so equal strings share their anchor's gram and their place around
it.  Neighbouring strings mostly share one anchor; together they make a context.
Contexts that are equal as a whole settle all their strings at once, which is
how copies and the inner parts of repeated passages are found.

Only at the ends of repeated passages do different contexts share a gram.
There the suffixes that begin at the anchors are sorted.  Prefix hashes and
binary search give the common extension of two suffixes, so each comparison in
the merge sort takes logarithmic time.  Neighbours with long extensions are then
compared string by string, and the ends of every repeat are verified on bytes.
"""

from __future__ import annotations

from functools import cmp_to_key, lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.llm.common import documents, saved
from meshlens.llm.near_dedup import _in_tasks, _runs

LENGTH = 400              # bytes of a string that may stand only once
GRAM = 128                # bytes whose hash anchors it
BLOCK = 4_000             # contexts of one gram that a task compares; larger groups meet block by block
PLACE = np.uint64((1 << 28) - 1)   # low bits that hold a place in a text

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    grow = lambda x: np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full((1 << bits) - 1, x, np.uint64))])
    return grow(_BASE), grow(pow(_BASE, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHashes:
    """Hash of any part of a text from two of its prefixes.  Different texts can be
    made to share it, so equal hashes need a look at the bytes."""

    def __init__(self, text: bytes):
        power, self.inverse = _powers(max(20, (len(text) + 1).bit_length()))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_CODES[np.frombuffer(text, np.uint8)] * power[:len(text)], out=self.sums[1:])

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of ``length`` bytes from each place."""
        return _mixed((self.sums[length:] - self.sums[:-length]) * self.inverse[:len(self.sums) - length])


def contexts(text: bytes) -> tuple[np.ndarray, ...]:
    """Gram, digest, anchor, and first and last string of each context of a text."""
    grams = PrefixHashes(text).every(GRAM)
    # The least hash in each stretch; of equal ones the first, as its place is in the low bits.
    least, width, reach = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    strings = len(text) - LENGTH + 1
    least = np.minimum(least[:strings], least[width - reach:width - reach + strings])
    anchor = (least & PLACE).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    last = np.append(first[1:], strings) - 1
    anchor = anchor[first]
    whole = b"".join(blake2b(text[a:b], digest_size=8).digest() for a, b in zip(first.tolist(), (last + LENGTH).tolist(), strict=True))
    return grams[anchor], np.frombuffer(whole, np.uint64), anchor, first, last


def _merged(first: np.ndarray, last: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranges joined where the next begins at most ``gap`` after the end so far."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    cut = np.flatnonzero(first[1:] > last[:-1] + gap) + 1
    return first[np.concatenate([[0], cut])], last[np.concatenate([cut - 1, [len(last) - 1]])]


def _describe(batches):
    """The contexts of each text.  Those that a text holds twice are settled
    (``whole`` null) and stand for two in the row that other texts are compared with."""
    for batch in batches:
        rows, settled = [], []
        for key, text in zip(batch["key"], batch["text"], strict=True):
            gram, whole, anchor, first, last = contexts(text)
            _, one, kind, count = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            rows.append((np.full(len(one), key), whole[one].view(np.int64), gram[one].view(np.int64), anchor[one], first[one], last[one], count))
            if len(one) < len(whole):
                again = count[kind] > 1
                a, b = _merged(first[again], last[again], 1)
                settled.append((np.full(len(a), key), a, b))
        if rows:
            columns = map(np.concatenate, zip(*rows, strict=True))
            yield pd.DataFrame(dict(zip(["key", "whole", "gram", "anchor", "first", "last", "n"], columns, strict=True)))
        if settled:
            columns = map(np.concatenate, zip(*settled, strict=True))
            yield pd.DataFrame(dict(zip(["key", "first", "last"], columns, strict=True))).assign(
                **{c: pd.array([pd.NA], "Int64").repeat(sum(len(x[0]) for x in settled)) for c in ("whole", "gram", "anchor", "n")})


def _cut_out(batches):
    """The bytes of each context that has to be compared."""
    for batch in batches:
        rows = [(key, r["task"], r["bucket"], r["anchor"] - r["first"], r["first"], r["n"], text[r["first"]:r["last"] + LENGTH])
                for key, text, own in zip(batch["key"], batch["text"], batch["open"], strict=True) for r in own]
        yield pd.DataFrame(rows, columns=["key", "task", "bucket", "anchor", "first", "n", "bytes"])


def common_extension(a: tuple[list[int], int], b: tuple[list[int], int], inverse: list[int], most: int) -> int:
    """Equal bytes from a place in each of two texts (prefix sums, place), by
    binary search on the hashes of their parts; ``most`` at most."""
    (s, i), (t, j) = a, b
    low, high, mask = 0, most, (1 << 64) - 1
    while low < high:
        mid = (low + high + 1) // 2
        if (s[i + mid] - s[i]) * inverse[i] & mask == (t[j + mid] - t[j]) * inverse[j] & mask:
            low = mid
        else:
            high = mid - 1
    return low


def _near_suffixes(texts: list[bytes], sums: list[list[int]], anchors: list[int], inverse: list[int]) -> list[list[int]]:
    """Sort the suffixes at the anchors and group neighbours whose common
    extension is long enough for a repeated string."""
    suffix = [(s, a) for s, a in zip(sums, anchors, strict=True)]
    rest = [len(t) - a for t, a in zip(texts, anchors, strict=True)]

    def compare(i: int, j: int) -> int:
        n = common_extension(suffix[i], suffix[j], inverse, min(rest[i], rest[j]))
        if n == rest[i] or n == rest[j]:
            return rest[i] - rest[j]
        return texts[i][anchors[i] + n] - texts[j][anchors[j] + n]

    order = sorted(range(len(texts)), key=cmp_to_key(compare))
    needed, groups = LENGTH - max(anchors), [[order[0]]]
    for i, j in zip(order, order[1:]):
        if common_extension(suffix[i], suffix[j], inverse, min(rest[i], rest[j])) >= needed:
            groups[-1].append(j)
        else:
            groups.append([j])
    return [g for g in groups if len(g) > 1]


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Strings that stand in several contexts of one gram: key, first, last."""
    found = []
    inverse = _powers(20)[1][:2 * LENGTH].tolist()
    for run in _runs(rows["bucket"].to_numpy()):
        own = rows.iloc[run]
        texts, anchors, n, first, key = (own[c].tolist() for c in ("bytes", "anchor", "n", "first", "key"))
        hashes = [PrefixHashes(t) for t in texts]
        for group in _near_suffixes(texts, [h.sums.tolist() for h in hashes], anchors, inverse):
            strings = [hashes[i].every(LENGTH) for i in group]
            place = np.concatenate([np.arange(len(s)) for s in strings])
            member = np.repeat(np.arange(len(group)), list(map(len, strings)))
            before = np.array([anchors[i] for i in group])[member] - place  # bytes from the string's start to the anchor
            value = np.concatenate(strings) ^ _mixed(before.astype(np.uint64) * np.uint64(_BASE))
            order = np.argsort(value, kind="stable")
            same = np.concatenate([[False], value[order][1:] == value[order][:-1], [False]])
            partner = np.full(len(value), -1)
            partner[order[same[:-1]]] = order[:-1][same[1:-1]]
            partner[order[same[1:]]] = order[1:][same[1:-1]]
            for m, i in enumerate(group):
                if n[i] > 1:
                    continue
                at = np.flatnonzero((member == m) & (partner >= 0))
                for part in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else []:
                    ends = [part[0], part[-1]]
                    other = [(group[member[partner[e]]], place[partner[e]]) for e in ends]
                    if all(texts[i][place[e]:place[e] + LENGTH] == texts[j][p:p + LENGTH] for e, (j, p) in zip(ends, other, strict=True)):
                        found.append((key[i], first[i] + place[ends[0]], first[i] + place[ends[1]]))
                        continue
                    for e in part:  # different strings share a hash: look at all that have it
                        alike = [texts[group[member[o]]][place[o]:place[o] + LENGTH] for o in np.flatnonzero(value == value[e])]
                        if alike.count(texts[i][place[e]:place[e] + LENGTH]) > 1:
                            found.append((key[i], first[i] + place[e], first[i] + place[e]))
    return pd.DataFrame(found, columns=["key", "first", "last"])


def _without(batches):
    for batch in batches:
        rows = []
        for text, first, last in zip(batch["text"], batch["first"], batch["last"], strict=True):
            text = text or b""
            if first is None or not len(first):
                rows.append((len(text), 0, 0, text))
                continue
            start, end = _merged(np.array(first), np.array(last), LENGTH)
            end = end + LENGTH
            kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)], strict=True))
            rows.append((len(text), len(text) - len(kept), len(start), kept))
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)


def drop_repeated_strings(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each text without the bytes of any 400-byte string that starts anywhere
    else too, in the same or another text: doc_id, n_bytes, n_removed, n_spans
    (removed runs) and kept (binary, as a cut may fall inside a letter).

    Strings are judged on the texts as given.  Null texts are empty; texts under
    400 bytes stay whole; repeated rows lose all that they repeat.
    """
    kind = dict(docs.select(F.col(doc_id).alias("d")).dtypes)["d"]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"), F.xxhash64(F.col(doc_id), F.col(text)).alias("key"))
    long = rows.select("key", "text").filter(F.octet_length("text") >= LENGTH)
    found = saved(long.mapInPandas(_describe, "key long, whole long, gram long, anchor int, first int, last int, n int"), "contexts")
    distinct = found.filter("whole is not null").groupBy("whole", "gram").agg(F.sum("n").alias("n"), F.min(F.struct("key", "anchor", "first", "last")).alias("one"))
    distinct = saved(distinct, "distinct-contexts")

    several = distinct.select(F.col("gram").alias("bucket"), F.col("whole").alias("doc"), "n", "one.key", "one.anchor", "one.first", "one.last", F.lit(1).alias("weight"))
    several = _in_tasks(several, "weight", BLOCK).groupBy("key").agg(F.collect_list(F.struct("task", "bucket", "anchor", "first", "last", "n")).alias("open"))
    cut = long.join(several, "key").mapInPandas(_cut_out, "key long, task long, bucket long, anchor int, first int, n long, bytes binary")
    partly = cut.groupBy("task").applyInPandas(_compare, "key long, first int, last int")

    whole = found.select("key", "first", "last", "whole", "gram").join(distinct.filter("n > 1").select("whole", "gram"), ["whole", "gram"], "left_semi").drop("whole", "gram")
    ranges = whole.unionByName(found.filter("whole is null").select("key", "first", "last")).unionByName(partly)
    ranges = ranges.distinct().groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("r")).select("key", "r.first", "r.last")
    return rows.join(ranges, "key", "left").select("doc_id", "text", "first", "last").mapInPandas(
        _without, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated strings of 400 bytes."""
    return drop_repeated_strings(documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
