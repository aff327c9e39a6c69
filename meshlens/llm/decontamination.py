"""Find benchmark items that stand in documents, verbatim, slightly edited or in part.

Long items are cut into overlapping passages.  An edit destroys at most q of a
passage's q-grams (runs of q letters), so a region within the edit budget still
shares many of them with the passage, all near one diagonal: the place in the
text less the place in the passage.

One pass over the documents marks every q-gram that any passage holds and cuts
out the stretches with many marks.  Only these, each text once, meet the
passages, in blocks of bounded size: shared q-grams are counted in overlapping
bands of diagonals, and bands with enough are aligned with the passage to get
the exact number of edits.  Items too short for that are sought verbatim.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.llm.common import documents, saved
from meshlens.llm.substring_dedup import PrefixHashes
from meshlens.sources.tables import read_table

Q = 10
BUDGET = 0.07             # edits allowed, as a share of the passage's length
SHORT = 40                # items of fewer bytes are sought verbatim, as whole words
PASSAGE = 200             # most bytes of a passage
STRETCH = 4_000           # longer stretches of a document are compared in overlapping parts
BLOCK_BYTES = 2_000_000   # passages that a task compares with stretches
SHARE_BYTES = 1_000_000   # stretches that a task compares with a block of passages
TABLE_BITS = 28           # largest table of marks, 32 MB; a fuller one lets more stretches through

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyz"))


def normal(text: bytes | None) -> bytes:
    """A-Z in lower case, white space as single blanks."""
    return b" ".join((text or b"").lower().split())


def passages(item: bytes) -> list[bytes]:
    """An item in passages of equal length that each begin half a passage after
    the last; an item of up to PASSAGE bytes is a single one."""
    n = -(-len(item) // PASSAGE)
    size = -(-len(item) // n)
    return [item[s:s + size] for s in np.linspace(0, len(item) - size, 2 * n - 1).astype(int)]


def allowed(length: np.ndarray) -> np.ndarray:
    """Edits allowed in passages of these lengths; some q-grams always survive them."""
    return np.minimum((length * BUDGET).astype(int), (length - Q) // Q)


def _grams(text: bytes) -> np.ndarray:
    """A 64-bit code of the Q bytes at each place."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.empty(len(text) - 7, np.uint64)
    for i in range(min(8, len(eight))):
        eight[i::8] = np.frombuffer(text, "<u8", (len(text) - i) // 8, i)
    return (eight[:n] * _ODD + eight[Q - 8:]) * _ODD


def _edges(text: bytes) -> np.ndarray:
    """For each place, the end included, whether no run of a-z and digits crosses it."""
    own = _LETTER[np.frombuffer(text, np.uint8)]
    return np.concatenate([[True], ~(own[1:] & own[:-1]), [True]])


class Marks:
    """Tells which parts of a text may belong to a passage."""

    def __init__(self, lengths: list[int], bits: int, words: pd.DataFrame):
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << (bits - 6), np.uint64)
        self.table[words["word"]] = words["bits"].to_numpy(np.int64).view(np.uint64)
        self.short = [n for n in lengths if n < SHORT]
        # Passages of about one length share a window that is long enough for each
        # of them, and the least number of marks that any of them needs in it.
        length = np.array([n for n in lengths if n >= SHORT], int)
        edits, group = allowed(length), np.floor(np.log(length) / np.log(1.2))
        needed = length - Q + 1 - Q * edits
        self.windows = [(int((length + edits)[group == g].max()), int(needed[group == g].min())) for g in np.unique(group)]
        self.reach = int((length + 2 * edits).max(initial=0))

    def held(self, codes: np.ndarray) -> np.ndarray:
        slot = codes >> self.shift
        return (self.table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)

    def stretches(self, text: bytes) -> set[bytes]:
        """Parts of a text such that each place within the edit budget of a passage
        lies in one of them as a whole."""
        marks = np.concatenate([[0], np.cumsum(self.held(_grams(text)), dtype=np.int32)])
        near = []
        for width, least in self.windows:
            width = min(width, len(marks) - 1)
            if marks[-1] >= least:
                starts = np.flatnonzero(marks[width:] - marks[:len(marks) - width] >= least)
                for s in np.split(starts, np.flatnonzero(np.diff(starts) > self.reach) + 1) if len(starts) else []:
                    near.append((max(0, int(s[0]) - self.reach), int(s[-1]) + width + self.reach))
        merged: list[tuple[int, int]] = []
        for start, end in sorted(near):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(end, merged[-1][1])
            else:
                merged.append((start, end))
        return {text[at:min(end, at + STRETCH + self.reach)] for start, end in merged for at in range(start, min(end, len(text)), STRETCH)}

    def words(self, text: bytes) -> set[bytes]:
        """Runs of whole words that may be a short item."""
        if not self.short or not text:
            return set()
        hashes, edge, out = PrefixHashes(text), _edges(text), set()
        for n in self.short:
            starts = np.flatnonzero(edge[:-n] & edge[n:])
            out |= {text[s:s + n] for s in starts[self.held(hashes.part(starts, starts + n))].tolist()}
        return out


class PassageIndex:
    """The q-grams of a block of passages."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        length = np.array([len(t) for t in texts])
        self.edits = allowed(length)
        self.needed = length - Q + 1 - Q * self.edits
        grams = [_grams(t) for t in texts]
        codes = np.concatenate(grams)
        order = np.argsort(codes, kind="stable")
        self.codes, self.owner = codes[order], np.repeat(np.arange(len(texts)), list(map(len, grams)))[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.reach = int((length + 2 * self.edits).max())
        self.aligned = lru_cache(20_000)(self._aligned)

    def found(self, text: bytes) -> dict[int, int]:
        """Passage number: fewest edits, for each passage that stands in the text."""
        out: dict[int, int] = {}
        own = _grams(text)
        first, last = np.searchsorted(self.codes, own, "left"), np.searchsorted(self.codes, own, "right")
        count = last - first
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        passage, place = self.owner[at], self.place[at]
        step = np.maximum(self.edits[passage], 1)
        band = (np.repeat(np.arange(len(own)), count) - place + self.reach) // step
        shared = np.unique(np.stack([np.tile(passage, 2), np.concatenate([band, band - 1]), np.tile(place, 2)]), axis=1)
        bands, n = np.unique(shared[:2], axis=1, return_counts=True)
        for i, b in bands[:, n >= self.needed[bands[0]]].T.tolist():
            k = int(self.edits[i])
            low = b * max(k, 1) - self.reach - k
            width = 2 * max(k, 1) + 2 * k + 1
            region = b"\0" * -low + text[max(0, low):low + width + len(self.texts[i])]
            edits = self.aligned(i, region, width)
            if edits <= k:
                out[i] = min(edits, out.get(i, edits))
        return out

    def _aligned(self, passage: int, region: bytes, width: int) -> int:
        """Fewest edits that turn the passage into a part of the region, within
        ``width`` diagonals; more than allowed as soon as that is sure."""
        own = np.frombuffer(self.texts[passage], np.uint8)
        text = np.zeros(len(own) + width, np.int16)
        text[:len(region)] = np.frombuffer(region, np.uint8)[:len(text)]
        line, row = np.arange(width), np.zeros(width, np.int64)
        for i, letter in enumerate(own):
            step = row + (text[i:i + width] != letter)
            step[:-1] = np.minimum(step[:-1], row[1:] + 1)
            row = np.minimum.accumulate(step - line) + line
            if row.min() > self.edits[passage]:
                break
        return int(row.min())


def _cut(batches):
    for batch in batches:
        rows = [(i, p) for i, t in enumerate(batch["t"].to_pylist()) if (own := normal(t)) for p in passages(own)]
        yield _owned("item_id", batch["item_id"], [i for i, _ in rows], passage=pa.array([p for _, p in rows], pa.binary()))


def _owned(name: str, ids: pa.Array, rows: list[int], **columns: pa.Array) -> pa.RecordBatch:
    """Columns beside the ids of the rows that they come from."""
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows, pa.int64())), *columns.values()], [name, *columns])


def _marks(texts: DataFrame) -> Marks:
    """The table of marks, put together from the passages by Spark.  What reaches
    the driver is bounded by TABLE_BITS and by the number of different lengths."""
    lengths = texts.groupBy(F.octet_length("passage").alias("n")).count().collect()
    bits = min(TABLE_BITS, max(20, (16 * sum(r["n"] * r["count"] for r in lengths)).bit_length()))

    def slots(batches):
        for batch in batches:
            codes = [_grams(t) if len(t) >= SHORT else PrefixHashes(t).every(len(t)) for t in batch["passage"]]
            slot = np.unique(np.concatenate([np.zeros(0, np.uint64), *codes]) >> np.uint64(64 - bits))
            yield pd.DataFrame({"word": (slot >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (slot & np.uint64(63))).view(np.int64)})

    words = texts.mapInPandas(slots, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return Marks(sorted(r["n"] for r in lengths), bits, words.toPandas())


def _compare(stretches: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    rows = []
    if len(stretches) and len(block):
        index = PassageIndex(block["passage"].tolist())
        rows = [(s, index.texts[i], edits) for s in stretches["part"] for i, edits in index.found(s).items()]
    return pd.DataFrame(rows, columns=["part", "passage", "edits"])


def benchmark_matches(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every pair of a document and a benchmark item that stands in it: doc_id,
    item_id, edits and n_bytes.

    An item of up to 200 bytes must stand there as a whole, with edits (letters
    added, dropped or changed) of at most 7 % of its length.  Of a longer item one
    passage is enough, so that each excerpt of 300 bytes is found.  An item under
    40 bytes must stand there verbatim and not within a longer word.  ``edits`` is
    the least number in any passage found, ``n_bytes`` the length of the longest.

    Case (A-Z) and the kind and amount of white space don't count.  Null and empty
    texts match nothing.  Repeated rows, and rows of one id, count as one.
    """
    owners = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("binary").alias("t"))
    owners = saved(owners.mapInArrow(_cut, f"item_id {owners.schema['item_id'].dataType.simpleString()}, passage binary").distinct(), "passages")
    texts = owners.select("passage").distinct()
    marks = docs.sparkSession.sparkContext.broadcast(_marks(texts))

    def suspects(batches):
        for batch in batches:
            rows = []
            for i, t in enumerate(batch["t"]):
                own = normal(t.as_py())
                rows += [(i, False, part) for part in marks.value.stretches(own)] + [(i, True, part) for part in marks.value.words(own)]
            yield _owned("doc_id", batch["doc_id"], [i for i, _, _ in rows], verbatim=pa.array([v for _, v, _ in rows], pa.bool_()),
                         part=pa.array([p for _, _, p in rows], pa.binary()))

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("t"))
    found = saved(rows.mapInArrow(suspects, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, verbatim boolean, part binary"), "suspects")

    # Every share of the stretches meets every block of passages.
    parts = saved(found.filter("not verbatim").select("part").distinct(), "stretches")
    long = texts.filter(F.octet_length("passage") >= SHORT)
    shares, blocks = (int(df.agg(F.sum(F.octet_length(c))).first()[0] or 0) // most + 1
                      for df, c, most in ((parts, "part", SHARE_BYTES), (long, "passage", BLOCK_BYTES)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    parts = parts.select("part", F.pmod(F.xxhash64("part"), F.lit(shares)).alias("share"), every(blocks).alias("block"))
    long = long.select("passage", F.pmod(F.xxhash64("passage"), F.lit(blocks)).alias("block"), every(shares).alias("share"))
    near = parts.groupBy("block", "share").cogroup(long.groupBy("block", "share")).applyInPandas(_compare, "part binary, passage binary, edits int")

    near = found.filter("not verbatim").join(near, "part").select("doc_id", "passage", "edits")
    same = found.filter("verbatim").select("doc_id", F.col("part").alias("passage"), F.lit(0).alias("edits"))
    return near.unionByName(same).join(owners, "passage").groupBy("doc_id", "item_id").agg(
        F.min("edits").alias("edits"), F.max(F.octet_length("passage")).alias("n_bytes"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items in all documents, with the number of edits."""
    return benchmark_matches(documents(spark, folder), read_table(spark, folder, "benchmark"))
