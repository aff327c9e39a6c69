"""Shards of near-equal size by histogram sort.

Rows are ordered by a hash of their text and then by a hash of their id, so
the order is random for training but keeps equal texts together.  Each round
counts the exact bytes and rows below a grid of candidate keys and narrows the
grid around every splitter that is still too far from its target.  Once all
splitters are placed, a single exchange moves each row to its final place.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.llm.common import documents, saved, text_bytes

ROW_OVERHEAD = 8          # bytes that every stored row takes besides its text
TOLERANCE = 0.002         # allowed distance of a splitter from its target, as a share of a shard
FIRST_BITS, NEXT_BITS = 14, 10   # key bits that the first and each later grid resolves
KEY_BITS = 128            # 64 of the text hash, then 64 of the id hash
CELLS = "digit int, base int, splitters array<struct<k1: long, k2: long>>"


@dataclass
class _Splitter:
    """A boundary: the exact bytes and rows whose key lies below ``key``.
    ``low`` is the prefix of ``bits`` bits still being searched."""
    target: float
    key: int = 0
    bytes_below: int = 0
    rows_below: int = 0
    low: int = 0
    bits: int = 0
    done: bool = False


def _signed(word: int) -> int:
    """A 64-bit word in unsigned order as Spark's signed long in the same order."""
    return word - (1 << 63)


def _grid(keys: DataFrame, prefixes: list[int], bits: int, step: int) -> dict[int, list[tuple[int, int, int]]]:
    """Exact bytes and rows of every non-empty cell of ``step`` bits under each
    prefix of ``bits`` bits.  The result is bounded by prefixes x 2^step."""
    word, shift = ("k1", 0) if bits < 64 else ("k2", 64)
    inside = bits - shift
    step = min(step, 64 - inside)
    unsigned = F.col(word).bitwiseXOR(F.lit(-(1 << 63)))
    cell = F.shiftrightunsigned(F.shiftleft(unsigned, inside), 64 - step) if inside else F.shiftrightunsigned(unsigned, 64 - step)
    if bits == 0:
        parent = F.lit(0).cast("long")
        rows = keys
    elif bits < 64:
        parent = F.shiftrightunsigned(unsigned, 64 - bits)
        rows = keys.filter(parent.isin(prefixes))
    else:
        # All bits of the text hash are fixed, so the few heavy texts are named by it.
        heavy = sorted({_signed(p >> inside) for p in prefixes})
        low = F.shiftrightunsigned(unsigned, 64 - inside) if inside else F.lit(0).cast("long")
        parent = F.struct(F.col("k1").alias("a"), low.alias("b"))
        rows = keys.filter(F.col("k1").isin(heavy))
    found: dict[int, list[tuple[int, int, int]]] = {}
    wanted = set(prefixes)
    for r in rows.groupBy(parent.alias("p"), cell.alias("c")).agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect():
        p = r.p if bits < 64 else ((r.p.a + (1 << 63)) << inside) + r.p.b
        if p in wanted:
            found.setdefault(p, []).append((r.c, r.b, r.n))
    return {p: sorted(cells) for p, cells in found.items()}


def find_splitters(keys: DataFrame, parts: int, tolerance: float) -> list[_Splitter]:
    """Boundaries that cut ``keys`` (k1, k2, size) into ``parts`` ranges of
    near-equal bytes."""
    grid = _grid(keys, [0], 0, FIRST_BITS)
    cells = grid.get(0, [])
    total = sum(c[1] for c in cells)
    splitters = [_Splitter(total * j / parts, done=not cells) for j in range(1, parts)]
    step = FIRST_BITS
    while open_ones := [s for s in splitters if not s.done]:
        bits = open_ones[0].bits
        if bits:
            step = min(NEXT_BITS, 64 - bits % 64)
            grid = _grid(keys, sorted({s.low for s in open_ones}), bits, step)
        for s in open_ones:
            below, count, best = s.bytes_below, s.rows_below, None
            for cell, size, n in grid[s.low]:
                inner = (s.low << step) + cell
                edges = ((inner, below, count), (inner + 1, below + size, count + n))
                for prefix, b, c in edges:
                    if best is None or abs(b - s.target) < abs(best[1] - s.target):
                        best = (prefix, b, c)
                if below + size >= s.target:
                    straddling = (inner, below, count)
                    break
                below, count = below + size, count + n
            else:
                straddling = None
            s.bits = bits + step
            if straddling is None or abs(best[1] - s.target) <= tolerance or s.bits == KEY_BITS:
                s.key, s.bytes_below, s.rows_below = best[0] << (KEY_BITS - s.bits), best[1], best[2]
                s.done = True
            else:
                s.low, s.bytes_below, s.rows_below = straddling
    return splitters


def _cells(spark: SparkSession, splitters: list[_Splitter]) -> DataFrame:
    """For each first digit of the key (2^14 at most): how many splitters lie
    below all of its keys, and the splitters inside it."""
    keys = sorted(s.key for s in splitters)
    rows, width = [], KEY_BITS - FIRST_BITS
    for digit in range(1 << FIRST_BITS):
        low, high = bisect_right(keys, digit << width), bisect_right(keys, ((digit + 1) << width) - 1)
        inside = [(_signed(k >> 64), _signed(k & ((1 << 64) - 1))) for k in keys[low:high]]
        rows.append((digit, low, inside))
    return spark.createDataFrame(rows, CELLS)


def shard_by_bytes(df: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id",
                   tolerance: float = TOLERANCE) -> DataFrame:
    """Put every row into one of ``shards`` shards whose total sizes are near equal.

    Adds ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard``
    and ``slot`` (place in the shard, from 0 without gaps); columns of those
    names are replaced.  The rows come out partitioned by shard and in order,
    ready to be written.

    Equal texts stay in one shard unless a group of them is too large for the
    tolerance; it is then split by id.  Only rows equal in text and id are
    never separated.  A null text counts as no bytes; an empty table gives an
    empty result; a shard is empty only if there are too few rows.
    """
    spark = df.sparkSession
    key = F.xxhash64(F.col(text)), F.xxhash64(F.col(doc_id).cast("string"))
    size = text_bytes(F.col(text)) + ROW_OVERHEAD
    keys = saved(df.select(key[0].alias("k1"), key[1].alias("k2"), size.alias("size")), "shard-keys")
    # Several ranges a shard keep the tasks of the final exchange small.
    ranges = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    splitters = find_splitters(keys, shards * ranges, tolerance * keys_share(keys, shards))
    starts = [0, *(s.rows_below for s in splitters)]
    places = spark.createDataFrame([(p, p // ranges, starts[p] - starts[p - p % ranges]) for p in range(len(starts))],
                                   "_range int, shard int, _start long")
    digit = F.shiftrightunsigned(F.col("_k1").bitwiseXOR(F.lit(-(1 << 63))), 64 - FIRST_BITS).cast("int")
    own = df.drop("size", "text_crc32", "shard", "slot").withColumns({
        "size": size, "text_crc32": F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")), "_k1": key[0], "_k2": key[1]})
    own = own.withColumn("_digit", digit).join(F.broadcast(_cells(spark, splitters).withColumnRenamed("digit", "_digit")), "_digit")
    at = F.struct(F.col("_k1").alias("k1"), F.col("_k2").alias("k2"))
    own = own.withColumn("_range", F.col("base") + F.size(F.filter("splitters", lambda s: s <= at))).drop("base", "splitters", "_digit")
    placed = own.repartitionById(shards * ranges, F.col("_range")).sortWithinPartitions("_k1", "_k2")
    placed = placed.withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    return (placed.join(F.broadcast(places), "_range").withColumn("slot", F.col("_place") + F.col("_start"))
            .drop("_range", "_start", "_place", "_k1", "_k2"))


def keys_share(keys: DataFrame, shards: int) -> float:
    """Mean bytes of a shard."""
    return (keys.agg(F.sum("size")).first()[0] or 0) / shards


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes: the size, text checksum,
    shard and slot of each."""
    out = shard_by_bytes(documents(spark, folder), 24)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
