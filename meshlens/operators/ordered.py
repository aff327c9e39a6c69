"""Ordered look-backs along very long sequences without one task per sequence.

"The latest marked row before this one in the same file" is normally a
window over the whole file.  A file (or any sequence key) can be hot, so the
look-back is split in two levels: rows are cut into fixed blocks of the
ordering id, a window runs inside each (sequence, block), and a small
per-block summary carries the last marked row of earlier blocks forward.
The summary has one row per block, so its window is tiny, and each task
holds at most one block of one sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_BLOCK = 1 << 16


def carry_forward(df: DataFrame, part: Sequence[str], order: str, value: Column, out: str,
                  inclusive: bool = True, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the non-null ``value`` of the latest row at (``inclusive``)
    or strictly before each row, by ``order`` (a bigint id, unique within
    ``part``), within ``part``; null when there is none."""
    part = list(part)
    blk = F.floor(F.col(order) / F.lit(block)).cast("long")
    d = df.withColumn("__cf_blk", blk).withColumn("__cf_val", value)
    end = 0 if inclusive else -1
    w_in = Window.partitionBy(*part, "__cf_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("__cf_in", F.last("__cf_val", ignorenulls=True).over(w_in))
    # One row per block: its last marked value (max_by skips rows whose
    # ordering is null), then the last such value of any earlier block.  The
    # aggregate reuses the window's partitioning, and the per-block table is
    # small enough to travel to the rows instead of the rows to it.
    blocks = d.groupBy(*part, "__cf_blk").agg(
        F.max_by("__cf_val", F.when(F.col("__cf_val").isNotNull(), F.col(order))).alias("__cf_blast"))
    w_blk = Window.partitionBy(*part).orderBy("__cf_blk").rowsBetween(Window.unboundedPreceding, -1)
    lookup = blocks.select(*part, "__cf_blk", F.last("__cf_blast", ignorenulls=True).over(w_blk).alias("__cf_prev"))
    j = d.join(lookup, part + ["__cf_blk"], "left")
    return j.withColumn(out, F.coalesce("__cf_in", "__cf_prev")).drop("__cf_blk", "__cf_val", "__cf_in", "__cf_prev")
