"""Events joined with the periods that hold them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def within_periods(events: DataFrame, periods: DataFrame, keys: Sequence[str], ts: str = "ts", first: str = "first_ts",
                   last: str = "last_ts", bucket_s: int = 900) -> DataFrame:
    """Each event with every period of equal ``keys`` that holds it, ends included.

    Both sides are joined on time buckets besides the keys, so an event only meets
    the periods of its own quarter of an hour, and a long period only the events of
    one bucket at a time.  A bucket holds an event once, so no pair comes twice."""
    bucket = lambda c: F.floor(F.unix_micros(c) / F.lit(bucket_s * 1_000_000)).cast("long")
    spread = periods.filter(F.col(first) <= F.col(last)).withColumn("_bucket", F.explode(F.sequence(bucket(first), bucket(last))))
    joined = events.withColumn("_bucket", bucket(ts)).join(spread, [*keys, "_bucket"])
    return joined.filter(F.col(ts).between(F.col(first), F.col(last))).drop("_bucket")
