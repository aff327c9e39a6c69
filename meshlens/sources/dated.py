"""Samples of one metric stored by day, for queries about short stretches of time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meshlens.session import table_path
from meshlens.sources.tables import read_samples
from meshlens.sources.versions import VersionedTable, files_digest


def dated_samples(spark: SparkSession, root: str, metric: str) -> DataFrame:
    """The distinct samples of a metric, one folder per UTC ``date``, sorted by
    series and time.  They are written when first asked for, and again when the
    sample table's files have changed."""
    store = VersionedTable(spark, table_path(spark, "dated_samples", root, metric))
    files = files_digest(spark, root, "scrape_samples")
    if store.version(files) is None:
        s = read_samples(spark, root, [metric], distinct=True).withColumn("date", F.to_date("ts"))
        store.add(s.repartitionByRange("date", "labels", "ts").sortWithinPartitions("date", "labels", "ts"), files, ["date"])
    return store.read(files)


def in_time(samples: DataFrame, start: Column, end: Column) -> DataFrame:
    """Samples from ``start`` to ``end`` (constant columns, ends included); no other day is read."""
    return samples.filter(F.col("date").between(start.cast("date"), end.cast("date")) & F.col("ts").between(start, end))


def trailing(samples: DataFrame, length: timedelta) -> DataFrame:
    """Samples of the time up to the newest one.  It is sought in the last day only."""
    day = samples.agg(F.max("date")).first()[0]
    newest = samples.filter(F.col("date") == F.lit(day)).agg(F.unix_micros(F.max("ts"))).first()[0]
    end = F.timestamp_micros(F.lit(newest).cast("long"))
    return in_time(samples, end - F.lit(length), end)
