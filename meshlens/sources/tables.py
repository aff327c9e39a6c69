"""Reading the telemetry tables.

Each table is Parquet under ``<root>/<name>.parquet``.  Readers never infer a
schema from data and select only the columns a job asks for, so Parquet
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F



def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_location(root, name))
    return df.select(*columns) if columns else df


def once(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Each row once, where rows equal in ``keys`` are exact copies.

    Because copies are equal in every column, a ``distinct`` over the keys
    and the needed columns removes them exactly.  It runs as a hash
    aggregate with map-side combining, whereas dropping duplicates by key
    keeps the other columns through ``first()``, which for text columns
    needs a sort on both sides of the shuffle.  Only the needed columns are
    read and shuffled."""
    cols = list(dict.fromkeys([*keys, *(columns or df.columns)]))
    out = df.select(*cols).distinct()
    return out.select(*columns) if columns else out


def read_samples(spark: SparkSession, root: str, metrics: Sequence[str] | None = None,
                 distinct: bool = False, table: str = "scrape_samples") -> DataFrame:
    """Scraped samples ``metric, labels, ts, value``, optionally only some
    metrics (pushed down to the scan) and with exact repeats removed."""
    df = read_table(spark, root, table, ["metric", "labels", "ts", "value"])
    if metrics is not None:
        df = df.filter(F.col("metric").isin(list(metrics)))
    if distinct:
        df = once(df, ["metric", "labels", "ts"])
    return df


def read_requests(spark: SparkSession, root: str, columns: Sequence[str] | None = None,
                  reporter: str | None = None) -> DataFrame:
    """Access-log rows with exact repeats removed.  Rows equal in
    (request_id, reporter) are copies, so that pair is the de-duplication
    key; an optional reporter filter is pushed to the scan first."""
    df = read_table(spark, root, "mesh_requests")
    if reporter is not None:
        df = df.filter(F.col("reporter") == reporter)
    return once(df, ["request_id", "reporter"], columns)
