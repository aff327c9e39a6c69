"""Batch ingestion: raw scrapes, query answers, sidecar logs and the access
log become clean tables, with every rejected line or row kept in a
quarantine table beside them.  Input is parsed once: the parsed rows are stored, and
both tables are made from them.

Each job writes under the shared checkpoint folder (``table_path``) with
``overwrite`` of the whole table, so a rerun or a restart after a failure replaces its own output instead of
appending to it, and returns the table as read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.functions.labels import parse_labels, series_key
from meshlens.session import table_path
from meshlens.sources import exposition, proxy_logs, query_api
from meshlens.sources.tables import once, read_table

ACCESS_LOG_COLUMNS = ["request_id", "reporter", "ts", "date", "logged_at", "source_app", "destination_app", "host",
                      "protocol", "method", "path", "response_code", "grpc_status", "response_flags", "duration_ms",
                      "bytes_sent", "bytes_received", "user_id", "trace_id", "headers"]


def _write_read(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "static").partitionBy(partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _keep(spark: SparkSession, job: str, root: str) -> Callable[[DataFrame], DataFrame]:
    return lambda parsed: _write_read(spark, parsed, table_path(spark, job, root, "parsed"))


def scrape_page_samples(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    pages = read_table(spark, root, "scrape_pages")
    return exposition.scrape_samples_from_pages(pages)


def ingest_scrape_pages(spark: SparkSession, root: str) -> DataFrame:
    """Samples parsed from archived scrape responses (plus one ``up`` sample
    per scrape); unparseable lines go to a rejects table."""
    samples, rejects = exposition.scrape_samples_from_pages(read_table(spark, root, "scrape_pages"), _keep(spark, "scrape_pages", root))
    rejects.write.mode("overwrite").parquet(table_path(spark, "scrape_pages", root, "rejects"))
    return _write_read(spark, samples, table_path(spark, "scrape_pages", root, "samples"))


def merge_series(spark: SparkSession, root: str) -> DataFrame:
    """Samples of the scrape store and of parsed scrape pages in one set,
    every observation kept (repeats included), tagged with their source."""
    store = read_table(spark, root, "scrape_samples", ["metric", "labels", "ts", "value"])
    pages, _ = scrape_page_samples(spark, root)
    both = (store.withColumn("source", F.lit("store"))
            .unionByName(pages.select("metric", "labels", "ts", "value").withColumn("source", F.lit("pages"))))
    return both.select("source", series_key("metric", parse_labels("labels")).alias("series_key"), "ts", "value")


def query_samples(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return query_api.parse_responses(read_table(spark, root, "query_responses"))


def ingest_query_responses(spark: SparkSession, root: str) -> DataFrame:
    """Samples of saved instant and range answers with their result
    position; unusable responses are listed with a reason."""
    samples, rejects = query_api.parse_responses(read_table(spark, root, "query_responses"), _keep(spark, "query_responses", root))
    rejects.write.mode("overwrite").parquet(table_path(spark, "query_responses", root, "rejects"))
    out = samples.select("response_id", "position", "labels", "ts", "value")
    return _write_read(spark, out, table_path(spark, "query_responses", root, "samples"))


def instant_first_value(spark: SparkSession, root: str) -> DataFrame:
    """Per instant answer with a result, the first series' value and the
    number of series it held."""
    samples, _ = query_samples(spark, root)
    first = query_api.first_series(samples.filter(F.col("endpoint") == "/api/v1/query"))
    return first.select("response_id", "ts", "labels", "value", "n_series")


def ingest_proxy_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log entries with multi-line messages; rejected lines are kept with a
    reason."""
    entries, rejects = proxy_logs.assemble_entries(read_table(spark, root, "proxy_logs"), _keep(spark, "proxy_logs", root))
    rejects.write.mode("overwrite").parquet(table_path(spark, "proxy_logs", root, "rejects"))
    return _write_read(spark, entries, table_path(spark, "proxy_logs", root, "entries"))


def log_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Warnings and errors of the sidecars by message pattern: the first line with
    each run of letters and digits that holds a digit replaced by ``#``."""
    entries, _ = proxy_logs.assemble_entries(read_table(spark, root, "proxy_logs"))
    pattern = F.regexp_replace(F.substring_index("message", "\n", 1), "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")
    key = ["level", "scope", "pattern"]
    # One row per file first, so that no task holds the set of a pattern's files.
    files = entries.filter(F.col("level").isin("warn", "error")).groupBy("level", "scope", pattern.alias("pattern"), "file").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return files.groupBy(*key).agg(F.sum("n").alias("n"), F.count("*").alias("files"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def access_log_invalid_reason(path: str = "path", duration: str = "duration_ms", code: str = "response_code"):
    """Why an access-log row is invalid, or null: a missing path, or a
    missing or negative duration on a request that got a response."""
    d = F.col(duration)
    return (F.when(F.col(path).isNull(), F.lit("missing path"))
            .when((F.col(code) != 0) & d.isNull(), F.lit("missing duration"))
            .when((F.col(code) != 0) & (d < 0), F.lit("negative duration")))


def ingest_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Validate and de-duplicate the access log into a request table partitioned by
    date.  Invalid rows go to partitions of their own (``rejected``), with the reason,
    so that one pass writes both."""
    r = once(read_table(spark, root, "mesh_requests"), ["request_id", "reporter"]).withColumn("reason", access_log_invalid_reason())
    r = r.withColumns({"date": F.to_date("ts"), "rejected": F.col("reason").isNotNull()})
    path = table_path(spark, "access_log", root)
    r.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("rejected", "date").parquet(path)
    return spark.read.schema(r.schema).parquet(path).filter(~F.col("rejected")).select(*ACCESS_LOG_COLUMNS)


# Reference SQL (DuckDB over the raw tables) for the validated request table.
INGEST_ACCESS_LOG_SQL = """
SELECT DISTINCT request_id, reporter, ts, CAST(ts AS DATE) AS date, logged_at, source_app, destination_app, host,
  protocol, method, path, response_code, grpc_status, response_flags, duration_ms, bytes_sent, bytes_received,
  user_id, trace_id, headers
FROM mesh_requests
WHERE path IS NOT NULL AND NOT (response_code <> 0 AND (duration_ms IS NULL OR duration_ms < 0))
"""

INSTANT_FIRST_VALUE_SQL = """
WITH ok AS (SELECT response_id, body::JSON AS j FROM query_responses
            WHERE endpoint = '/api/v1/query' AND http_status = 200 AND json_valid(body)
              AND json_extract_string(body, '$.status') = 'success'
              AND json_type(body, '$.data.result') = 'ARRAY' AND json_array_length(body, '$.data.result') > 0),
f AS (SELECT response_id, json_extract(j, '$.data.result[0]') AS s,
             CAST(json_array_length(j, '$.data.result') AS INTEGER) AS n_series FROM ok),
v AS (SELECT response_id, n_series, coalesce(json_extract(s, '$.metric'), '{}') AS metric,
             json_extract(s, '$.value[0]') AS t, json_extract_string(s, '$.value[1]') AS x FROM f
      WHERE json_extract(s, '$.value') IS NOT NULL)
SELECT response_id,
  make_timestamp(CAST(round(CAST(CAST(t AS VARCHAR) AS DECIMAL(24, 6)) * 1000) AS BIGINT) * 1000) AS ts,
  to_json(map_from_entries(list_sort(list_transform(json_keys(metric),
    lambda k: {'key': k, 'value': json_extract_string(metric, '$."' || k || '"')})))) AS labels,
  CASE WHEN lower(trim(x)) = 'nan' THEN 'nan'::DOUBLE WHEN lower(trim(x)) IN ('+inf', 'inf') THEN 'inf'::DOUBLE
       WHEN lower(trim(x)) = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(trim(x) AS DOUBLE) END AS value,
  n_series
FROM v
"""

INGEST_QUERY_RESPONSES_SQL = """
WITH ok AS (SELECT response_id, body::JSON AS j FROM query_responses
            WHERE http_status = 200 AND json_valid(body) AND json_extract_string(body, '$.status') = 'success'
              AND json_type(body, '$.data.result') = 'ARRAY'),
s AS (SELECT response_id, j, unnest(range(CAST(json_array_length(j, '$.data.result') AS BIGINT))) AS position FROM ok),
e AS (SELECT response_id, position, json_extract(j, '$.data.result[' || position || ']') AS s FROM s),
p AS (SELECT response_id, position, coalesce(json_extract(s, '$.metric'), '{}') AS metric,
             CASE WHEN json_extract(s, '$.value') IS NOT NULL THEN [json_extract(s, '$.value')]
                  ELSE coalesce(CAST(json_extract(s, '$.values') AS JSON[]), []) END AS pairs FROM e),
x AS (SELECT response_id, position, metric, unnest(pairs) AS pair FROM p)
SELECT response_id, CAST(position AS INTEGER) AS position,
  to_json(map_from_entries(list_sort(list_transform(json_keys(metric),
    lambda k: {'key': k, 'value': json_extract_string(metric, '$."' || k || '"')})))) AS labels,
  make_timestamp(CAST(round(CAST(CAST(json_extract(pair, '$[0]') AS VARCHAR) AS DECIMAL(24, 6)) * 1000) AS BIGINT)
                 * 1000) AS ts,
  CASE WHEN lower(trim(json_extract_string(pair, '$[1]'))) = 'nan' THEN 'nan'::DOUBLE
       WHEN lower(trim(json_extract_string(pair, '$[1]'))) IN ('+inf', 'inf') THEN 'inf'::DOUBLE
       WHEN lower(trim(json_extract_string(pair, '$[1]'))) = '-inf' THEN '-inf'::DOUBLE
       ELSE TRY_CAST(trim(json_extract_string(pair, '$[1]')) AS DOUBLE) END AS value
FROM x
"""
