"""Jobs over the scraped sample store: identities, selections, rates and
grid alignment of every series."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from meshlens.functions.labels import series_key as key_of, with_label_map
from meshlens.operators import labels as L
from meshlens.operators import series as S
from meshlens.session import table_path
from meshlens.sources.dated import dated_samples, in_time, trailing as trailing_samples
from meshlens.sources.tables import read_samples, read_table

COUNTER_SUFFIXES = ("_total", "_bucket", "_sum", "_count")
MEMORY_METRIC = "process_resident_memory_bytes"


def _keyed(df: DataFrame) -> DataFrame:
    """Add ``lmap`` and ``series_key`` to rows carrying metric and labels."""
    return with_label_map(df).withColumn("series_key", key_of("metric", "lmap"))


def counter_samples(spark: SparkSession, root: str) -> DataFrame:
    s = read_samples(spark, root)
    cond = F.lit(False)
    for suffix in COUNTER_SUFFIXES:
        cond = cond | F.col("metric").endswith(suffix)
    return s.filter(cond)


def series_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per-second reset-corrected growth of every counter series over a
    trailing minute, every 15 s."""
    r = S.rate(counter_samples(spark, root), keys=["metric", "labels"], window_s=60, step_s=15)
    return _keyed(r).select("series_key", "ts", "rate")


def series_irate(spark: SparkSession, root: str) -> DataFrame:
    """Instant rate of every counter series from its last two samples in a
    trailing minute, every 15 s."""
    r = S.irate(counter_samples(spark, root), keys=["metric", "labels"], window_s=60, step_s=15)
    return _keyed(r).select("series_key", "ts", "irate")


def request_range_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each request-counter sample in every trailing one-minute window,
    evaluated every 15 s, that contains it."""
    s = S.distinct_samples(read_samples(spark, root, ["istio_requests_total"]))
    w = S.range_windows(_keyed(s), window_s=60, step_s=15)
    return w.select("series_key", "window_end", "ts", "value")


def _memory_grid(spark: SparkSession, root: str) -> DataFrame:
    s = read_samples(spark, root, [MEMORY_METRIC])
    a = S.align_to_grid(s, keys=["metric", "labels"], step_s=60, lookback_s=300)
    return _keyed(a)


def memory_on_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each resident-memory series' latest value at every minute tick,
    looking back at most 5 minutes."""
    return _memory_grid(spark, root).select("series_key", "ts", "value", "sample_ts")


def memory_by_app(spark: SparkSession, root: str) -> DataFrame:
    """Total aligned resident memory per ``app`` label at every minute tick;
    a series without the label counts under ''."""
    a = _memory_grid(spark, root).withColumn("app", F.coalesce(F.col("lmap")["app"], F.lit("")))
    return S.sum_by(a, ["app"]).select("app", "ts", "value", "n_series")


def memory_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, minimum, maximum and mean of the finite samples of every
    resident-memory series over the whole period."""
    s = S.distinct_samples(read_samples(spark, root, [MEMORY_METRIC]))
    st = S.series_stats(s, by=["metric", "labels"])
    return _keyed(st).select("series_key", "n", "min", "max", "mean")


def series_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct series with its canonical key, label count and number
    of distinct samples."""
    s = read_samples(spark, root)
    g = s.groupBy("metric", "labels").agg(F.count_distinct("ts").alias("n_samples"))
    return _keyed(g).select("series_key", "metric", F.size("lmap").cast("int").alias("n_labels"), "n_samples")


def select_error_requests(spark: SparkSession, root: str) -> DataFrame:
    """Destination-reported request counters into cart or checkout from
    known callers with a non-200 code and no ``note`` label."""
    s = _keyed(read_samples(spark, root, ["istio_requests_total"]))
    cond = L.select_matchers(F.col("lmap"), [
        ("reporter", "=", "destination"),
        ("destination_app", "=~", "(cart|checkout)service"),
        ("source_app", "!~", "unknown"),
        ("response_code", "!=", "200"),
        ("note", "=", ""),
    ])
    return s.filter(cond).select("series_key", "ts", "value").dropDuplicates(["series_key", "ts"])


def up_time_ranges(spark: SparkSession, root: str, start: str = "2026-05-10 12:00:00",
                   end: str = "2026-05-10 12:30:00", trailing_s: int = 1800) -> DataFrame:
    """``up`` samples inside an absolute range and inside the trailing range
    ending at the newest ``up`` sample (both ends included in each)."""
    s = dated_samples(spark, root, "up")
    absolute = in_time(s, F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
    trailing = trailing_samples(s, timedelta(seconds=trailing_s))
    out = (absolute.withColumn("window_kind", F.lit("absolute"))
           .unionByName(trailing.withColumn("window_kind", F.lit("trailing"))))
    return _keyed(out).select("window_kind", "series_key", "ts", "value")


def distinct_series(spark: SparkSession, root: str) -> DataFrame:
    """One row per series: metric, labels text, label map and key."""
    return _keyed(read_samples(spark, root).select("metric", "labels").distinct())


def scrape_gaps(spark: SparkSession, root: str, interval_s: float = 15) -> DataFrame:
    """Per scrape target, every stretch between two consecutive scrapes that is
    longer than two intervals, with the ``up`` value on either side.  A failed
    scrape is a scrape too."""
    s = read_table(spark, root, "monitor_scrapes", ["metric", "labels", "ts", "value"]).filter(F.col("metric") == "up")
    s = s.select(F.json_tuple("labels", "job", "instance").alias("job", "instance"), "ts", "value")
    once = s.groupBy("job", "instance", "ts").agg(F.min("value").alias("up"))
    # A target gains one scrape per interval, so its window is bounded by its life time.
    order = Window.partitionBy("job", "instance").orderBy("ts")
    pairs = once.select("job", "instance", F.lag("ts").over(order).alias("gap_start"), F.col("ts").alias("gap_end"),
                        F.lag("up").over(order).alias("up_before"), F.col("up").alias("up_after"))
    gap = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return pairs.filter(gap > int(2e6 * interval_s)).select("job", "instance", "gap_start", "gap_end", (gap / 1e6).alias("gap_s"), "up_before", "up_after")


def compact_history(spark: SparkSession, root: str, window_s: int = 300) -> DataFrame:
    """Five-minute summaries of every series, written as a table partitioned by
    UTC date that a rerun replaces.  For counters, ``increase`` adds up the growth
    since the sample before, corrected for resets, so that nothing is lost
    between windows."""
    s = S.distinct_samples(read_samples(spark, root))
    number = F.when(~F.isnan("value"), F.col("value"))
    # A series gains one sample per scrape, so its window is bounded by its life time.
    before = Window.partitionBy("metric", "labels").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumns({"_v": number, "_before": F.last(number, ignorenulls=True).over(before)})
    grown = F.when(F.col("_v") < F.col("_before"), F.col("_v")).otherwise(F.col("_v") - F.col("_before"))
    counter = F.col("metric").rlike("(" + "|".join(COUNTER_SUFFIXES) + r")\z")
    start = F.timestamp_micros(F.floor(F.unix_micros("ts") / (window_s * 1_000_000)).cast("long") * (window_s * 1_000_000))
    g = s.groupBy("metric", "labels", start.alias("window_start")).agg(
        F.count("*").alias("n"), F.min("_v").alias("min_value"), F.max("_v").alias("max_value"), F.avg("_v").alias("mean_value"),
        F.max_by("value", "ts").alias("last_value"), F.coalesce(F.sum(grown), F.lit(0.0)).alias("_grown"))
    columns = ["series_key", "window_start", "n", "min_value", "max_value", "mean_value", "last_value", "increase"]
    out = _keyed(g).withColumn("increase", F.when(counter, F.col("_grown"))).select(*columns, F.to_date("window_start").alias("date"))
    path = table_path(spark, "compact_history", root)
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*columns)


def match_shop_services(spark: SparkSession, root: str) -> DataFrame:
    """Series of shop services selected by glob, any-of-globs, subset, In and
    DoesNotExist tests."""
    d = distinct_series(spark, root)
    cond = L.selector_match(F.col("lmap"), globs={"app": "*service"},
                            any_globs={"pod": ["cart*", "checkout*", "ship*"]},
                            subset={"namespace": "shop", "job": "kubernetes-pods"},
                            in_values={"version": ["v2"]}, absent=["note"])
    return d.filter(cond).select("series_key", "metric")


def relabel_series(spark: SparkSession, root: str) -> DataFrame:
    """Apply keep, replace and labeldrop rules in order to every series."""
    d = distinct_series(spark, root)
    kept = d.filter(L.relabel_keep(F.col("lmap"), ["job", "app"], "kubernetes-pods;.*service"))
    m = L.relabel_replace(F.col("lmap"), ["pod"], "(.+)-[0-9a-f]{8}-[0-9a-f]{5}", "deployment", "$1")
    m = L.relabel_labeldrop(m, "source_workload|destination_workload")
    return kept.select(F.col("series_key").alias("in_key"), key_of("metric", m).alias("out_key"))


def upsert_series_labels(spark: SparkSession, root: str) -> DataFrame:
    """Set cluster and namespace on every series, remove pod, and recompute
    the key."""
    d = distinct_series(spark, root)
    m = L.upsert_labels(F.col("lmap"), {"cluster": "shop-east", "namespace": "mesh"}, ["pod"])
    return d.select(F.col("series_key").alias("in_key"), key_of("metric", m).alias("out_key"))


def derived_gauge(samples: DataFrame, name: str, fn) -> DataFrame:
    """A new gauge from an existing one: same labels and times, metric
    renamed, value mapped by ``fn`` (a Column function, or a caller's pandas
    UDF when no built-in expression fits)."""
    return samples.withColumn("metric", F.lit(name)).withColumn("value", fn(F.col("value")))


def memory_mib(spark: SparkSession, root: str) -> DataFrame:
    """Resident memory restated in mebibytes as its own gauge."""
    s = S.distinct_samples(read_samples(spark, root, [MEMORY_METRIC]))
    g = derived_gauge(s, "process_resident_memory_mib", lambda v: v / F.lit(1048576.0))
    return _keyed(g).select("series_key", "ts", "value")


def edge_label_values(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard variable choices: each source application with the
    destinations it calls, from duration histogram series."""
    d = read_samples(spark, root, ["istio_request_duration_milliseconds_bucket"]).select("labels").distinct()
    f = d.select(F.json_tuple("labels", "source_app", "destination_app").alias("source_app", "destination_app"))
    return (f.filter((F.col("source_app") != "") & (F.col("destination_app") != ""))
            .distinct())


# Reference SQL (DuckDB over the raw tables) for the dashboard variables.
LABEL_VALUES_SQL = """
SELECT DISTINCT json_extract_string(labels, '$.source_app') AS source_app,
                json_extract_string(labels, '$.destination_app') AS destination_app
FROM scrape_samples WHERE metric = 'istio_request_duration_milliseconds_bucket'
  AND coalesce(json_extract_string(labels, '$.source_app'), '') <> ''
  AND coalesce(json_extract_string(labels, '$.destination_app'), '') <> ''
"""

# DuckDB expression of the canonical series key of ``metric`` and the JSON
# ``labels`` text: names sorted, values escaped (backslash, quote, newline).
SERIES_KEY_SQL_EXPR = """(metric || '{' || coalesce(array_to_string(list_transform(list_sort(json_keys(labels)),
  lambda k: k || '="' || replace(replace(replace(json_extract_string(labels, '$."' || k || '"'), '\\', '\\\\'),
  '"', '\\"'), chr(10), '\\n') || '"'), ','), '') || '}')"""

SERIES_KEY_SQL = f"""
SELECT {SERIES_KEY_SQL_EXPR} AS series_key, metric, CAST(len(json_keys(labels)) AS INTEGER) AS n_labels,
       count(DISTINCT ts) AS n_samples
FROM scrape_samples GROUP BY metric, labels
"""

SERIES_STATS_SQL = f"""
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM scrape_samples
           WHERE metric = 'process_resident_memory_bytes' AND NOT isnan(value) AND isfinite(value))
SELECT {SERIES_KEY_SQL_EXPR} AS series_key, count(*) AS n, min(value) AS min, max(value) AS max,
       avg(value) AS mean
FROM s GROUP BY metric, labels
"""

SELECT_SERIES_SQL = f"""
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM scrape_samples WHERE metric = 'istio_requests_total')
SELECT DISTINCT {SERIES_KEY_SQL_EXPR} AS series_key, ts, value FROM s
WHERE coalesce(json_extract_string(labels, '$.reporter'), '') = 'destination'
  AND regexp_full_match(coalesce(json_extract_string(labels, '$.destination_app'), ''), '(cart|checkout)service')
  AND NOT regexp_full_match(coalesce(json_extract_string(labels, '$.source_app'), ''), 'unknown')
  AND coalesce(json_extract_string(labels, '$.response_code'), '') <> '200'
  AND coalesce(json_extract_string(labels, '$.note'), '') = ''
"""

TIME_RANGE_SQL = f"""
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM scrape_samples WHERE metric = 'up'),
m AS (SELECT max(ts) AS t FROM s)
SELECT 'absolute' AS window_kind, {SERIES_KEY_SQL_EXPR} AS series_key, ts, value FROM s
WHERE ts BETWEEN TIMESTAMPTZ '2026-05-10 12:00:00+00' AND TIMESTAMPTZ '2026-05-10 12:30:00+00'
UNION ALL
SELECT 'trailing', {SERIES_KEY_SQL_EXPR}, ts, value FROM s, m WHERE ts BETWEEN m.t - INTERVAL 30 MINUTE AND m.t
"""

DERIVED_GAUGE_SQL = f"""
WITH s AS (SELECT DISTINCT 'process_resident_memory_mib' AS metric, labels, ts, value FROM scrape_samples
           WHERE metric = 'process_resident_memory_bytes')
SELECT {SERIES_KEY_SQL_EXPR} AS series_key, ts, value / 1048576.0 AS value FROM s
"""

RANGE_WINDOWS_SQL = f"""
WITH s AS (SELECT DISTINCT metric, labels, ts, value, epoch_us(ts) AS us FROM scrape_samples
           WHERE metric = 'istio_requests_total'),
w AS (SELECT *, unnest(generate_series(CAST(ceil(us / 15e6) AS BIGINT), CAST(floor((us + 60e6) / 15e6) AS BIGINT)))
             AS k FROM s)
SELECT {SERIES_KEY_SQL_EXPR} AS series_key, make_timestamp(k * 15000000) AS window_end, ts, value FROM w
"""

ALIGN_TO_GRID_SQL = f"""
WITH s AS (SELECT DISTINCT metric, labels, ts, value, epoch_us(ts) AS us FROM scrape_samples
           WHERE metric = 'process_resident_memory_bytes'),
lim AS (SELECT max(us) AS hi FROM s),
w AS (SELECT s.*, unnest(generate_series(CAST(ceil(us / 60e6) AS BIGINT),
                                         CAST(floor(least(us + 300e6, lim.hi) / 60e6) AS BIGINT))) AS k
      FROM s, lim)
SELECT {SERIES_KEY_SQL_EXPR} AS series_key, make_timestamp(k * 60000000) AS ts,
       arg_max(value, ts) AS value, max(ts) AS sample_ts
FROM w GROUP BY metric, labels, k
"""

VERSION_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT labels, ts, value, epoch_us(ts) AS us FROM scrape_samples WHERE metric = 'istio_build'),
w AS (SELECT *, unnest(generate_series(CAST(ceil(us / 3600e6) AS BIGINT), CAST(floor((us + 300e6) / 3600e6) AS BIGINT)))
             AS k FROM s),
latest AS (SELECT labels, k, arg_max(value, ts) AS value FROM w GROUP BY labels, k)
SELECT json_extract_string(labels, '$.component') AS component, json_extract_string(labels, '$.tag') AS tag,
       make_timestamp(k * 3600000000) AS ts, sum(value) AS instances
FROM latest GROUP BY ALL
"""


def target_outages(spark: SparkSession, root: str, step_s: int = 15) -> DataFrame:
    """Runs of failed scrapes per target: consecutive ``up`` samples equal to
    0, with the first and last failed scrape, their count, the last
    successful scrape before and the first one after (null at the ends of
    the data).  Gaps and islands over each target's ``up`` series: a window
    per series, whose length is bounded by the scrape interval and the time
    span, never by the number of targets."""
    from pyspark.sql import Window

    up = S.distinct_samples(read_samples(spark, root, ["up"]))
    up = _keyed(up).select("series_key", F.col("lmap")["instance"].alias("instance"), "ts", "value")
    w = Window.partitionBy("series_key").orderBy("ts")
    down = F.col("value") == 0
    marked = up.withColumn("_down", down).withColumn(
        "_start", F.when(F.col("_down") & ~F.coalesce(F.lag("_down").over(w), F.lit(False)), 1).otherwise(0))
    runs = marked.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ok_before = F.max(F.when(~F.col("_down"), F.col("ts"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    runs = runs.withColumn("_ok_before", ok_before)
    ok_after = F.min(F.when(~F.col("_down"), F.col("ts"))).over(w.rowsBetween(0, Window.unboundedFollowing))
    runs = runs.withColumn("_ok_after", ok_after)
    out = (runs.filter("_down").groupBy("series_key", "instance", "_run")
           .agg(F.min("ts").alias("first_failed"), F.max("ts").alias("last_failed"),
                F.count(F.lit(1)).alias("failed_scrapes"), F.max("_ok_before").alias("last_ok_before"),
                F.min("_ok_after").alias("first_ok_after")))
    return out.select("series_key", "instance", "first_failed", "last_failed", "failed_scrapes",
                      "last_ok_before", "first_ok_after")

MATCH_LABELS_SQL = f"""
WITH s AS (SELECT DISTINCT metric, labels FROM scrape_samples)
SELECT {SERIES_KEY_SQL_EXPR} AS series_key, metric FROM s
WHERE json_extract_string(labels, '$.app') LIKE '%service'
  AND (json_extract_string(labels, '$.pod') LIKE 'cart%' OR json_extract_string(labels, '$.pod') LIKE 'checkout%'
       OR json_extract_string(labels, '$.pod') LIKE 'ship%')
  AND json_extract_string(labels, '$.namespace') = 'shop' AND json_extract_string(labels, '$.job') = 'kubernetes-pods'
  AND json_extract_string(labels, '$.version') IN ('v2') AND json_extract(labels, '$.note') IS NULL
"""

WITH_LABELS_SQL = f"""
WITH s AS (SELECT DISTINCT metric, labels FROM scrape_samples),
k AS (SELECT metric, {SERIES_KEY_SQL_EXPR} AS in_key,
             json_merge_patch(labels, '{{"cluster":"shop-east","namespace":"mesh","pod":null}}') AS patched FROM s)
SELECT in_key, {SERIES_KEY_SQL_EXPR.replace("labels", "patched")} AS out_key FROM k
"""

RELABEL_SQL = f"""
WITH s AS (SELECT DISTINCT metric, labels FROM scrape_samples),
kept AS (SELECT * FROM s WHERE regexp_full_match(coalesce(json_extract_string(labels, '$.job'), '') || ';'
                                                 || coalesce(json_extract_string(labels, '$.app'), ''),
                                                 'kubernetes-pods;.*service')),
k AS (SELECT metric, {SERIES_KEY_SQL_EXPR} AS in_key,
             json_merge_patch(labels, CASE
               WHEN regexp_full_match(coalesce(json_extract_string(labels, '$.pod'), ''), '(.+)-[0-9a-f]{{8}}-[0-9a-f]{{5}}')
               THEN json_object('deployment', regexp_extract(json_extract_string(labels, '$.pod'),
                                                             '^(.+)-[0-9a-f]{{8}}-[0-9a-f]{{5}}$', 1),
                                'source_workload', NULL, 'destination_workload', NULL)
               ELSE json_object('source_workload', NULL, 'destination_workload', NULL) END) AS patched
      FROM kept)
SELECT in_key, {SERIES_KEY_SQL_EXPR.replace("labels", "patched")} AS out_key FROM k
"""

SUM_BY_SQL = """
WITH s AS (SELECT DISTINCT metric, labels, ts, value, epoch_us(ts) AS us FROM scrape_samples
           WHERE metric = 'process_resident_memory_bytes'),
lim AS (SELECT max(us) AS hi FROM s),
w AS (SELECT s.*, unnest(generate_series(CAST(ceil(us / 60e6) AS BIGINT),
                                         CAST(floor(least(us + 300e6, lim.hi) / 60e6) AS BIGINT))) AS k
      FROM s, lim),
g AS (SELECT labels, k, arg_max(value, ts) AS value FROM w GROUP BY labels, k)
SELECT coalesce(json_extract_string(labels, '$.app'), '') AS app, make_timestamp(k * 60000000) AS ts,
       sum(value) AS value, count(*) AS n_series
FROM g GROUP BY ALL
"""

TARGET_OUTAGES_SQL = f"""
WITH s AS (SELECT DISTINCT metric, labels, ts, value FROM scrape_samples WHERE metric = 'up'),
m AS (SELECT *, value = 0 AS down,
             sum(CASE WHEN value = 0 THEN 0 ELSE 1 END) OVER (PARTITION BY metric, labels ORDER BY ts) AS grp,
             max(CASE WHEN value <> 0 THEN ts END) OVER (PARTITION BY metric, labels ORDER BY ts
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ok_before,
             min(CASE WHEN value <> 0 THEN ts END) OVER (PARTITION BY metric, labels ORDER BY ts
                                                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ok_after
      FROM s)
SELECT {SERIES_KEY_SQL_EXPR} AS series_key, json_extract_string(labels, '$.instance') AS instance,
       min(ts) AS first_failed, max(ts) AS last_failed, count(*) AS failed_scrapes,
       max(ok_before) AS last_ok_before, min(ok_after) AS first_ok_after
FROM m WHERE down GROUP BY metric, labels, grp
"""

SCRAPE_GAPS_SQL = """
WITH s AS (
  SELECT labels->>'job' AS job, labels->>'instance' AS instance, ts, min(value) AS up
  FROM monitor_scrapes WHERE metric = 'up' GROUP BY ALL),
p AS (
  SELECT job, instance, lag(ts) OVER w AS gap_start, ts AS gap_end, lag(up) OVER w AS up_before, up AS up_after
  FROM s WINDOW w AS (PARTITION BY job, instance ORDER BY ts))
SELECT job, instance, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s, up_before, up_after
FROM p WHERE epoch_us(gap_end) - epoch_us(gap_start) > 30000000
"""

COMPACT_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT ON (metric, labels, ts) metric, labels, ts, value, CASE WHEN isfinite(value) OR isinf(value) THEN value END AS v
           FROM scrape_samples),
p AS (SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY metric, labels ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b FROM s)
SELECT metric, time_bucket(INTERVAL 300 SECONDS, ts) AS window_start, labels, count(*) AS n, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value, arg_max(value, ts) AS last_value,
       CASE WHEN regexp_matches(metric, '(_total|_bucket|_sum|_count)$')
            THEN coalesce(sum(CASE WHEN v < b THEN v ELSE v - b END), 0) END AS increase
FROM p GROUP BY metric, labels, window_start
"""
