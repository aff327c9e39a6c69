"""Instruments over the access log and pushed gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.functions.labels import seconds_to_ts_micros
from meshlens.operators import instruments as I
from meshlens.sources.tables import once, read_requests, read_table

REFERENCE_TIME = "2026-05-18 00:00:00"


def request_counters(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative request count and sent bytes per reporter, edge and
    response code at every minute tick."""
    r = read_requests(spark, root, ["request_id", "reporter", "source_app", "destination_app",
                                    "response_code", "ts", "bytes_sent"])
    by = ["reporter", "source_app", "destination_app", "response_code"]
    return I.counter(r, by, 60, {"requests": F.lit(1), "bytes_sent": F.col("bytes_sent")})


def duration_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative request-duration histogram series per edge at every minute
    tick, from source-side rows with a duration."""
    r = read_requests(spark, root, ["source_app", "destination_app", "ts", "duration_ms"], reporter="source")
    r = r.filter(F.col("duration_ms").isNotNull())
    return I.histogram(r, ["source_app", "destination_app"], 60, "duration_ms")


def backup_pushes(spark: SparkSession, root: str) -> DataFrame:
    """Pushed backup gauges with exact repeats removed."""
    return once(read_table(spark, root, "backup_pushes"), ["push_id"])


def backup_gauge(spark: SparkSession, root: str) -> DataFrame:
    """Last pushed backup value per job, database and instance at every hour
    tick, carried forward."""
    p = backup_pushes(spark, root)
    return I.gauge(p, ["job", "db", "instance"], 3600, "value", ["pushed_at", "push_id"], ts="pushed_at")


def backup_freshness(spark: SparkSession, root: str, as_of: str = REFERENCE_TIME) -> DataFrame:
    """Newest push per job, database and instance, its last successful backup
    time (value as epoch seconds, null when 0) and the age of that backup at
    ``as_of`` in seconds."""
    p = backup_pushes(spark, root)
    latest = p.groupBy("job", "db", "instance").agg(
        F.max_by(F.struct("pushed_at", "value"), F.struct("pushed_at", "push_id")).alias("l"))
    ok = F.col("l.value") != 0
    last_success = F.when(ok, seconds_to_ts_micros(F.col("l.value")))
    age = F.when(ok, F.unix_micros(F.lit(as_of).cast("timestamp")) / 1e6 - F.col("l.value"))
    return latest.select("job", "db", "instance", F.col("l.pushed_at").alias("pushed_at"),
                         last_success.alias("last_success"), age.alias("age_s"))


def requests_in_flight(spark: SparkSession, root: str) -> DataFrame:
    """Requests in flight and started so far per destination at every minute
    tick, from source-side rows."""
    r = read_requests(spark, root, ["destination_app", "ts", "duration_ms"], reporter="source")
    return I.in_flight(r, ["destination_app"], 60)


def hourly_request_spine(spark: SparkSession, root: str, start: str = "2026-05-04 00:00:00",
                         end: str = "2026-05-17 23:00:00") -> DataFrame:
    """Hourly source-side request counts per destination over a fixed period,
    with zero for hours without requests.

    The spine is generated per destination with ``sequence`` (no cross join)
    and joined to the sparse counts."""
    r = read_requests(spark, root, ["destination_app", "ts"], reporter="source")
    counts = r.groupBy("destination_app", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"))
    hours = F.sequence(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"), F.expr("INTERVAL 1 HOUR"))
    spine = r.select("destination_app").distinct().select("destination_app", F.explode(hours).alias("hour"))
    out = spine.join(counts, ["destination_app", "hour"], "left")
    return out.select("destination_app", "hour",
                      F.date_format("hour", "yyyy-MM-dd'T'HH:00'Z'").alias("label"),
                      F.coalesce("requests", F.lit(0)).cast("long").alias("requests"))


# Reference SQL (DuckDB over the raw tables) for the freshness report.
BACKUP_FRESHNESS_SQL = """
WITH p AS (SELECT DISTINCT * FROM backup_pushes),
l AS (SELECT job, db, instance, arg_max(pushed_at, (pushed_at, push_id)) AS pushed_at,
             arg_max(value, (pushed_at, push_id)) AS value FROM p GROUP BY job, db, instance)
SELECT job, db, instance, pushed_at,
  CASE WHEN value <> 0 THEN make_timestamp(CAST(round(value * 1000000) AS BIGINT)) END AS last_success,
  CASE WHEN value <> 0 THEN epoch(TIMESTAMP '2026-05-18 00:00:00') - value END AS age_s
FROM l
"""

COUNTER_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id, reporter) * FROM mesh_requests),
e AS (SELECT reporter, source_app, destination_app, response_code, bytes_sent,
             (epoch_us(ts) + 59999999) // 60000000 AS k FROM r),
inc AS (SELECT reporter, source_app, destination_app, response_code, k, count(*) AS n, sum(bytes_sent) AS b
        FROM e GROUP BY ALL),
f AS (SELECT reporter, source_app, destination_app, response_code, min(k) AS k0 FROM inc GROUP BY ALL),
spine AS (SELECT reporter, source_app, destination_app, response_code,
                 unnest(generate_series(k0, (SELECT max(k) FROM e))) AS k FROM f)
SELECT s.reporter, s.source_app, s.destination_app, s.response_code, make_timestamp(s.k * 60000000) AS ts,
  CAST(sum(coalesce(n, 0)) OVER w AS DOUBLE) AS requests, CAST(sum(coalesce(b, 0)) OVER w AS DOUBLE) AS bytes_sent
FROM spine s LEFT JOIN inc USING (reporter, source_app, destination_app, response_code, k)
WINDOW w AS (PARTITION BY s.reporter, s.source_app, s.destination_app, s.response_code ORDER BY s.k)
"""

GAUGE_SQL = """
WITH p AS (SELECT DISTINCT * FROM backup_pushes),
e AS (SELECT *, (epoch_us(pushed_at) + 3599999999) // 3600000000 AS k FROM p),
f AS (SELECT job, db, instance, min(k) AS k0 FROM e GROUP BY ALL),
spine AS (SELECT job, db, instance, unnest(generate_series(k0, (SELECT max(k) FROM e))) AS k FROM f)
SELECT s.job, s.db, s.instance, make_timestamp(s.k * 3600000000) AS ts,
  (SELECT arg_max(e.value, (e.pushed_at, e.push_id)) FROM e
   WHERE e.job IS NOT DISTINCT FROM s.job AND e.db IS NOT DISTINCT FROM s.db
     AND e.instance IS NOT DISTINCT FROM s.instance AND e.k <= s.k) AS value
FROM spine s
"""

HISTOGRAM_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id, reporter) * FROM mesh_requests
           WHERE reporter = 'source' AND duration_ms IS NOT NULL),
e AS (SELECT source_app, destination_app, duration_ms AS d, (epoch_us(ts) + 59999999) // 60000000 AS k FROM r),
b AS (SELECT unnest([5.0, 10.0, 25.0, 50.0, 100.0, 250.0, 500.0, 1000.0, 2500.0, 5000.0, 'inf'::DOUBLE]) AS le),
inc AS (SELECT source_app, destination_app, k, 'bucket' AS metric, le, count(*) FILTER (WHERE d <= le) AS v
        FROM e, b GROUP BY ALL
        UNION ALL SELECT source_app, destination_app, k, 'sum', NULL, sum(d) FROM e GROUP BY ALL
        UNION ALL SELECT source_app, destination_app, k, 'count', NULL, count(*) FROM e GROUP BY ALL),
series AS (SELECT DISTINCT source_app, destination_app, metric, le FROM inc),
first AS (SELECT source_app, destination_app, min(k) AS k0 FROM e GROUP BY ALL),
spine AS (SELECT s.*, unnest(generate_series(f.k0, (SELECT max(k) FROM e))) AS k
          FROM series s JOIN first f USING (source_app, destination_app))
SELECT s.source_app, s.destination_app, make_timestamp(s.k * 60000000) AS ts, s.metric, s.le,
  CAST(sum(coalesce(i.v, 0)) OVER (PARTITION BY s.source_app, s.destination_app, s.metric, s.le ORDER BY s.k)
       AS DOUBLE) AS value
FROM spine s LEFT JOIN inc i ON i.source_app = s.source_app AND i.destination_app = s.destination_app
  AND i.metric = s.metric AND i.le IS NOT DISTINCT FROM s.le AND i.k = s.k
"""

IN_FLIGHT_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id, reporter) * FROM mesh_requests WHERE reporter = 'source'),
e AS (SELECT destination_app, epoch_us(ts) AS s_us,
             epoch_us(ts) + greatest(coalesce(duration_ms, 0) * 1000.0, 0) AS e_us FROM r),
lim AS (SELECT max(s_us) // 60000000 AS hi FROM e),
f AS (SELECT destination_app, (min(s_us) + 59999999) // 60000000 AS k0 FROM e GROUP BY ALL),
spine AS (SELECT destination_app, unnest(generate_series(k0, (SELECT hi FROM lim))) AS k FROM f)
SELECT s.destination_app, make_timestamp(s.k * 60000000) AS ts,
  count(*) FILTER (WHERE e.e_us > s.k * 60000000) AS active, count(e.s_us) AS total
FROM spine s LEFT JOIN e ON e.destination_app = s.destination_app AND e.s_us <= s.k * 60000000
GROUP BY s.destination_app, s.k
"""
