"""Jobs over the mesh access log: attributes, filters, rule tagging, user
lookups, error bursts and latency straight from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from meshlens.functions.labels import LABELS_TYPE
from meshlens.operators import requests as R
from meshlens.operators.series import exact_quantiles
from meshlens.sources.tables import read_requests, read_table

PROBE_AND_SAMPLE_USERS = ["700000001", "10000001", "10000002", "10000003", "nobody"]


def classify_requests(spark: SparkSession, root: str) -> DataFrame:
    """Response class, operation id and gRPC status of every record."""
    r = read_requests(spark, root, ["request_id", "reporter", "response_code", "method", "grpc_status"])
    return R.classify(r).select("request_id", "reporter", "response_class", "operation_id",
                                "grpc_response_status")


def client_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Records kept by a client-mode logging rule whose expression keeps
    everything, plus a disabled path rule that removes nothing."""
    r = read_requests(spark, root, ["request_id", "reporter", "ts", "source_app", "destination_app",
                                    "path", "response_code"])
    rules = [R.LogRule(mode="CLIENT", condition=F.lit(True)),
             R.LogRule(mode="ANY", condition=F.col("path") == "/filter-test", enabled=False)]
    return R.filter_access_log(r, rules).select("request_id", "ts", "source_app", "destination_app",
                                                "path", "response_code")


def tag_routing_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each client-side request with the first routing rule matching it."""
    r = read_requests(spark, root, ["request_id", "host", "source_app", "path", "headers"], reporter="source")
    rules = read_table(spark, root, "route_rules")
    return R.match_rules(r, rules).select("request_id", "rule_id", "delay_ms", "abort_status")


def user_keys():
    """Index keys of a request: the user id as text and the end-user header
    trimmed of white space and of a leading ``u-``."""
    hdr = F.from_json(F.col("headers"), LABELS_TYPE)["end-user"]
    norm = F.regexp_replace(F.regexp_replace(hdr, r"^\s+|\s+$", ""), "^u-", "")
    return [F.col("user_id").cast("string"), norm]


def lookup_users(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame:
    """Client-side requests found by any user key."""
    r = read_requests(spark, root, ["request_id", "user_id", "headers"], reporter="source")
    ks = spark.createDataFrame([(k,) for k in (keys or PROBE_AND_SAMPLE_USERS)], "lookup_key string")
    return R.lookup_by_index(r, user_keys, ks).select("lookup_key", "request_id").distinct()


def error_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of client-side server errors per destination, merged into one
    notice listing the calling services."""
    r = read_requests(spark, root, ["request_id", "ts", "source_app", "destination_app", "response_code"],
                      reporter="source")
    r = r.filter(F.col("response_code").between(500, 599))
    return R.debounce(r, "destination_app", "ts", "source_app", "request_id", quiet_s=10, max_wait_s=60)


def _durations(spark: SparkSession, root: str) -> DataFrame:
    r = read_requests(spark, root, ["source_app", "destination_app", "ts", "duration_ms"], reporter="source")
    return r.filter(F.col("duration_ms").isNotNull())


def edge_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, p90 and p99 of client-side request duration per edge."""
    return exact_quantiles(_durations(spark, root), ["source_app", "destination_app"], "duration_ms",
                           {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99})


def hourly_edge_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hourly p50 and p95 duration per edge from the client-side log, with
    exact counts.

    ``percentile_approx`` ranks by ``ceil(q * n)``, which on small hourly
    groups lands outside one percentile point of the ``floor(q * (n - 1) +
    0.5)`` rank this report uses, so the quantiles come from the distributed
    exact selection (bucket counts combined map-side, no per-group sort)."""
    d = _durations(spark, root).withColumn("hour", F.date_trunc("hour", "ts"))
    q = exact_quantiles(d, ["source_app", "destination_app", "hour"], "duration_ms",
                        {"p50_ms": 0.5, "p95_ms": 0.95})
    return q.select("source_app", "destination_app", "hour", "n", "p50_ms", "p95_ms")


def drill_latency_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per fault drill and affected edge: exact median client-side latency
    during the drill and over the same hours one day earlier.

    Requests meet the drill periods of their edge in a join on the edge;
    medians then use the distributed exact selection of ``exact_quantiles``."""
    drills = read_table(spark, root, "fault_drills")
    edges = drills.select("fault_id", "destination_app", "start_ts", "end_ts",
                          F.explode(F.from_json("source_apps", "array<string>")).alias("source_app")).distinct()
    one_day = F.expr("INTERVAL 1 DAY")
    periods = edges.select("fault_id", "source_app", "destination_app", F.inline(F.array(
        F.struct(F.lit("during").alias("period"), F.col("start_ts").alias("p_start"), F.col("end_ts").alias("p_end")),
        F.struct(F.lit("before").alias("period"), (F.col("start_ts") - one_day).alias("p_start"),
                 (F.col("end_ts") - one_day).alias("p_end")))))
    r = _durations(spark, root)
    cond = ((r["source_app"] == periods["source_app"]) & (r["destination_app"] == periods["destination_app"])
            & (r["ts"] >= periods["p_start"]) & (r["ts"] < periods["p_end"]))
    hits = r.join(periods, cond).select("fault_id", periods["source_app"].alias("source_app"), "period",
                                        "duration_ms")
    med = exact_quantiles(hits, ["fault_id", "source_app", "period"], "duration_ms", {"p50": 0.5})
    m = F.col("period")
    agg = med.groupBy("fault_id", "source_app").agg(
        F.max(F.when(m == "during", F.col("n"))).alias("n_during"),
        F.max(F.when(m == "during", F.col("p50"))).alias("p50_during_ms"),
        F.max(F.when(m == "before", F.col("n"))).alias("n_before"),
        F.max(F.when(m == "before", F.col("p50"))).alias("p50_before_ms"))
    out = edges.select("fault_id", "source_app").join(agg, ["fault_id", "source_app"], "left")
    return out.select(F.col("fault_id").cast("int").alias("fault_id"), "source_app",
                      F.coalesce("n_during", F.lit(0)).cast("long").alias("n_during"), "p50_during_ms",
                      F.coalesce("n_before", F.lit(0)).cast("long").alias("n_before"), "p50_before_ms",
                      (F.col("p50_during_ms") - F.col("p50_before_ms")).alias("added_ms"))


def edge_error_budget(spark: SparkSession, root: str, slow_ms: float = 500, allowed: float = 0.01) -> DataFrame:
    """Hourly share of failed (5xx) or slow client-side requests per edge, and
    what remains of the edge's error budget for the calendar month: 1 at its
    start, 0 when as large a share of requests was bad as is ``allowed``,
    negative beyond."""
    r = read_requests(spark, root, ["source_app", "destination_app", "ts", "response_code", "duration_ms"], reporter="source")
    bad = F.col("response_code").between(500, 599) | F.coalesce(F.col("duration_ms") > slow_ms, F.lit(False))
    hourly = r.groupBy("source_app", "destination_app", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count("*").alias("requests"), F.count_if(bad).alias("bad"))
    # An edge has at most 744 hours in a month.
    month = (Window.partitionBy("source_app", "destination_app", F.date_trunc("month", "hour")).orderBy("hour")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spent = F.sum("bad").over(month) / (allowed * F.sum("requests").over(month))
    return hourly.withColumns({"bad_share": F.col("bad") / F.col("requests"), "budget_remaining": 1 - spent})


# Reference SQL (DuckDB over the raw tables) stating what the jobs above
# return; the tests compare each job with it.

CLASSIFY_REQUESTS_SQL = """
SELECT DISTINCT request_id, reporter,
  CASE WHEN response_code BETWEEN 200 AND 299 THEN '2xx' WHEN response_code BETWEEN 300 AND 399 THEN '3xx'
       WHEN response_code BETWEEN 400 AND 499 THEN '4xx' WHEN response_code BETWEEN 500 AND 599 THEN '5xx' END
    AS response_class,
  CASE WHEN method = 'GET' THEN 'getoperation' END AS operation_id,
  CASE WHEN grpc_status = 0 THEN 'OK' END AS grpc_response_status
FROM mesh_requests
"""

FILTER_ACCESS_LOG_SQL = """
SELECT DISTINCT request_id, ts, source_app, destination_app, path, response_code
FROM mesh_requests WHERE reporter = 'source'
"""

EXACT_QUANTILES_SQL = """
WITH d AS (SELECT DISTINCT request_id, source_app, destination_app, duration_ms FROM mesh_requests
           WHERE reporter = 'source' AND duration_ms IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY source_app, destination_app ORDER BY duration_ms) - 1 AS i,
             count(*) OVER (PARTITION BY source_app, destination_app) AS n FROM d)
SELECT source_app, destination_app, any_value(n) AS n,
  max(CASE WHEN i = floor(0.5 * (n - 1) + 0.5) THEN duration_ms END) AS p50_ms,
  max(CASE WHEN i = floor(0.9 * (n - 1) + 0.5) THEN duration_ms END) AS p90_ms,
  max(CASE WHEN i = floor(0.99 * (n - 1) + 0.5) THEN duration_ms END) AS p99_ms
FROM r GROUP BY source_app, destination_app
"""

LOOKUP_BY_INDEX_SQL = """
WITH r AS (SELECT DISTINCT request_id, user_id, headers FROM mesh_requests WHERE reporter = 'source'),
k AS (SELECT request_id, CAST(user_id AS VARCHAR) AS key FROM r WHERE user_id IS NOT NULL
      UNION SELECT request_id, regexp_replace(trim(json_extract_string(headers, '$."end-user"')), '^u-', '')
      FROM r WHERE json_extract_string(headers, '$."end-user"') IS NOT NULL)
SELECT DISTINCT key AS lookup_key, request_id FROM k
WHERE key IN ('700000001', '10000001', '10000002', '10000003', 'nobody')
"""

TIME_SPINE_SQL = """
WITH r AS (SELECT DISTINCT request_id, destination_app, ts FROM mesh_requests WHERE reporter = 'source'),
h AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-05-04 00:00:00+00', TIMESTAMPTZ '2026-05-17 23:00:00+00',
                                    INTERVAL 1 HOUR)) AS hour),
c AS (SELECT destination_app, date_trunc('hour', ts) AS hour, count(*) AS requests FROM r GROUP BY ALL)
SELECT d.destination_app, h.hour, strftime(h.hour AT TIME ZONE 'UTC', '%Y-%m-%dT%H:00Z') AS label,
       coalesce(c.requests, 0) AS requests
FROM (SELECT DISTINCT destination_app FROM r) d CROSS JOIN h
LEFT JOIN c ON c.destination_app = d.destination_app AND c.hour = h.hour
"""

MATCH_RULES_SQL = """
WITH r AS (SELECT DISTINCT request_id, host, source_app, path, headers FROM mesh_requests WHERE reporter = 'source'),
c AS (SELECT r.request_id, u.rule_id, u.priority, r.headers AS rh, u.headers AS uh FROM r JOIN route_rules u
      ON u.host = r.host AND (u.source_app IS NULL OR u.source_app = r.source_app)
      AND (u.uri_regex IS NULL OR coalesce(regexp_full_match(r.path, u.uri_regex), false))),
h AS (SELECT request_id, rule_id, rh, uh, unnest(json_keys(coalesce(uh, '{}'))) AS k FROM c),
bad AS (SELECT DISTINCT request_id, rule_id FROM h
        WHERE NOT coalesce(json_extract_string(rh, '$."' || k || '"') = json_extract_string(uh, '$."' || k || '"'),
                           false)),
best AS (SELECT request_id, arg_min(rule_id, (priority, rule_id)) AS rule_id FROM c
         WHERE (request_id, rule_id) NOT IN (SELECT (request_id, rule_id) FROM bad) GROUP BY request_id)
SELECT r.request_id, u.rule_id, u.delay_ms, u.abort_status
FROM r LEFT JOIN best b ON b.request_id = r.request_id LEFT JOIN route_rules u ON u.rule_id = b.rule_id
"""

DRILL_LATENCY_IMPACT_SQL = """
WITH r AS (SELECT DISTINCT request_id, source_app, destination_app, ts, duration_ms FROM mesh_requests
           WHERE reporter = 'source' AND duration_ms IS NOT NULL),
d AS (SELECT DISTINCT fault_id, destination_app, start_ts, end_ts,
             unnest(CAST(json(source_apps) AS VARCHAR[])) AS source_app FROM fault_drills),
p AS (SELECT fault_id, source_app, destination_app, 'during' AS period, start_ts AS a, end_ts AS b FROM d
      UNION ALL SELECT fault_id, source_app, destination_app, 'before', start_ts - INTERVAL 1 DAY,
                       end_ts - INTERVAL 1 DAY FROM d),
x AS (SELECT p.fault_id, p.source_app, p.period, r.duration_ms,
             row_number() OVER (PARTITION BY p.fault_id, p.source_app, p.period ORDER BY r.duration_ms) - 1 AS i,
             count(*) OVER (PARTITION BY p.fault_id, p.source_app, p.period) AS n
      FROM p JOIN r ON r.source_app = p.source_app AND r.destination_app = p.destination_app
                   AND r.ts >= p.a AND r.ts < p.b),
m AS (SELECT fault_id, source_app, period, any_value(n) AS n,
             max(CASE WHEN i = floor(0.5 * (n - 1) + 0.5) THEN duration_ms END) AS p50 FROM x GROUP BY ALL)
SELECT d.fault_id, d.source_app, coalesce(a.n, 0) AS n_during, a.p50 AS p50_during_ms,
       coalesce(b.n, 0) AS n_before, b.p50 AS p50_before_ms, a.p50 - b.p50 AS added_ms
FROM (SELECT DISTINCT fault_id, source_app FROM d) d
LEFT JOIN m a ON a.fault_id = d.fault_id AND a.source_app = d.source_app AND a.period = 'during'
LEFT JOIN m b ON b.fault_id = d.fault_id AND b.source_app = d.source_app AND b.period = 'before'
"""


def latency_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-edge counts of client-side request durations per
    histogram bucket (not cumulative: each request counts in the first
    bucket whose bound holds it), the data of a latency heatmap panel.
    One grouped aggregate with map-side combining; buckets with no request
    give no row."""
    from meshlens.operators.instruments import DURATION_BOUNDS_MS

    d = _durations(spark, root)
    bounds = F.array(*[F.lit(b) for b in DURATION_BOUNDS_MS])
    first = F.array_position(F.transform(bounds, lambda b: F.col("duration_ms") <= b), True)
    # A NaN duration is above every bound and counts in the +Inf bucket.
    bucket = F.coalesce(F.get(bounds, (first - 1).cast("int")), F.lit(float("inf")))
    g = d.groupBy("source_app", "destination_app", F.date_trunc("hour", "ts").alias("hour"),
                  bucket.alias("le")).agg(F.count(F.lit(1)).alias("requests"))
    return g.select("source_app", "destination_app", "hour", "le", "requests")


LATENCY_HEATMAP_SQL = """
WITH d AS (SELECT DISTINCT request_id, source_app, destination_app, ts, duration_ms FROM mesh_requests
           WHERE reporter = 'source' AND duration_ms IS NOT NULL),
b AS (SELECT *, CASE WHEN duration_ms <= 5 THEN 5.0 WHEN duration_ms <= 10 THEN 10.0 WHEN duration_ms <= 25 THEN 25.0
                     WHEN duration_ms <= 50 THEN 50.0 WHEN duration_ms <= 100 THEN 100.0
                     WHEN duration_ms <= 250 THEN 250.0 WHEN duration_ms <= 500 THEN 500.0
                     WHEN duration_ms <= 1000 THEN 1000.0 WHEN duration_ms <= 2500 THEN 2500.0
                     WHEN duration_ms <= 5000 THEN 5000.0 ELSE 'inf'::DOUBLE END AS le FROM d)
SELECT source_app, destination_app, date_trunc('hour', ts) AS hour, le, count(*) AS requests FROM b GROUP BY ALL
"""

HOURLY_EDGE_LATENCY_SQL = """
WITH d AS (SELECT DISTINCT request_id, source_app, destination_app, ts, duration_ms FROM mesh_requests
           WHERE reporter = 'source' AND duration_ms IS NOT NULL),
r AS (SELECT source_app, destination_app, date_trunc('hour', ts) AS hour, duration_ms,
             row_number() OVER (PARTITION BY source_app, destination_app, date_trunc('hour', ts)
                                ORDER BY duration_ms) - 1 AS i,
             count(*) OVER (PARTITION BY source_app, destination_app, date_trunc('hour', ts)) AS n FROM d)
SELECT source_app, destination_app, hour, any_value(n) AS n,
  max(CASE WHEN i = floor(0.5 * (n - 1) + 0.5) THEN duration_ms END) AS p50_ms,
  max(CASE WHEN i = floor(0.95 * (n - 1) + 0.5) THEN duration_ms END) AS p95_ms
FROM r GROUP BY source_app, destination_app, hour
"""

ERROR_BUDGET_SQL = """
WITH h AS (
  SELECT source_app, destination_app, date_trunc('hour', ts) AS hour, count(*) AS requests,
         count(*) FILTER (response_code BETWEEN 500 AND 599 OR duration_ms > 500) AS bad
  FROM (SELECT DISTINCT ON (request_id) * FROM mesh_requests WHERE reporter = 'source')
  GROUP BY ALL)
SELECT source_app, destination_app, hour, requests, bad, bad / requests AS bad_share,
       1 - sum(bad) OVER m / (0.01 * sum(requests) OVER m) AS budget_remaining
FROM h WINDOW m AS (PARTITION BY source_app, destination_app, date_trunc('month', hour) ORDER BY hour)
"""
