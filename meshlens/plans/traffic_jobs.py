"""What the access log says about limits, releases, overload and lost calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from meshlens.operators.series import COARSE_PER_E, exact_quantiles, log_bucket
from meshlens.sources.tables import once, read_requests, read_table

ROOT_LIMIT, PATH_LIMIT = 1, 100            # requests a minute to "/" and to any other path
EDGE = ["source_app", "destination_app"]


def rate_limit_replay(spark: SparkSession, root: str) -> DataFrame:
    """Requests that each caller would lose if every path had a limit per minute,
    over all callers together.

    The request that uses a minute up is found first.  Spark keeps no more than the
    limit of each task's rows for that, so the busiest path costs a task no more
    than others; all later requests of the minute are rejected."""
    r = read_requests(spark, root, ["request_id", "ts", "path", "source_app"], "source").filter("path is not null")
    r = r.withColumn("minute", F.date_trunc("minute", "ts"))
    order = Window.partitionBy("path", "minute").orderBy("ts", "request_id")
    limit = F.when(F.col("path") == "/", ROOT_LIMIT).otherwise(PATH_LIMIT)
    first = r.select("path", "minute", "ts", "request_id").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= PATH_LIMIT)
    full = first.filter(F.col("place") == limit).select("path", "minute", F.struct("ts", "request_id").alias("last_allowed"))
    r = r.join(full, ["path", "minute"], "left").withColumn("late", F.coalesce(F.struct("ts", "request_id") > F.col("last_allowed"), F.lit(False)))
    g = r.groupBy("path", "source_app").agg(F.count("*").alias("requests"), F.count_if("late").alias("rejected"), F.min(F.when(F.col("late"), F.col("ts"))).alias("first_rejected_ts"))
    return g.select("path", "source_app", "requests", "rejected", (F.col("rejected") / F.col("requests")).alias("rejected_share"), "first_rejected_ts")


def hop_overhead(spark: SparkSession, root: str) -> DataFrame:
    """Per edge and hour, calls that never arrived and the time lost between caller
    and callee.  Both records of a request, and their copies, meet in one grouping."""
    r = read_table(spark, root, "mesh_requests", ["request_id", "reporter", "ts", *EDGE, "response_code", "duration_ms"])
    side = lambda name: F.max(F.when(F.col("reporter") == name, F.struct("ts", *EDGE, "response_code", "duration_ms"))).alias(name)
    pairs = r.groupBy("request_id").agg(side("source"), side("destination")).filter("source is not null")
    number = lambda name: F.when(~F.isnan(f"{name}.duration_ms"), F.col(f"{name}.duration_ms"))
    pairs = pairs.select("source.source_app", "source.destination_app", F.date_trunc("hour", "source.ts").alias("hour"), F.col("source.response_code").alias("code"),
                         F.col("destination").isNull().alias("unseen"), F.col("destination.response_code").alias("seen_code"), (number("source") - number("destination")).alias("overhead"))
    key, failed = [*EDGE, "hour"], (F.col("code") == 0) | F.col("code").between(500, 599)
    g = pairs.groupBy(*key).agg(F.count("*").alias("sent"), F.count_if("unseen").alias("unseen"), F.count_if(F.col("unseen") & failed).alias("unseen_failed"),
                                F.count_if(F.col("seen_code") != F.col("code")).alias("code_differs"))
    q = exact_quantiles(pairs, key, "overhead", {"p50_overhead_ms": 0.5, "p95_overhead_ms": 0.95}).drop("n")
    return g.join(q, key, "left")


def version_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per edge and day with calls of both caller versions: requests, failures, and
    the chance that a v2 call takes longer than a v1 call (0.5: no difference).

    Equal durations are counted before anything is ordered.  Calls below a duration
    are then added up over a few hundred ranges of durations, and within each range."""
    r = read_requests(spark, root, [*EDGE, "ts", "source_version", "response_code", "duration_ms"], "source").filter(F.col("source_version").isin("v1", "v2"))
    key = [*EDGE, "day"]
    r = r.withColumn("day", F.to_date("ts"))
    of = lambda version, what, name: F.count_if((F.col("source_version") == version) & what).alias(name)
    failed = F.col("response_code").between(500, 599)
    counts = r.groupBy(*key).agg(of("v1", F.lit(True), "requests_v1"), of("v2", F.lit(True), "requests_v2"), of("v1", failed, "failed_v1"), of("v2", failed, "failed_v2"))

    timed = r.filter("duration_ms is not null and not isnan(duration_ms)").groupBy(*key, "duration_ms").agg(of("v1", F.lit(True), "n1"), of("v2", F.lit(True), "n2"))
    timed = timed.withColumn("range", log_bucket(F.col("duration_ms"), COARSE_PER_E))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda part, order: F.coalesce(F.sum("n1").over(before.partitionBy(*part).orderBy(order)), F.lit(0))
    ranges = timed.groupBy(*key, "range").agg(F.sum("n1").alias("n1")).withColumn("below", earlier(key, "range")).drop("n1")
    within = timed.withColumn("lower", earlier([*key, "range"], "duration_ms")).join(ranges, [*key, "range"])
    slower = F.sum(F.col("n2") * (F.col("below") + F.col("lower") + F.col("n1") / 2))
    share = within.groupBy(*key).agg(F.try_divide(slower, F.sum("n1").cast("double") * F.sum("n2")).alias("slower_share"))
    return counts.filter("requests_v1 > 0 and requests_v2 > 0").join(share, key, "left")


def edge_saturation(spark: SparkSession, root: str) -> DataFrame:
    """Hourly peak of requests in flight to each destination, from the mesh and from
    partner gateways, against the median peak at that hour of earlier days.

    Starts and ends are added up per microsecond, then per minute.  Running sums over
    the minutes say how many requests each minute begins with, so all minutes of a
    busy destination are searched in parallel."""
    columns = ["destination_app", "ts", "duration_ms"]
    r = read_requests(spark, root, columns, "source").unionByName(once(read_table(spark, root, "partner_requests"), ["request_id"], columns))
    hour_us, minute_us = 3_600_000_000, 60_000_000
    start_of = lambda at, length: F.floor(at / F.lit(length)).cast("long") * length
    r = r.withColumn("start", F.unix_micros("ts"))
    runs = r.filter("duration_ms >= 0 and not isnan(duration_ms)").withColumn("end", F.col("start") + F.round(F.col("duration_ms") * 1000).try_cast("long"))
    last = start_of(r.select(F.max("start")).scalar(), hour_us)
    hours = r.groupBy("destination_app").agg(start_of(F.min("start"), hour_us).alias("first"))
    hours = hours.select("destination_app", F.explode(F.sequence("first", last, F.lit(hour_us))).alias("at"))

    steps = runs.select("destination_app", F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
    steps = steps.filter(F.col("at") < last + hour_us).unionByName(hours.withColumn("change", F.lit(0)))  # each hour shows what it begins with
    steps = steps.groupBy("destination_app", "at").agg(F.sum("change").alias("change")).withColumn("minute", start_of(F.col("at"), minute_us))
    minute = ["destination_app", "minute"]
    along = Window.partitionBy(*minute).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    minutes = steps.withColumn("level", F.sum("change").over(along)).groupBy(*minute).agg(F.sum("change").alias("change"), F.max("level").alias("rise"))
    earlier = Window.partitionBy("destination_app").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    peaks = minutes.withColumn("level", F.coalesce(F.sum("change").over(earlier), F.lit(0)) + F.col("rise"))
    peaks = peaks.groupBy("destination_app", start_of(F.col("minute"), hour_us).alias("at")).agg(F.max("level").alias("peak"))

    days = Window.partitionBy("destination_app", F.col("at") % (24 * hour_us)).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    known = F.sort_array(F.collect_list("peak").over(days))
    peaks = peaks.withColumn("usual_peak", F.get(known, F.floor(F.size(known) / 2).cast("int")))
    return peaks.select("destination_app", F.timestamp_micros("at").alias("hour"), "peak", "usual_peak",
                        F.when(F.col("usual_peak") != 0, F.try_divide("peak", "usual_peak")).alias("saturation"))


# Reference SQL (DuckDB over the raw tables).
SOURCE_SQL = "SELECT DISTINCT ON (request_id) * FROM mesh_requests WHERE reporter = 'source'"

RATE_LIMIT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY path, date_trunc('minute', ts) ORDER BY ts, request_id) > if(path = '/', 1, 100) AS late
           FROM ({SOURCE_SQL}) WHERE path IS NOT NULL)
SELECT path, source_app, count(*) AS requests, count(*) FILTER (late) AS rejected, count(*) FILTER (late) / count(*) AS rejected_share,
       min(ts) FILTER (late) AS first_rejected_ts
FROM r GROUP BY ALL
"""

HOP_OVERHEAD_SQL = f"""
WITH p AS (SELECT s.source_app, s.destination_app, date_trunc('hour', s.ts) AS hour, s.response_code AS code, d.response_code AS seen,
                  d.request_id IS NULL AS unseen, s.duration_ms - d.duration_ms AS overhead
           FROM ({SOURCE_SQL}) s LEFT JOIN (SELECT DISTINCT ON (request_id) * FROM mesh_requests WHERE reporter = 'destination') d USING (request_id)),
g AS (SELECT source_app, destination_app, hour, count(*) AS sent, count(*) FILTER (unseen) AS unseen,
             count(*) FILTER (unseen AND (code = 0 OR code BETWEEN 500 AND 599)) AS unseen_failed, count(*) FILTER (seen <> code) AS code_differs,
             list_sort(list(overhead) FILTER (overhead IS NOT NULL)) AS v
      FROM p GROUP BY ALL)
SELECT * EXCLUDE (v), v[CAST(floor(0.5 * (len(v) - 1) + 0.5) AS BIGINT) + 1] AS p50_overhead_ms,
       v[CAST(floor(0.95 * (len(v) - 1) + 0.5) AS BIGINT) + 1] AS p95_overhead_ms
FROM g
"""

VERSION_COMPARISON_SQL = f"""
WITH r AS (SELECT *, CAST(ts AS DATE) AS day FROM ({SOURCE_SQL})),
g AS (SELECT source_app, destination_app, day, count(*) FILTER (source_version = 'v1') AS requests_v1, count(*) FILTER (source_version = 'v2') AS requests_v2,
             count(*) FILTER (source_version = 'v1' AND response_code BETWEEN 500 AND 599) AS failed_v1,
             count(*) FILTER (source_version = 'v2' AND response_code BETWEEN 500 AND 599) AS failed_v2
      FROM r GROUP BY ALL HAVING requests_v1 > 0 AND requests_v2 > 0),
p AS (SELECT a.source_app, a.destination_app, a.day, avg(CASE WHEN b.duration_ms > a.duration_ms THEN 1.0 WHEN b.duration_ms = a.duration_ms THEN 0.5 ELSE 0 END) AS slower_share
      FROM r a JOIN r b ON (a.source_app, a.destination_app, a.day) = (b.source_app, b.destination_app, b.day)
      WHERE a.source_version = 'v1' AND b.source_version = 'v2' AND a.duration_ms IS NOT NULL AND b.duration_ms IS NOT NULL GROUP BY ALL)
SELECT g.*, slower_share FROM g LEFT JOIN p USING (source_app, destination_app, day)
"""

SATURATION_SQL = f"""
WITH r AS (SELECT destination_app, epoch_us(ts) AS a, duration_ms AS d FROM ({SOURCE_SQL})
           UNION ALL SELECT destination_app, epoch_us(ts), duration_ms FROM (SELECT DISTINCT ON (request_id) * FROM partner_requests)),
f AS (SELECT destination_app, min(a) // 3600000000 AS first FROM r GROUP BY ALL),
h AS (SELECT destination_app, unnest(range(first, (SELECT max(a) // 3600000000 + 1 FROM r))) * 3600000000 AS hour FROM f),
e AS (SELECT destination_app, a AS t, 1 AS c FROM r WHERE d >= 0 UNION ALL SELECT destination_app, a + CAST(round(d * 1000) AS BIGINT), -1 FROM r WHERE d >= 0
      UNION ALL SELECT destination_app, hour, 0 FROM h),
n AS (SELECT destination_app, t, sum(c) AS c FROM e GROUP BY ALL),
l AS (SELECT destination_app, t, sum(c) OVER (PARTITION BY destination_app ORDER BY t) AS level FROM n),
p AS (SELECT destination_app, t // 3600000000 * 3600000000 AS hour, CAST(max(level) AS BIGINT) AS peak FROM l GROUP BY ALL),
u AS (SELECT p.destination_app, p.hour, p.peak, list_sort(list(q.peak) FILTER (q.peak IS NOT NULL)) AS known
      FROM p LEFT JOIN p q ON q.destination_app = p.destination_app AND q.hour < p.hour AND (p.hour - q.hour) % 86400000000 = 0
      WHERE p.hour <= (SELECT max(a) FROM r) GROUP BY ALL)
SELECT destination_app, make_timestamp(hour) AS hour, peak, known[len(known) // 2 + 1] AS usual_peak,
       CASE WHEN known[len(known) // 2 + 1] <> 0 THEN peak / known[len(known) // 2 + 1] END AS saturation
FROM u
"""
