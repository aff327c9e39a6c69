"""After an alert: what an incident hit, what happened around it, and whether
the detector is set well.  All jobs watch the edges into the shipping service as
scraped by their latency monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.operators import forecast as FC, incidents as INC
from meshlens.operators.periods import within_periods
from meshlens.plans import forecast_jobs as FJ
from meshlens.plans.request_jobs import error_bursts
from meshlens.plans.retraining import MONITOR
from meshlens.plans.series_jobs import scrape_gaps
from meshlens.sources.proxy_logs import assemble_entries
from meshlens.sources.tables import read_requests, read_table

BANDS = (1.2816, 1.96, 2.5758, 3.2905)     # normal quantiles of 80, 95, 99 and 99.9 %
THRESHOLDS = (3, 5, 10, 20, 40)
TICK_LOOKBACK = "INTERVAL 60 SECONDS"


def monitored_points(spark: SparkSession, root: str) -> DataFrame:
    """Scored p95 points of every monitored edge after the training days."""
    series = FJ.edge_series(spark, root, MONITOR)
    return FJ.scored_series(series, FJ.models(series)).checkpoint()


def monitored_incidents(spark: SparkSession, points: DataFrame) -> DataFrame:
    return INC.detect_incidents(points, FJ.shipping_group(spark), FJ.STEP_S)


def incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Every incident with the edges at fault, its latency above forecast, and the
    requests, failures and users on those edges while it lasted (from one rate window
    before its first tick)."""
    points, members = monitored_points(spark, root), FJ.shipping_group(spark)
    episodes = monitored_incidents(spark, points).select("group_id", "start_ts", "end_ts", "severity").checkpoint()
    key = ["group_id", "start_ts"]
    spans = episodes.select(*key, F.col("start_ts").alias("first_ts"), F.col("end_ts").alias("last_ts"))

    at_fault = F.array_sort(F.collect_set(F.when(F.col("is_anomaly"), F.col("series_key"))))
    latency = within_periods(points.join(members, "series_key"), spans, ["group_id"]).groupBy(*key).agg(
        F.array_join(at_fault, ",").alias("edges"), F.max("y").alias("peak_p95_ms"), F.avg(F.col("y") - F.col("yhat")).alias("mean_excess_ms"))

    edges = [edge.split("->") for _, edge in FJ.SHIPPING_GROUP]
    calls = read_requests(spark, root, ["ts", "source_app", "destination_app", "response_code", "user_id"], "source")
    calls = calls.filter(F.col("source_app").isin([a for a, _ in edges]) & F.col("destination_app").isin([b for _, b in edges]))
    calls = calls.withColumn("series_key", F.concat("source_app", F.lit("->"), "destination_app")).join(members, "series_key")
    hit = within_periods(calls, spans.withColumn("first_ts", F.col("first_ts") - F.expr(TICK_LOOKBACK)), ["group_id"])
    # Users are counted after one row per user, so that no task holds the set of them.
    hit = hit.groupBy(*key, "user_id").agg(F.count("*").alias("n"), F.count_if(F.col("response_code").between(500, 599)).alias("failed"))
    hit = hit.groupBy(*key).agg(F.sum("n").alias("requests"), F.sum("failed").alias("failed"), F.count("user_id").alias("users"))
    out = episodes.join(latency, key, "left").join(hit, key, "left")
    return out.fillna({"edges": "", "requests": 0, "failed": 0, "users": 0}).select(
        *key, "end_ts", "severity", "edges", "peak_p95_ms", "mean_excess_ms", "requests", "failed", "users")


def surrounding_events(spark: SparkSession, root: str) -> DataFrame:
    """Fault drills, bursts of server errors, missed scrapes and proxy errors as
    ``ts``, ``kind``, ``subject``, ``detail`` and ``group_id`` (null: may belong to any group)."""
    drills = read_table(spark, root, "fault_drills").select(F.col("destination_app").alias("group_id"), F.inline(F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit("drill_start").alias("kind")), F.struct(F.col("end_ts").alias("ts"), F.lit("drill_end").alias("kind")))),
        F.col("scenario").alias("subject"), F.col("fault_id").cast("string").alias("detail"))
    bursts = error_bursts(spark, root).select(F.col("start_ts").alias("ts"), F.lit("error_burst").alias("kind"), F.col("destination_app").alias("subject"), F.col("sources").alias("detail"))
    gaps = scrape_gaps(spark, root).select(F.col("gap_start").alias("ts"), F.lit("scrape_gap").alias("kind"), F.col("instance").alias("subject"), F.col("job").alias("detail"))
    entries, _ = assemble_entries(read_table(spark, root, "proxy_logs"))
    errors = entries.filter(F.col("level") == "error").select("ts", F.lit("proxy_error").alias("kind"), F.col("file").alias("subject"), F.col("message").alias("detail"))
    return drills.unionByName(bursts.unionByName(gaps).unionByName(errors), allowMissingColumns=True)


def incident_timeline(spark: SparkSession, root: str) -> DataFrame:
    """What happened from ten minutes before each incident to its end, with the
    seconds since the incident began."""
    episodes = monitored_incidents(spark, monitored_points(spark, root)).select(
        F.col("group_id").alias("of_group"), "start_ts", (F.col("start_ts") - F.expr("INTERVAL 600 SECONDS")).alias("first_ts"), F.col("end_ts").alias("last_ts"))
    found = within_periods(surrounding_events(spark, root), episodes, [])
    found = found.filter(F.col("group_id").isNull() | (F.col("group_id") == F.col("of_group")))
    offset = (F.unix_micros("ts") - F.unix_micros("start_ts")) / F.lit(1e6)
    return found.select(F.col("of_group").alias("group_id"), "start_ts", "ts", offset.alias("offset_s"), "kind", "subject", "detail")


def detector_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Incident detection for every band width and threshold against the known
    drills: drills caught, with the right severity and how late, and false alarms."""
    series = FJ.edge_series(spark, root, MONITOR)
    live = series.filter(F.col("series_key").isin([edge for _, edge in FJ.SHIPPING_GROUP]) & (F.col("ts") >= F.lit(FJ.SCORE_START).cast("timestamp")))
    live = live.withColumn("z", F.explode(F.array(*map(F.lit, BANDS))))
    flags = FC.flag_anomalies(FJ.with_forecast(live, FJ.models(series), "left", F.col("z")))

    # Every setting watches a group of its own, so one detection serves them all.
    settings = [(z, threshold) for z in BANDS for threshold in THRESHOLDS]
    group = lambda z, threshold, name: F.struct(F.lit(z).alias("z"), F.lit(threshold).alias("threshold"), F.col(name).alias("name"))
    watched = lambda df, name: df.withColumn(name, F.explode(F.array(*[group(*s, name) for s in settings])))
    member = lambda z: F.struct(z.alias("z"), F.col("series_key").alias("edge"))
    members = watched(FJ.shipping_group(spark), "group_id")
    episodes = INC.detect_incidents(flags.withColumn("series_key", member(F.col("z"))), members.withColumn("series_key", member(F.col("group_id.z"))),
                                    FJ.STEP_S, threshold=F.col("group_id.threshold")).checkpoint()

    key = ["z", "threshold"]
    of = lambda df, name: df.select("*", f"{name}.z", f"{name}.threshold")
    drills = watched(read_table(spark, root, "fault_drills"), "destination_app")
    hits = drills.filter("expected_severity is not null").alias("d").join(
        episodes.alias("e"), F.expr("d.destination_app = e.group_id and e.start_ts <= d.end_ts and e.end_ts >= d.start_ts"), "left")
    hits = hits.groupBy("d.destination_app", "d.fault_id", "d.expected_severity", F.col("d.start_ts").alias("drill_ts")).agg(
        F.min("e.start_ts").alias("first_ts"), F.min("e.severity").alias("severity"))
    hits = of(hits, "destination_app").withColumn("lag_s", (F.unix_micros("first_ts") - F.unix_micros("drill_ts")) / F.lit(1e6))
    caught = hits.groupBy(*key).agg(F.count("*").alias("drills"), F.count("first_ts").alias("detected"),
                                    F.count_if(F.col("severity") == F.col("expected_severity")).alias("right_severity"),
                                    F.expr("percentile_disc(0.5) within group (order by lag_s desc)").alias("median_lag_s"))
    fired = of(episodes, "group_id").groupBy(*key).agg(F.count("*").alias("episodes"))
    alarms = of(INC.false_alarms(drills, episodes), "group_id").groupBy(*key).agg(F.count("*").alias("false_alarms"))
    out = spark.createDataFrame(settings, "z double, threshold int")
    for part in (caught, fired, alarms):
        out = out.join(part, key, "left")
    counts = ["drills", "detected", "right_severity", "episodes", "false_alarms"]
    return out.fillna(0, counts).select(*key, *counts[:3], "median_lag_s", *counts[3:])
