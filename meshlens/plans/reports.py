"""Dashboard reports over request, TCP, build and process metrics.

Each report is one rate (or as-of) pass keyed by series and tick, followed by
a conditional aggregation per reported entity; the conditional sums replace
one query per panel with a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.functions.labels import is_finite, parse_number
from meshlens.operators import series as S
from meshlens.sources.tables import read_samples, read_table

REQUESTS = "istio_requests_total"
BUCKETS = "istio_request_duration_milliseconds_bucket"
HOUR = 3600
DAY = 86400


def _fields(df: DataFrame, *names: str) -> DataFrame:
    """Pull label values out of the label text with a single parse per row."""
    return df.select("*", F.json_tuple("labels", *names).alias(*names))


def request_rates(spark: SparkSession, root: str, window_s: float, step_s: float,
                  bound_to_newest: bool = True) -> DataFrame:
    """Rates of every request-counter series with its destination and code."""
    s = _fields(read_samples(spark, root, [REQUESTS]), "destination_app", "response_code")
    return S.rate(s, keys=["labels", "destination_app", "response_code"], window_s=window_s,
                  step_s=step_s, bound_to_newest=bound_to_newest)


def _traffic(rates: DataFrame, by: list[str]) -> DataFrame:
    code = F.coalesce(F.col("response_code"), F.lit(""))
    agg = rates.groupBy(*by, "ts").agg(
        F.sum("rate").alias("request_rate"),
        F.coalesce(F.sum(F.when(code.startswith("4"), F.col("rate"))), F.lit(0.0)).alias("rate_4xx"),
        F.coalesce(F.sum(F.when(code.startswith("5"), F.col("rate"))), F.lit(0.0)).alias("rate_5xx"))
    ok = F.col("request_rate") != 0
    return agg.withColumn("success_ratio", F.when(
        ok, F.try_divide(F.col("request_rate") - F.col("rate_5xx"), F.col("request_rate"))))


def traffic_overview(spark: SparkSession, root: str) -> DataFrame:
    """Mesh-wide request rate, success ratio (any response that is not 5xx)
    and 4xx and 5xx rates every 15 s."""
    t = _traffic(request_rates(spark, root, 60, 15), [])
    return t.select("ts", "request_rate", "success_ratio", "rate_4xx", "rate_5xx")


def success_ratio_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Non-5xx request rate over total request rate per destination service,
    every 15 s; ticks with a zero total give no row."""
    r = request_rates(spark, root, 60, 15)
    code = F.coalesce(F.col("response_code"), F.lit(""))
    g = r.groupBy("destination_app", "ts").agg(
        F.sum(F.when(~code.rlike("^(?:5..)$"), F.col("rate"))).alias("num"),
        F.sum("rate").alias("den"))
    ok = g["num"].isNotNull() & g["den"].isNotNull() & (g["den"] != 0)
    return g.filter(ok).select("destination_app", "ts", F.try_divide(F.col("num"), F.col("den")).alias("ratio"))


def workload_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly table per destination workload: request rate, success ratio
    and p50, p90, p99 latency (destination-reported histograms)."""
    traffic = _traffic(request_rates(spark, root, HOUR, HOUR, bound_to_newest=False), ["destination_app"])
    b = _fields(read_samples(spark, root, [BUCKETS]), "reporter", "destination_app", "le")
    b = b.filter(F.col("reporter") == "destination").withColumn("le_num", parse_number("le")) \
         .filter(F.col("le_num").isNotNull())
    rates = S.rate(b, keys=["labels", "destination_app", "le_num"], window_s=HOUR, step_s=HOUR,
                   bound_to_newest=False)
    q = S.histogram_quantiles_wide(rates, ["destination_app", "ts"],
                                   {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}, le="le_num", value="rate")
    q = q.select("destination_app", "ts",
                 *[F.when(is_finite(c), F.col(c)).alias(c) for c in ("p50_ms", "p90_ms", "p99_ms")])
    out = traffic.select("destination_app", "ts", "request_rate", "success_ratio").join(
        q, ["destination_app", "ts"], "full_outer")
    return out.select("destination_app", "ts", "request_rate", "success_ratio", "p50_ms", "p90_ms", "p99_ms")


def tcp_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bytes sent and received per second per destination workload."""
    sent, recv = "istio_tcp_sent_bytes_total", "istio_tcp_received_bytes_total"
    s = _fields(read_samples(spark, root, [sent, recv]), "destination_app")
    r = S.rate(s, keys=["metric", "labels", "destination_app"], window_s=HOUR, step_s=HOUR,
               bound_to_newest=False)
    return r.groupBy("destination_app", "ts").agg(
        F.sum(F.when(F.col("metric") == sent, F.col("rate"))).alias("sent_bps"),
        F.sum(F.when(F.col("metric") == recv, F.col("rate"))).alias("received_bps"))


def version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running proxy instances per component and version tag at every hour:
    series seen in the last 5 minutes, summed."""
    s = _fields(read_samples(spark, root, ["istio_build"]), "component", "tag")
    a = S.align_to_grid(s, keys=["labels", "component", "tag"], step_s=HOUR, lookback_s=300,
                        bound_to_newest=False)
    return a.groupBy("component", "tag", "ts").agg(F.sum("value").alias("instances"))


def instance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per instance and hour: resident memory (latest sample in the last 5
    minutes), CPU cores, connections opened per second and bytes sent per
    second (instant rates over the last 5 minutes, summed per instance)."""
    mem, cpu = "process_resident_memory_bytes", "process_cpu_seconds_total"
    conn, sent = "istio_tcp_connections_opened_total", "istio_tcp_sent_bytes_total"
    s = _fields(read_samples(spark, root, [mem, cpu, conn, sent]), "instance")
    g = S.window_points(s, ["metric", "labels", "instance"], 300, HOUR, "both", False)
    g = g.select("metric", "instance", F.timestamp_micros("tick_us").alias("ts"),
                 F.element_at("pts", -1).alias("last"), S.irate_from_points(F.col("pts")).alias("irate"))
    m = F.col("metric")
    r = g.groupBy("instance", "ts").agg(
        F.max_by(F.when(m == mem, F.col("last.v")), F.when(m == mem, F.col("last.t"))).alias("memory_bytes"),
        F.sum(F.when(m == cpu, F.col("irate"))).alias("cpu_cores"),
        F.sum(F.when(m == conn, F.col("irate"))).alias("connections_per_s"),
        F.sum(F.when(m == sent, F.col("irate"))).alias("sent_bps"))
    cols = ["memory_bytes", "cpu_cores", "connections_per_s", "sent_bps"]
    any_value = F.lit(False)
    for c in cols:
        any_value = any_value | F.col(c).isNotNull()
    return r.filter(any_value).select("instance", "ts", *cols)


def scrape_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of scrapes that failed, by failure type, across all
    targets: failure rates of a type over the rate of all scrapes."""
    fail, total = "scrape_failures_total", "scrapes_total"
    s = _fields(read_samples(spark, root, [fail, total]), "type")
    r = S.rate(s, keys=["metric", "labels", "type"], window_s=DAY, step_s=DAY, bound_to_newest=False)
    den = r.filter(F.col("metric") == total).groupBy("ts").agg(F.sum("rate").alias("den"))
    num = (r.filter(F.col("metric") == fail)
           .groupBy(F.coalesce(F.col("type"), F.lit("")).alias("type"), "ts").agg(F.sum("rate").alias("num")))
    j = num.join(den, "ts").filter(F.col("den") != 0)
    return j.select("type", "ts", F.try_divide(F.col("num"), F.col("den")).alias("failure_share"))


NODE_PROXY_RATES = {
    "istio_tcp_connections_opened_total": "connections_opened",
    "istio_tcp_connections_closed_total": "connections_closed",
    "istio_dns_requests_total": "dns_requests",
    "istio_xds_connection_terminations_total": "xds_terminations",
    "istio_xds_message_total": "xds_messages",
}
NODE_PROXY_GAUGES = {
    "workload_manager_active_proxy_count": "active_proxies",
    "workload_manager_pending_proxy_count": "pending_proxies",
}


def node_proxy_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly figures of every node proxy: rates per second over the hour of
    connections, DNS requests, configuration restarts and messages (by type),
    and the latest numbers of active and pending proxies."""
    names = NODE_PROXY_RATES | NODE_PROXY_GAUGES
    s = read_table(spark, root, "monitor_scrapes", ["metric", "labels", "ts", "value"]).filter(F.col("metric").isin(list(names)))
    s = _fields(s, "app", "instance", "type").filter(F.col("app") == "node-proxy")
    keys = ["metric", "labels", "instance", "type"]
    rates = S.rate(s.filter(F.col("metric").isin(list(NODE_PROXY_RATES))), keys, HOUR, HOUR, bound_to_newest=False)
    gauges = S.align_to_grid(s.filter(F.col("metric").isin(list(NODE_PROXY_GAUGES))), keys, HOUR, 300, bound_to_newest=False)
    figure = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))[F.col("metric")]
    kind = F.when(F.col("metric") == "istio_xds_message_total", F.coalesce("type", F.lit(""))).otherwise("")
    by = ["instance", "ts", figure.alias("figure"), kind.alias("type")]
    return rates.groupBy(*by).agg(F.sum("rate").alias("value")).unionByName(
        gauges.groupBy(*by).agg(F.max_by("value", "sample_ts").alias("value")))
