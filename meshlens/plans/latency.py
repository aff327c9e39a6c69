"""Edge latency from scraped duration histograms.

The live monitor's question: what are p50 and p95 latency on each
source -> destination service edge over time?  The plan is one lazy job for
every edge and quantile: scan bucket samples -> keep source-reported series
-> per-series reset-corrected rate over a trailing minute -> sum rates per
edge and bound (partial aggregation first) -> interpolate quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.functions.labels import escape_label_value, format_number, is_finite, parse_number
from meshlens.operators.series import (SERIES_ID, histogram_quantile as _hq, histogram_quantiles_wide, rate, rate_from_points,
                                       series_id, window_points)
from meshlens.session import table_path
from meshlens.sources.tables import read_samples

BUCKET_METRIC = "istio_request_duration_milliseconds_bucket"


def source_bucket_samples(spark: SparkSession, root: str, reporter: str = "source") -> DataFrame:
    """Duration bucket samples reported by one side (see
    ``select_source_buckets``)."""
    return select_source_buckets(read_samples(spark, root, [BUCKET_METRIC]), reporter)


def select_source_buckets(s: DataFrame, *reporters: str) -> DataFrame:
    """Bucket samples reported by the given sides, with the edge and the numeric
    bound pulled out of the labels (``'5'`` and ``'5.0'`` are one bound,
    ``'+Inf'`` is infinity).  ``json_tuple`` parses each label text once,
    however many fields are used."""
    fields = s.select("labels", "ts", "value", F.json_tuple(
        "labels", "reporter", "source_app", "destination_app", "destination_workload", "le").alias(
        "reporter", "source_app", "destination_app", "destination_workload", "le_text"))
    return (fields.filter(F.col("reporter").isin(*reporters))
            .select("labels", "ts", "value", "reporter",
                    F.coalesce("source_app", F.lit("")).alias("source_app"),
                    F.coalesce("destination_app", F.lit("")).alias("destination_app"),
                    F.coalesce("destination_workload", F.lit("")).alias("destination_workload"),
                    parse_number("le_text").alias("le"))
            .filter(F.col("le").isNotNull()))


def edge_bucket_rates(buckets: DataFrame, window_s: float, step_s: float,
                      group: tuple[str, ...] = ("source_app", "destination_app")) -> DataFrame:
    """Per-series bucket rates summed per edge, bound and tick.  Repeated
    samples collapse inside the rate groups.

    Samples move once, to the partition of their edge and stretch of time, where
    rates are both taken and summed."""
    keys = [*SERIES_ID, *group, "le"]
    pts = window_points(buckets.select(*series_id(), *group, "le", "ts", "value"), keys, window_s, step_s, "both", True, group)
    r = rate_from_points(pts, "pts", "tick_us", window_s)
    r = r.groupBy(*group, "stretch", "le", "tick_us").agg(F.sum("rate").alias("bucket_rate"))
    return r.select(*group, "le", F.timestamp_micros("tick_us").alias("ts"), "bucket_rate")


def edge_latency_monitor(spark: SparkSession, root: str) -> DataFrame:
    """p50 and p95 latency (ms) per edge every 15 s from source-reported
    duration histograms; ticks where either quantile is not finite are left
    out."""
    return edge_latency_from_samples(read_samples(spark, root, [BUCKET_METRIC]))


def edge_latency_from_samples(samples: DataFrame, reporter: str = "source") -> DataFrame:
    """The edge latency monitor over any frame of bucket samples, as seen
    by one reporting side."""
    rates = edge_bucket_rates(select_source_buckets(samples, reporter), 60, 15)
    q = histogram_quantiles_wide(rates, ["source_app", "destination_app", "ts"],
                                 {"p50_ms": 0.5, "p95_ms": 0.95}, le="le", value="bucket_rate")
    return q.filter(is_finite("p50_ms") & is_finite("p95_ms"))


def edge_latency_by_side(spark: SparkSession, root: str) -> DataFrame:
    """The edge latency monitor from both sides of each call: client-side
    (``reporter = 'source'``) and server-side (``'destination'``) duration
    histograms, side by side per edge and tick."""
    edge = ("reporter", "source_app", "destination_app")
    buckets = select_source_buckets(read_samples(spark, root, [BUCKET_METRIC]), "source", "destination")
    q = histogram_quantiles_wide(edge_bucket_rates(buckets, 60, 15, edge), [*edge, "ts"], {"p50_ms": 0.5, "p95_ms": 0.95},
                                 le="le", value="bucket_rate")
    return q.filter(is_finite("p50_ms") & is_finite("p95_ms")).select(
        "source_app", "destination_app", "reporter", "ts", "p50_ms", "p95_ms")


def edge_mean_latency(spark: SparkSession, root: str) -> DataFrame:
    """Mean request latency and request rate per edge every 15 s, as the
    calling (``source``) and the called service (``destination``) report it."""
    total, count = (BUCKET_METRIC.replace("_bucket", end) for end in ("_sum", "_count"))
    s = read_samples(spark, root, [total, count])
    edge = ["reporter", "source_app", "destination_app"]
    s = s.select("*", F.json_tuple("labels", *edge).alias(*edge)).fillna("", edge)
    r = rate(s, keys=["metric", "labels", *edge], window_s=60, step_s=15, bound_to_newest=False)
    g = r.groupBy(*edge, "ts").agg(F.sum(F.when(F.col("metric") == count, F.col("rate"))).alias("request_rate"),
                                   F.sum(F.when(F.col("metric") == total, F.col("rate"))).alias("_ms"))
    return (g.filter((F.col("request_rate") != 0) & F.col("_ms").isNotNull())
            .withColumn("mean_ms", F.try_divide("_ms", "request_rate")).drop("_ms"))


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per edge, 1-minute bucket rates summed by bound every 30 s."""
    r = edge_bucket_rates(source_bucket_samples(spark, root), 60, 30)
    return r.select("source_app", "destination_app", "le", "ts", "bucket_rate")


def write_training_set(spark: SparkSession, rows: DataFrame, name: str) -> str:
    """Save a training export, partitioned by UTC date of ``ts``, as the
    library's own table ``name`` under the shared checkpoint folder, and
    return its location.  The whole table is replaced, so a rerun leaves no
    older day behind."""
    path = table_path(spark, "training_export", name, "parquet")
    (rows.withColumn("date", F.to_date("ts"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("date").parquet(path))
    return path


def write_training_json(spark: SparkSession, rows: DataFrame, name: str) -> str:
    """Save a training export in the range-query answer layout, as the
    library's own table ``name`` under the shared checkpoint folder, and
    return its location.  One JSON
    document per series and UTC day (a document never gathers a whole
    day's series), text files partitioned by ``date``.  Each document is
    ``{"status":"success","data":{"resultType":"matrix","result":[{"metric":
    {...},"values":[[epoch_seconds,"value"],...]}]}}`` with values written
    so they read back to the same doubles."""
    pts = rows.select("source_app", "destination_app", "le", "ts", "bucket_rate",
                      F.to_date("ts").alias("date"))
    per_series = pts.groupBy("date", "source_app", "destination_app", "le").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_micros("ts").alias("t"), F.col("bucket_rate").alias("v"))))
        .alias("pts"))
    values = F.transform("pts", lambda p: F.array(
        F.format_string("%.6f", p["t"] / F.lit(1e6)), format_number(p["v"])))
    metric = F.create_map(F.lit("destination_app"), F.col("destination_app"), F.lit("le"), format_number(F.col("le")),
                          F.lit("source_app"), F.col("source_app"))
    doc = F.struct(F.lit("success").alias("status"), F.struct(
        F.lit("matrix").alias("resultType"),
        F.array(F.struct(metric.alias("metric"), values.alias("values"))).alias("result")).alias("data"))
    text = F.regexp_replace(F.to_json(doc), r'\["(-?[0-9]+\.[0-9]+)",', "[$1,")
    path = table_path(spark, "training_export", name, "json")
    (per_series.select("date", text.alias("value")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("date").text(path))
    return path


def read_training_json(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a training export saved by ``write_training_json``."""
    from meshlens.functions.labels import parse_labels
    from meshlens.sources.query_api import parse_responses

    docs = spark.read.text(path).select(F.monotonically_increasing_id().alias("response_id"),
                                        F.lit("/api/v1/query_range").alias("endpoint"),
                                        F.lit(200).alias("http_status"), F.col("value").alias("body"))
    samples, _ = parse_responses(docs)
    lab = parse_labels("labels")
    return samples.select(lab["source_app"].alias("source_app"), lab["destination_app"].alias("destination_app"),
                          parse_number(lab["le"]).alias("le"), "ts", F.col("value").alias("bucket_rate"))


def training_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the training export as a day-partitioned table and return it as
    read back from storage (the written table, not the lineage)."""
    rows = training_rows(spark, root)
    path = write_training_set(spark, rows, root)
    schema = rows.withColumn("date", F.to_date("ts")).schema
    return (spark.read.schema(schema).parquet(path)
            .select("source_app", "destination_app", "le", "ts", "bucket_rate"))


def histogram_quantile(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles 0.5, 0.9 and 0.99 of each edge's summed bucket rates at every
    training tick; NaN where the buckets do not define one."""
    rows = training_rows(spark, root)
    return _hq(rows, ["source_app", "destination_app", "ts"], [0.5, 0.9, 0.99],
               le="le", value="bucket_rate")


def round_to(value, nearest: float = 0.01):
    """Round to a multiple of ``nearest``, halves upward
    (``floor(v / nearest + 0.5) * nearest``); NaN and infinities pass
    through unchanged."""
    v = F.col(value) if isinstance(value, str) else value
    inv = 1.0 / nearest
    return F.when(F.isnan(v) | (F.abs(v) == float("inf")), v).otherwise(F.floor(v * inv + 0.5) / inv)


def rounded_edge_latency(spark: SparkSession, root: str) -> DataFrame:
    """Edge p95 latency rounded to 0.01 ms."""
    m = edge_latency_monitor(spark, root)
    return m.select("source_app", "destination_app", "ts", round_to("p95_ms", 0.01).alias("p95_rounded"))


def latest_edge_gauges(spark: SparkSession, root: str) -> DataFrame:
    """The newest p50 and p95 of every edge as two named gauges, with their
    series key and exposition line."""
    m = edge_latency_monitor(spark, root)
    latest = m.groupBy("source_app", "destination_app").agg(
        F.max_by(F.struct("p50_ms", "p95_ms"), "ts").alias("l"))
    gauges = latest.select("source_app", "destination_app", F.inline(F.array(
        F.struct(F.lit("edge_latency_p50_ms").alias("name"), F.col("l.p50_ms").alias("value")),
        F.struct(F.lit("edge_latency_p95_ms").alias("name"), F.col("l.p95_ms").alias("value")))))
    key = F.concat(F.col("name"), F.lit('{destination_app="'), escape_label_value(F.col("destination_app")),
                   F.lit('",source_app="'), escape_label_value(F.col("source_app")), F.lit('"}'))
    return (gauges.select(key.alias("series_key"), "value")
            .withColumn("line", F.concat(F.col("series_key"), F.lit(" "), format_number(F.col("value")))))


def write_exposition(spark: SparkSession, root: str) -> DataFrame:
    """Publish the latest edge quantiles as exposition text files and return
    the gauges."""
    g = latest_edge_gauges(spark, root)
    path = table_path(spark, "write_exposition", root, "gauges")
    g.write.mode("overwrite").parquet(path)
    written = spark.read.schema(g.schema).parquet(path)
    written.select("line").write.mode("overwrite").text(table_path(spark, "write_exposition", root, "text"))
    return written
