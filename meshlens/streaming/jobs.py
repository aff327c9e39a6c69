"""Structured Streaming jobs over the telemetry tables.

Every job reads its table as a file stream, bounds lateness with a
watermark on event time, keeps its progress in a checkpoint under the
shared checkpoint folder and writes an exactly-once sink (the file sink's
commit log, or ``foreachBatch`` writes that overwrite a folder named by the
batch id, so a replayed batch replaces what it wrote).  A restart from the
checkpoint neither loses nor repeats rows.

The registered entry points run the stream with ``availableNow`` (all data
present now, in micro-batches, then stop) and return the sink as read back
from storage.  Windowed aggregates in append mode emit a window only once
the watermark passes it; when the input ends, the windows still open are
computed from the tail of the input (``finish_open_windows``) and added,
which is what a final flush at end of stream would emit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from meshlens.functions.labels import parse_labels, series_key
from meshlens.operators.instruments import DURATION_BOUNDS_MS
from meshlens.plans.ingest_jobs import ACCESS_LOG_COLUMNS, access_log_invalid_reason
from meshlens.session import table_path
from meshlens.sources.tables import table_location

SAMPLE_LATENESS = "3 hours"
REQUEST_LATENESS = "7 hours"


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table as a file stream with the schema of its files (never
    inferred from data at stream time).  The location is matched as a
    pattern so a table stored as one file and one stored as a folder both
    stream."""
    loc = table_location(root, name)
    schema = spark.read.parquet(loc).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(loc[:-1] + "[" + loc[-1] + "]")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def final_watermark(spark: SparkSession, query: StreamingQuery, job: str, root: str):
    """The event-time watermark up to which a stream has answered, as a
    timestamp column (null when it never set one).  It is stored with the job,
    because a rerun without new input reports none."""
    path = table_path(spark, job, root, "watermark")
    wm = ((query.lastProgress or {}).get("eventTime") or {}).get("watermark", "")
    if wm > "1970-01-02":
        spark.createDataFrame([(wm,)], "watermark string").write.mode("overwrite").parquet(path)
    else:
        try:
            wm = spark.read.parquet(path).first().watermark
        except AnalysisException:
            wm = None
    return F.to_timestamp(F.lit(wm)) if wm else F.lit(None).cast("timestamp")


def _paths(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    return table_path(spark, job, root, "table"), table_path(spark, job, root, "checkpoint")


def _append_files(df: DataFrame, path: str, checkpoint: str, partition_by: str | None = None) -> StreamingQuery:
    w = (df.writeStream.format("parquet").outputMode("append").option("path", path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        w = w.partitionBy(partition_by)
    return run_to_end(w.start())


# ---------------------------------------------------------------------------
# Sample ingest


def distinct_sample_stream(samples: DataFrame) -> DataFrame:
    """Each (metric, labels, ts) once within the lateness bound, with its
    series key; NaN values are kept."""
    d = samples.withWatermark("ts", SAMPLE_LATENESS).dropDuplicates(["metric", "labels", "ts"])
    return d.select("metric", "labels", series_key("metric", parse_labels("labels")).alias("series_key"),
                    "ts", "value")


def ingest_samples_stream(spark: SparkSession, root: str) -> DataFrame:
    """Continuously ingest scrape samples into a samples table."""
    path, cp = _paths(spark, "samples_stream", root)
    s = distinct_sample_stream(stream_table(spark, root, "scrape_samples"))
    _append_files(s, path, cp)
    return spark.read.schema(s.schema).parquet(path)


# ---------------------------------------------------------------------------
# Access-log ingest


def _batch_writer(valid_path: str, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn("reason", access_log_invalid_reason()).persist()
        try:
            (marked.filter(F.col("reason").isNull()).withColumn("date", F.to_date("ts"))
             .select(*ACCESS_LOG_COLUMNS).write.mode("overwrite").partitionBy("date")
             .parquet(f"{valid_path}/batch={batch_id}"))
            (marked.filter(F.col("reason").isNotNull()).write.mode("overwrite")
             .parquet(f"{quarantine_path}/batch={batch_id}"))
        finally:
            marked.unpersist()
    return write


def stream_access_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Continuously validate, de-duplicate and append the access log to a
    date-partitioned request table, quarantining invalid rows."""
    path, cp = _paths(spark, "access_log_stream", root)
    quarantine = table_path(spark, "access_log_stream", root, "quarantine")
    s = (stream_table(spark, root, "mesh_requests").withWatermark("ts", REQUEST_LATENESS)
         .dropDuplicates(["request_id", "reporter", "ts"]))
    q = (s.writeStream.foreachBatch(_batch_writer(path, quarantine)).option("checkpointLocation", cp)
         .trigger(availableNow=True).start())
    run_to_end(q)
    schema = ("request_id bigint, reporter string, ts timestamp, source_app string, destination_app string, "
              "response_code int, duration_ms double, batch int, date date")
    return (spark.read.schema(schema).parquet(path)
            .select("request_id", "reporter", "ts", "date", "source_app", "destination_app", "response_code",
                    "duration_ms"))


# ---------------------------------------------------------------------------
# Per-minute rollup


def _bound_name(b: float) -> str:
    return "le_inf" if b == float("inf") else f"le_{int(b)}"


def rollup_aggregates() -> list:
    d = F.col("duration_ms")
    return ([F.count(F.lit(1)).alias("requests"),
             F.count(F.when(F.col("response_code").between(500, 599), 1)).alias("errors_5xx"),
             F.sum(d).alias("sum_ms")]
            + [F.count(F.when(d <= F.lit(b), 1)).alias(_bound_name(b)) for b in DURATION_BOUNDS_MS])


def rollup(requests: DataFrame) -> DataFrame:
    """Tumbling one-minute counts per edge (batch or stream)."""
    g = requests.groupBy(F.window("ts", "60 seconds").alias("w"), "source_app", "destination_app").agg(
        *rollup_aggregates())
    names = ["requests", "errors_5xx", "sum_ms"] + [_bound_name(b) for b in DURATION_BOUNDS_MS]
    return g.select(F.col("w.start").alias("window_start"), "source_app", "destination_app", *names)


def open_windows(emitted: DataFrame, tail: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of windows the stream had not closed when its input ended."""
    return tail.join(emitted.select(*keys), keys, "left_anti")


def finish_open_windows(emitted: DataFrame, tail: DataFrame, keys: list[str]) -> DataFrame:
    """Emitted rows plus those of the open windows."""
    return emitted.unionByName(open_windows(emitted, tail, keys))


def _source_requests(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reporter") == "source")


def stream_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per minute and edge: requests, 5xx, duration sum and per-window
    bucket counts, each window emitted once after the watermark passes it."""
    path, cp = _paths(spark, "rollup_stream", root)
    s = (_source_requests(stream_table(spark, root, "mesh_requests")).withWatermark("ts", REQUEST_LATENESS)
         .dropDuplicates(["request_id", "reporter", "ts"]))
    r = rollup(s)
    q = _append_files(r, path, cp)
    emitted = spark.read.schema(r.schema).parquet(path)
    wm = final_watermark(spark, q, "rollup_stream", root)
    batch = _source_requests(spark.read.parquet(table_location(root, "mesh_requests")))
    tail_rows = batch.filter(wm.isNull() | (F.col("ts") >= wm - F.expr("INTERVAL 60 SECONDS")))
    tail = rollup(tail_rows.dropDuplicates(["request_id", "reporter"]))
    tail = tail.filter(wm.isNull() | (F.col("window_start") + F.expr("INTERVAL 60 SECONDS") > wm))
    return finish_open_windows(emitted, tail, ["window_start", "source_app", "destination_app"])


# ---------------------------------------------------------------------------
# Latest gauge value


class LatestTable:
    """The newest sample of every series, as a base table and the changes since.

    A batch writes only the series it has samples of.  After ``every`` batches the
    changes are merged into a new base.  Places are used again in turn (``every``
    for changes, two for bases), which keeps the table's size bounded; a log names
    the base that counts, so one that is still being written is never read.
    """

    SCHEMA = "series_key string, ts timestamp, value double"

    def __init__(self, spark: SparkSession, path: str, every: int = 16):
        self.spark, self.path, self.every = spark, path, every

    @staticmethod
    def newest(samples: DataFrame) -> DataFrame:
        latest = samples.groupBy("series_key").agg(F.max_by(F.struct("ts", "value"), "ts").alias("l"))
        return latest.select("series_key", "l.ts", "l.value")

    def _stored(self, place: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{self.path}/{place}")
        except AnalysisException:  # not written yet
            return self.spark.createDataFrame([], schema)

    def _base(self, batch_id: int) -> str:
        return f"base/{batch_id // self.every % 2}"

    def merged_up_to(self) -> int:
        """The last batch that the base holds, or -1."""
        last = self._stored("log", "batch long").agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    def write(self, samples: DataFrame, batch_id: int) -> None:
        """Take a batch; a repeated one replaces what it wrote before."""
        changed = self.newest(samples).withColumn("batch", F.lit(batch_id).cast("long"))
        changed.write.mode("overwrite").parquet(f"{self.path}/changes/{batch_id % self.every}")
        if batch_id % self.every == self.every - 1 and self.merged_up_to() < batch_id:
            self.read().write.mode("overwrite").parquet(f"{self.path}/{self._base(batch_id)}")
            self.spark.createDataFrame([(batch_id,)], "batch long").coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def read(self) -> DataFrame:
        last = self.merged_up_to()
        changes = self._stored("changes", f"{self.SCHEMA}, batch long").filter(F.col("batch") > last).drop("batch")
        return self.newest(changes if last < 0 else changes.unionByName(self._stored(self._base(last), self.SCHEMA)))


def latest_values(samples: DataFrame, table: LatestTable, checkpoint: str) -> None:
    """Bring ``table`` up to date with a stream of ``series_key, ts, value``."""
    run_to_end(samples.writeStream.foreachBatch(table.write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_latest(spark: SparkSession, root: str, metric: str = "process_resident_memory_bytes") -> DataFrame:
    """Current value (greatest ts seen) of every series of a gauge, kept as a table."""
    path, cp = _paths(spark, "latest_stream", root)
    s = stream_table(spark, root, "scrape_samples").filter(F.col("metric") == metric)
    table = LatestTable(spark, path)
    latest_values(s.select(series_key("metric", parse_labels("labels")).alias("series_key"), "ts", "value"), table, cp)
    return table.read()


# ---------------------------------------------------------------------------
# Live edge latency and anomaly scoring


def edge_latency_stream(spark: SparkSession, root: str) -> DataFrame:
    """The edge latency monitor over the sample stream.

    Each sample is copied to the 15 s ticks whose trailing minute holds it;
    the watermark is set on that tick, so the three chained aggregates
    (points per series and tick, rates summed per edge, bound and tick,
    bucket sets per edge and tick) each emit a tick once, after the
    watermark passes it.  The state knows a series by a short id."""
    from meshlens.operators import series as S
    from meshlens.plans.latency import BUCKET_METRIC, select_source_buckets

    samples = stream_table(spark, root, "scrape_samples").filter(F.col("metric") == BUCKET_METRIC)
    buckets = select_source_buckets(samples, "source").select(
        *S.series_id(), "source_app", "destination_app", "le", "ts", "value")
    fan = (S.fan_out(buckets, 60, 15).withColumn("tick", F.timestamp_micros("tick_us"))
           .withWatermark("tick", SAMPLE_LATENESS))
    keys = [*S.SERIES_ID, "source_app", "destination_app", "le"]
    pts = fan.groupBy("tick", *keys).agg(S.window_points_column().alias("pts"))
    rates = S.rate_from_points(pts.withColumn("tick_us", F.unix_micros("tick")), "pts", "tick_us", 60)
    per_bound = rates.groupBy("tick", "source_app", "destination_app", "le").agg(F.sum("rate").alias("bucket_rate"))
    q = S.histogram_quantiles_wide(per_bound, ["source_app", "destination_app", "tick"],
                                   {"p50_ms": 0.5, "p95_ms": 0.95}, le="le", value="bucket_rate")
    return q.select("source_app", "destination_app", F.col("tick").alias("ts"), "p50_ms", "p95_ms")


def _finite_quantiles(df: DataFrame) -> DataFrame:
    from meshlens.functions.labels import is_finite
    return df.filter(is_finite("p50_ms") & is_finite("p95_ms"))


def _latency_tail(spark: SparkSession, root: str, wm) -> DataFrame:
    """Edge latency at the ticks after ``wm``, from the samples they need."""
    from meshlens.plans.latency import BUCKET_METRIC, edge_latency_from_samples
    from meshlens.sources.tables import read_samples

    s = read_samples(spark, root, [BUCKET_METRIC])
    s = s.filter(wm.isNull() | (F.col("ts") >= wm - F.expr("INTERVAL 60 SECONDS")))
    return edge_latency_from_samples(s).filter(wm.isNull() | (F.col("ts") > wm))


def stream_edge_latency(spark: SparkSession, root: str) -> DataFrame:
    """Live p50 / p95 per edge every 15 s, appended to a table."""
    path, cp = _paths(spark, "edge_latency_stream", root)
    live = _finite_quantiles(edge_latency_stream(spark, root))
    q = _append_files(live, path, cp)
    emitted = spark.read.schema(live.schema).parquet(path)
    return finish_open_windows(emitted, _latency_tail(spark, root, final_watermark(spark, q, "edge_latency_stream", root)),
                               ["source_app", "destination_app", "ts"])


def _score(spark: SparkSession, root: str, latency: DataFrame) -> DataFrame:
    from meshlens.plans import forecast_jobs as FJ
    series = latency.select(F.concat("source_app", F.lit("->"), "destination_app").alias("series_key"), "ts",
                            F.col("p95_ms").alias("y"))
    return FJ.scored_series(series, FJ.stored_models(spark, root))


def anomaly_parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Run the anomaly stream to the end of its input: the rows it has appended to
    its table, and those of the ticks that its watermark has not passed."""
    path, cp = _paths(spark, "anomaly_stream", root)
    scored = _score(spark, root, _finite_quantiles(edge_latency_stream(spark, root)))
    q = _append_files(scored, path, cp)
    emitted = spark.read.schema(scored.schema).parquet(path)
    tail = _score(spark, root, _latency_tail(spark, root, final_watermark(spark, q, "anomaly_stream", root)))
    return emitted, open_windows(emitted, tail, ["series_key", "ts"])


def stream_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Live edge latency scored against the trained models (a stream-static
    join with the small model table) and appended to the anomaly table
    that the incident stream reads."""
    emitted, open_ticks = anomaly_parts(spark, root)
    return emitted.unionByName(open_ticks)
