"""Forecasting, anomaly scoring and incident jobs over edge p95 latency.

The series are the p95 latencies of the edge latency monitor, one per
``source_app->destination_app``.  They are computed once for an input and stored
under the shared checkpoint folder: every step and job (fit, score, decompose,
refit, detect) reads that small table instead of re-running the rate and quantile
pipeline over the raw samples.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meshlens.operators import forecast as FC
from meshlens.operators import incidents as INC
from meshlens.plans.latency import BUCKET_METRIC, edge_latency_from_samples
from meshlens.session import table_path
from meshlens.sources.tables import read_samples, read_table
from meshlens.sources.versions import VersionedTable, files_digest

TRAIN_START = "2026-05-04 00:00:00"
SCORE_START = "2026-05-13 00:00:00"
PREDICT_DAY = "2026-05-18 00:00:00"
STEP_S = 15
N_PHASES = 86400 // STEP_S
# The group the incident detector watches: the two edges into shippingservice.
SHIPPING_GROUP = [("shippingservice", "frontend->shippingservice"),
                  ("shippingservice", "checkoutservice->shippingservice")]
REFIT_FIRST_DAY = "2026-05-07"
REFIT_LAST_DAY = "2026-05-17"
REFIT_TRAIN_DAYS = 3

MODEL_COLUMNS = ["series_key", "n", "intercept", "slope_per_s", "sigma"]


def edge_series(spark: SparkSession, root: str, table: str = "scrape_samples") -> DataFrame:
    """``series_key``, ``ts``, ``y`` (p95 ms) of every edge.  They are stored under
    a digest of the table's files, so they are computed anew only when those change."""
    store = VersionedTable(spark, table_path(spark, "edge_series", root, table))
    files = files_digest(spark, root, table)
    if store.version(files) is None:
        m = edge_latency_from_samples(read_samples(spark, root, [BUCKET_METRIC], table=table))
        store.add(m.select(F.concat("source_app", F.lit("->"), "destination_app").alias("series_key"), "ts",
                           F.col("p95_ms").alias("y")), files)
    return store.read(files)


def _with_axes(df: DataFrame, origin) -> DataFrame:
    return df.withColumn("x", FC.seconds_since("ts", origin)).withColumn("phase", FC.day_phase("ts", STEP_S))


def _ts(text: str):
    return F.lit(text).cast("timestamp")


def between(series: DataFrame, first: str, end: str) -> DataFrame:
    return series.filter((F.col("ts") >= _ts(first)) & (F.col("ts") < _ts(end)))


def models(series: DataFrame) -> DataFrame:
    """Profile models of the training days."""
    return fit_models(between(series, TRAIN_START, SCORE_START))


def fit_models(train: DataFrame) -> DataFrame:
    """Profile models of the given points: one row per series with the dense
    5,760-phase ``profile`` array."""
    m, prof = FC.fit_profile(_with_axes(train, TRAIN_START), ["series_key"])
    return m.join(FC.profile_array(prof, ["series_key"], N_PHASES), "series_key", "left").select(
        *MODEL_COLUMNS, F.coalesce("profile", F.array_repeat(F.lit(0.0), N_PHASES)).alias("profile"))


def fit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Fit and persist one profile model per edge p95 series (with its
    profile), and return the model rows as stored."""
    m = models(edge_series(spark, root))
    path = table_path(spark, "forecast_models", root)
    m.write.mode("overwrite").parquet(path)
    return spark.read.schema(m.schema).parquet(path).select(*MODEL_COLUMNS)


def stored_models(spark: SparkSession, root: str) -> DataFrame:
    """The models that ``fit_forecast`` stored for this input; they are fitted
    only if there are none yet, so a restart on more data scores with the same."""
    path = table_path(spark, "forecast_models", root)
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        fit_forecast(spark, root)
        return spark.read.parquet(path)


def with_forecast(series: DataFrame, model_rows: DataFrame, how: str = "inner", z: float | Column = FC.Z_99) -> DataFrame:
    """Points with their forecast and its band (99% by default)."""
    return FC.predict(_with_axes(series, TRAIN_START), model_rows, ["series_key"], z=z, how=how)


def scored_series(series: DataFrame, model_rows: DataFrame) -> DataFrame:
    """Rows from the scoring start on, with forecast, 99% band and flag;
    series without a model keep null forecasts and flags."""
    p = with_forecast(series.filter(F.col("ts") >= _ts(SCORE_START)), model_rows, "left")
    return FC.flag_anomalies(p).select("series_key", "ts", "y", "yhat", "yhat_lower", "yhat_upper", "is_anomaly")


def score_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Edge p95 after training, scored against its forecast band."""
    s = edge_series(spark, root)
    return scored_series(s, models(s))


def forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """MAE and MAPE of each edge's forecast over the scoring days."""
    return FC.forecast_error(score_anomalies(spark, root), ["series_key"]).select(
        "series_key", F.col("n").cast("long").alias("n"), "mae", "mape", F.col("n_zero").cast("long").alias("n_zero"))


def decompose_series(spark: SparkSession, root: str) -> DataFrame:
    """Trend, daily seasonal part and residual of every modelled point."""
    s = edge_series(spark, root)
    p = with_forecast(s, models(s))
    return p.select("series_key", "ts", "y", "trend", "seasonal",
                    (F.col("y") - F.col("trend") - F.col("seasonal")).alias("residual"))


def forecast_predict(spark: SparkSession, root: str) -> DataFrame:
    """yhat and its 99% band every 15 s of the day after the data ends."""
    m = models(edge_series(spark, root))
    times = F.sequence(_ts(PREDICT_DAY), _ts(PREDICT_DAY) + F.expr("INTERVAL 86385 SECONDS"),
                       F.expr(f"INTERVAL {STEP_S} SECONDS"))
    grid = _with_axes(m.select("series_key", F.explode(times).alias("ts")), TRAIN_START)
    p = FC.predict(grid, m, ["series_key"])
    return p.select("series_key", "ts", "yhat", "yhat_lower", "yhat_upper")


def rolling_refit(spark: SparkSession, root: str) -> DataFrame:
    """Per series and day D: fit on [D - 3 days, D), test on day D.

    Each point is copied to the (at most four) folds it belongs to, as
    training or test, so all folds are fitted in one grouped pass keyed by
    (series, fold)."""
    s = edge_series(spark, root)
    day = F.to_date("ts")
    first, last = F.lit(REFIT_FIRST_DAY).cast("date"), F.lit(REFIT_LAST_DAY).cast("date")
    roles = F.array(
        F.struct(day.alias("fold_day"), F.lit(False).alias("train")),
        *[F.struct(F.date_add(day, k).alias("fold_day"), F.lit(True).alias("train"))
          for k in range(1, REFIT_TRAIN_DAYS + 1)])
    folds = (s.select("series_key", "ts", "y", F.inline(roles))
             .filter(F.col("fold_day").between(first, last)))
    origin = F.to_timestamp(F.date_sub("fold_day", REFIT_TRAIN_DAYS))
    folds = (folds.withColumn("x", FC.seconds_since("ts", origin))
             .withColumn("phase", FC.day_phase("ts", STEP_S)))
    keys = ["series_key", "fold_day"]
    m, prof = FC.fit_profile(folds.filter("train"), keys)
    test = folds.filter(~F.col("train")).join(m, keys).join(prof, keys + ["phase"], "left")
    yhat = F.col("intercept") + F.col("slope_per_s") * F.col("x") + F.coalesce("seasonal", F.lit(0.0))
    err = FC.forecast_error(test.withColumn("yhat", yhat), keys)
    return (err.join(m.select(*keys, F.col("n").alias("n_train")), keys)
            .select("series_key", "fold_day", F.col("n_train").cast("long").alias("n_train"),
                    F.col("n").cast("long").alias("n_test"), "mae", "mape"))


def shipping_group(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SHIPPING_GROUP, "group_id string, series_key string")


def incidents(spark: SparkSession, root: str) -> DataFrame:
    """SEV 1 / SEV 2 episodes of the shippingservice group."""
    return INC.detect_incidents(score_anomalies(spark, root), shipping_group(spark), STEP_S)


INCIDENT_SCHEMA = "group_id string, start_ts timestamp, end_ts timestamp, severity int, peak_score bigint"


def detect_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Write the incident episodes as a table and return them as stored."""
    path = table_path(spark, "incidents", root)
    incidents(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.schema(INCIDENT_SCHEMA).parquet(path)


def drill_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per fault drill, whether and how an incident fired; episodes that
    match no drill are written beside it as false alarms."""
    drills = read_table(spark, root, "fault_drills")
    episodes = detect_incidents(spark, root)
    INC.false_alarms(drills, episodes).write.mode("overwrite").parquet(
        table_path(spark, "false_alarms", root))
    return INC.drill_scorecard(drills, episodes)


def fit_forecast_fourier(spark: SparkSession, root: str, orders: int = 4, ridge: float = 1.0) -> DataFrame:
    """Piecewise-linear trend (a hinge at every training day) plus daily
    Fourier terms of the given order, fitted by ridge regression per edge;
    reports coefficients, sigma and the error on the scoring days."""
    s = edge_series(spark, root)
    x = FC.seconds_since("ts", TRAIN_START)
    train = s.filter((F.col("ts") >= _ts(TRAIN_START)) & (F.col("ts") < _ts(SCORE_START))).withColumn("x", x)
    changepoints = [d * 86400.0 for d in range(1, 9)]
    fit = FC.fit_fourier(train, ["series_key"], "x", "ts", "y", changepoints, orders, ridge)
    test = s.filter(F.col("ts") >= _ts(SCORE_START)).withColumn("x", x)
    test = test.withColumn("f", FC.fourier_features(F.col("x"), F.col("ts"), changepoints, orders))
    test = test.join(fit.select("series_key", "beta"), "series_key").withColumn(
        "yhat", F.aggregate(F.zip_with("beta", "f", lambda b, f: b * f), F.lit(0.0), lambda acc, v: acc + v))
    err = FC.forecast_error(test, ["series_key"]).select("series_key", F.col("n").alias("n_test"), "mae", "mape")
    return fit.join(err, "series_key", "left").select(
        "series_key", F.col("n").alias("n_train"), "sigma", F.col("beta").alias("coefficients"),
        F.col("n_test").cast("long").alias("n_test"), "mae", "mape")


def false_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Incident episodes that overlap no fault drill of their group: the
    alerts an on-call engineer would have chased for nothing."""
    drills = read_table(spark, root, "fault_drills")
    return INC.false_alarms(drills, incidents(spark, root))
