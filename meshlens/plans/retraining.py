"""Retraining of the latency forecasts, with a gate before promotion.

Models live in a store of versions.  ``current`` is the version that scores the
live series; each retraining adds a ``candidate`` beside it.  Nothing but
``approve`` replaces the current models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.functions.labels import is_finite
from meshlens.plans import forecast_jobs as FJ
from meshlens.session import table_path
from meshlens.sources.versions import VersionedTable

MONITOR = "monitor_scrapes"
RETRAIN_START = "2026-05-08 00:00:00"
TEST_START = "2026-05-17 00:00:00"


def model_store(spark: SparkSession, root: str) -> VersionedTable:
    """The monitors' models.  If there are none yet, those of the first training days become current."""
    store = VersionedTable(spark, table_path(spark, "monitor_models", root))
    if store.version("current") is None:
        store.add(FJ.models(FJ.edge_series(spark, root, MONITOR)), "current")
    return store


def approve(spark: SparkSession, root: str) -> None:
    """Put the latest candidate models in place of the current ones."""
    store = model_store(spark, root)
    version = store.version("candidate")
    if version is None:
        raise ValueError("there is no candidate to approve")
    store.give_name(version, "current")


def compare_models(test: DataFrame, current: DataFrame, candidate: DataFrame) -> DataFrame:
    """Per series with both models: ``n_test`` finite points and the median absolute
    error of either model (the larger of two middle ones).  ``test`` is a day or so,
    which bounds the points of a series."""
    test = test.filter(is_finite("y"))
    for name, models in (("current_error", current), ("candidate_error", candidate)):
        test = FJ.with_forecast(test, models).withColumn(name, F.abs(F.col("y") - F.col("yhat"))).select(*test.columns, name)
    median = lambda name: F.expr(f"percentile_disc(0.5) within group (order by {name} desc)").alias(name)
    return test.groupBy("series_key").agg(F.count("*").alias("n_test"), median("current_error"), median("candidate_error"))


def retrain_gate(spark: SparkSession, root: str) -> DataFrame:
    """Fit candidate models on newer days without the points that the current
    models flag, store them, and compare both on the day after: per edge the points
    used and left out, either median error and whether to promote the candidate."""
    series, store = FJ.edge_series(spark, root, MONITOR), model_store(spark, root)
    current = store.read("current")
    recent = FJ.between(series, RETRAIN_START, TEST_START)
    flagged = FJ.scored_series(recent, current).filter("is_anomaly").select("series_key", "ts")
    store.add(FJ.fit_models(recent.join(flagged, ["series_key", "ts"], "left_anti")), "candidate")
    candidate = store.read("candidate")
    left_out = flagged.groupBy("series_key").agg(F.count("*").alias("n_left_out"))
    compared = compare_models(series.filter(F.to_date("ts") == F.lit(TEST_START).cast("date")), current, candidate)
    return (compared.join(candidate.select("series_key", F.col("n").alias("n_train")), "series_key").join(left_out, "series_key", "left")
            .select("series_key", "n_train", F.coalesce("n_left_out", F.lit(0).cast("long")).alias("n_left_out"), "n_test",
                    "current_error", "candidate_error", (F.col("candidate_error") < F.col("current_error")).alias("promote")))
