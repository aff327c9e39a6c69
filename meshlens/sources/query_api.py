"""Saved answers of the metrics query API to samples.

Bodies are parsed with ``from_json`` against a fixed schema (no schema
inference); a sample pair mixes a JSON number and a string, and reading both
as strings keeps the time's decimal text exact.  Each result element becomes
one series (``posexplode`` gives its position), each pair one sample.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from meshlens.functions.labels import labels_json, millis_to_ts, parse_number

RESPONSE_SCHEMA = (
    "status string, errorType string, error string, "
    "data struct<resultType: string, result: array<struct<metric: map<string,string>, "
    "value: array<string>, values: array<array<string>>>>>")


def epoch_text_to_ts(text: F.Column) -> F.Column:
    """Epoch seconds with decimals (text) to a timestamp rounded to the
    millisecond; the text is read as a decimal so no binary rounding creeps
    in."""
    return millis_to_ts(F.round(text.try_cast("decimal(24,6)") * 1000).try_cast("long"))


def parse_responses(responses: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """``(samples, rejects)``.  A response is usable when its HTTP status is
    200 and its body is a JSON object with status ``success`` and a result
    list.  Samples: ``response_id, endpoint, position, n_series, labels, ts,
    value``.  Rejects: ``response_id, reason``, one per unusable response.
    ``keep`` may store the parsed responses, which both results read."""
    parsed = responses.select("response_id", "endpoint", "http_status",
                              F.from_json("body", RESPONSE_SCHEMA).alias("j"))
    reason = (F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
              .when(F.col("j").isNull() | F.col("j.status").isNull(), F.lit("malformed body"))
              .when(F.col("j.status") != "success",
                    F.concat(F.lit("query failed: "), F.coalesce("j.error", "j.status")))
              .when(F.col("j.data.result").isNull(), F.lit("no result list")))
    marked = keep(parsed.withColumn("reason", reason))
    rejects = marked.filter(F.col("reason").isNotNull()).select("response_id", "reason")
    usable = marked.filter(F.col("reason").isNull())
    series = usable.select("response_id", "endpoint", F.size("j.data.result").cast("int").alias("n_series"),
                           F.posexplode("j.data.result").alias("position", "r"))
    pairs = F.when(F.col("r.value").isNotNull(), F.array(F.col("r.value"))).otherwise(
        F.coalesce(F.col("r.values"), F.array().cast("array<array<string>>")))
    samples = series.select("response_id", "endpoint", F.col("position").cast("int").alias("position"), "n_series",
                            labels_json(F.coalesce(F.col("r.metric"), F.create_map().cast("map<string,string>")))
                            .alias("labels"),
                            F.explode(pairs).alias("p"))
    samples = samples.select("response_id", "endpoint", "position", "n_series", "labels",
                             epoch_text_to_ts(F.get(F.col("p"), 0)).alias("ts"),
                             parse_number(F.get(F.col("p"), 1)).alias("value"))
    return samples, rejects


def first_series(samples: DataFrame) -> DataFrame:
    """Per response, the sample of the series at position 0 (instant
    answers have one sample per series)."""
    return samples.filter(F.col("position") == 0)
