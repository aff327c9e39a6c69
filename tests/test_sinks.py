"""Sinks read back to what was written."""

import math
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from meshlens.functions.labels import format_number
from meshlens.plans.latency import read_training_json, write_training_json, write_training_set

T0 = datetime(2026, 5, 11, 23, 59, 0, tzinfo=timezone.utc)


def training_rows(spark):
    # Made-up export rows spanning midnight, with awkward values.
    vals = [0.0, 1 / 3, 1e-300, 123456789.123456789, 2.5e17, 0.1 + 0.2]
    rows = []
    for i, v in enumerate(vals):
        for le in (5.0, 2500.0, math.inf):
            rows.append(("frontend", "ship\"ping", le, T0 + timedelta(seconds=30 * i), v * (1 + le % 7)))
    return spark.createDataFrame(rows, "source_app string, destination_app string, le double, ts timestamp, "
                                       "bucket_rate double")


def test_training_json_round_trip(spark):
    rows = training_rows(spark)
    name = tempfile.mkdtemp(prefix="train-json-")
    path = write_training_json(spark, rows, name)
    back = read_training_json(spark, path)
    assert back.count() == rows.count()
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    assert write_training_json(spark, rows, name) == path
    assert read_training_json(spark, path).count() == rows.count()


def test_training_parquet_rerun_replaces(spark):
    rows = training_rows(spark)
    name = tempfile.mkdtemp(prefix="train-pq-")
    path = write_training_set(spark, rows, name)
    assert write_training_set(spark, rows, name) == path
    back = spark.read.parquet(path)
    assert sorted(r["date"].isoformat() for r in back.select("date").distinct().collect()) == ["2026-05-11",
                                                                                             "2026-05-12"]
    assert back.drop("date").exceptAll(rows).count() == 0 and back.count() == rows.count()


def test_number_text_reads_back(spark):
    vals = [0.1, 1 / 3, 1e-310, 1.7976931348623157e308, -0.0, 123.0, float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for v, text in df.select("v", format_number(F.col("v")).alias("t")).collect():
        back = float(text.replace("+Inf", "inf").replace("-Inf", "-inf"))
        assert (math.isnan(v) and math.isnan(back)) or back == v


def test_exposition_gauges_hold_latest_quantiles(spark, data_dir):
    import os
    from meshlens.plans import latency
    root = os.path.join(data_dir, "sf0.1")
    mon = latency.edge_latency_monitor(spark, root).toPandas()
    latest = mon.sort_values("ts").groupby(["source_app", "destination_app"]).tail(1)
    want = {}
    for r in latest.itertuples():
        for name, v in (("edge_latency_p50_ms", r.p50_ms), ("edge_latency_p95_ms", r.p95_ms)):
            want[f'{name}{{destination_app="{r.destination_app}",source_app="{r.source_app}"}}'] = v
    got = {r["series_key"]: r for r in latency.write_exposition(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, r in got.items():
        assert r["value"] == want[k]
        key, text = r["line"].rsplit(" ", 1)
        assert key == k and float(text) == r["value"]


def test_both_sides_in_one_pass_equal_each_side(spark, data_dir):
    from meshlens.plans import latency
    root = f"{data_dir}/sf0.1"
    both = latency.edge_latency_by_side(spark, root)
    samples = latency.read_samples(spark, root, [latency.BUCKET_METRIC])
    for side in ("source", "destination"):
        want = latency.edge_latency_from_samples(samples, side)
        got = both.filter(both.reporter == side).select(*want.columns)
        assert want.count() > 0 and want.exceptAll(got).count() == 0


def test_rejected_requests_keep_their_reason(spark, small):
    from meshlens.plans.ingest_jobs import ingest_access_log
    from meshlens.session import table_path

    valid = ingest_access_log(spark, small).count()
    rows = spark.read.parquet(table_path(spark, "access_log", small))
    rejected = {r.reason: r.n for r in rows.filter("rejected = 'true'").groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert rejected["missing path"] > 0 and None not in rejected
    assert valid + sum(rejected.values()) == spark.read.parquet(f"{small}/mesh_requests.parquet").select("request_id", "reporter").distinct().count()
