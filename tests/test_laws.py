"""Laws the results obey, and independence from input partitioning."""

import os

from pyspark.sql import functions as F

from meshlens.plans import instrument_jobs, latency, request_jobs, series_jobs
from meshlens.operators import series as S


def test_rates_are_never_negative(spark, small):
    r = series_jobs.series_rate(spark, small)
    assert r.filter(F.col("rate") < 0).count() == 0
    i = series_jobs.series_irate(spark, small)
    assert i.filter(F.col("irate") < 0).count() == 0


def test_quantiles_rise_with_q(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    hq = latency.histogram_quantile(spark, root).filter(~F.isnan("value"))
    from pyspark.sql import Window
    w = Window.partitionBy("source_app", "destination_app", "ts").orderBy("q")
    bad = hq.withColumn("prev", F.lag("value").over(w)).filter(F.col("prev") > F.col("value"))
    assert hq.count() > 0 and bad.count() == 0
    m = latency.edge_latency_monitor(spark, root)
    assert m.filter(F.col("p50_ms") > F.col("p95_ms")).count() == 0
    q = request_jobs.edge_duration_quantiles(spark, small_dir(data_dir))
    assert q.filter((F.col("p50_ms") > F.col("p90_ms")) | (F.col("p90_ms") > F.col("p99_ms"))).count() == 0


def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_histogram_buckets_rise_with_bound(spark, small):
    h = instrument_jobs.duration_histograms(spark, small)
    from pyspark.sql import Window
    b = h.filter(F.col("metric") == "bucket")
    w = Window.partitionBy("source_app", "destination_app", "ts").orderBy("le")
    assert b.withColumn("prev", F.lag("value").over(w)).filter(F.col("prev") > F.col("value")).count() == 0
    inf = b.filter(F.col("le") == float("inf")).select("source_app", "destination_app", "ts",
                                                       F.col("value").alias("inf"))
    cnt = h.filter(F.col("metric") == "count").select("source_app", "destination_app", "ts", "value")
    assert inf.join(cnt, ["source_app", "destination_app", "ts"]).filter(F.col("inf") != F.col("value")).count() == 0


def test_in_flight_bounds(spark, small):
    f = instrument_jobs.requests_in_flight(spark, small)
    assert f.filter((F.col("active") < 0) | (F.col("active") > F.col("total"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    s = spark.read.parquet(os.path.join(root, "scrape_samples.parquet")).filter(
        F.col("metric") == latency.BUCKET_METRIC)
    a = latency.edge_latency_from_samples(s)
    b = latency.edge_latency_from_samples(s.repartition(37, "ts").sortWithinPartitions(F.rand(3)))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    c = S.rate(s.select("labels", "ts", "value"), keys=["labels"])
    d = S.rate(s.select("labels", "ts", "value").repartition(11), keys=["labels"])
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0
