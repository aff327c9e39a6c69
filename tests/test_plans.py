"""Plan shape of the jobs: no Cartesian products or nested-loop joins, no
row-at-a-time Python, and filters and column pruning reach the scan."""

import re

import pytest

from meshlens.plans import forecast_jobs, instrument_jobs, latency, reports, request_jobs, series_jobs, trace_jobs

JOBS = {
    "edge_latency_monitor": latency.edge_latency_monitor,
    "histogram_quantile": latency.histogram_quantile,
    "counter": instrument_jobs.request_counters,
    "gauge": instrument_jobs.backup_gauge,
    "histogram": instrument_jobs.duration_histograms,
    "in_flight": instrument_jobs.requests_in_flight,
    "time_spine": instrument_jobs.hourly_request_spine,
    "rate": series_jobs.series_rate,
    "align_to_grid": series_jobs.memory_on_grid,
    "sum_by": series_jobs.memory_by_app,
    "match_labels": series_jobs.match_shop_services,
    "relabel": series_jobs.relabel_series,
    "traffic_overview": reports.traffic_overview,
    "workload_report": reports.workload_report,
    "instance_report": reports.instance_report,
    "exact_quantiles": request_jobs.edge_duration_quantiles,
    "match_rules": request_jobs.tag_routing_rules,
    "lookup_by_index": request_jobs.lookup_users,
    "drill_latency_impact": request_jobs.drill_latency_impact,
    "link_spans": trace_jobs.link_spans,
    "elapsed": trace_jobs.span_offsets,
    "recent_traces": trace_jobs.recent_traces,
    "rolling_refit": forecast_jobs.rolling_refit,
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_or_row_python(spark, small, name):
    text = plan_text(JOBS[name](spark, small))
    for word in FORBIDDEN:
        assert word not in text, f"{name}: {word}"


@pytest.mark.parametrize("name", ["edge_latency_monitor", "rate", "align_to_grid", "traffic_overview"])
def test_metric_filter_reaches_the_scan(spark, small, name):
    text = plan_text(JOBS[name](spark, small))
    assert re.search(r"PushedFilters: \[[^\]]*\(metric,", text), text[:2000]


def test_flagship_reads_only_needed_columns(spark, small):
    text = plan_text(latency.edge_latency_monitor(spark, small))
    assert "ReadSchema: struct<metric:string,labels:string,ts:timestamp,value:double>" in text


def test_short_stretches_read_their_days_only(spark, small):
    from datetime import timedelta

    from pyspark.sql import functions as F

    from meshlens.sources.dated import dated_samples, in_time, trailing

    def files_read(df):
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        return scan.metrics().apply("numFiles").value()

    s = dated_samples(spark, small, "up")
    folders = {r.date: r.n for r in s.select("date", F.input_file_name().alias("f")).groupBy("date").agg(F.count_distinct("f").alias("n")).collect()}
    assert len(folders) > 1
    day = lambda text: F.lit(text).cast("timestamp")
    at = min(folders)
    assert files_read(in_time(s, day(f"{at} 12:00:00"), day(f"{at} 12:30:00"))) == folders[at]
    assert files_read(trailing(s, timedelta(minutes=30))) == folders[max(folders)]
    assert dated_samples(spark, small, "up").count() == s.count()
    empty = s.filter("false")
    assert trailing(empty, timedelta(minutes=30)).count() == 0
