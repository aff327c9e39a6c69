"""Jobs compared with reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from meshlens.plans import ingest_jobs, instrument_jobs, reports, request_jobs, series_jobs, todo_jobs, trace_jobs, traffic_jobs

TABLES = ["mesh_requests", "scrape_samples", "trace_spans", "todo_items", "todo_changes", "backup_pushes",
          "route_rules", "fault_drills", "query_responses", "monitor_scrapes", "partner_requests"]

CASES = {
    "classify_requests": (request_jobs.classify_requests, request_jobs.CLASSIFY_REQUESTS_SQL),
    "filter_access_log": (request_jobs.client_access_log, request_jobs.FILTER_ACCESS_LOG_SQL),
    "exact_quantiles": (request_jobs.edge_duration_quantiles, request_jobs.EXACT_QUANTILES_SQL),
    "lookup_by_index": (request_jobs.lookup_users, request_jobs.LOOKUP_BY_INDEX_SQL),
    "time_spine": (instrument_jobs.hourly_request_spine, request_jobs.TIME_SPINE_SQL),
    "backup_freshness": (instrument_jobs.backup_freshness, instrument_jobs.BACKUP_FRESHNESS_SQL),
    "link_spans": (trace_jobs.link_spans, trace_jobs.LINK_SPANS_SQL),
    "elapsed": (trace_jobs.span_offsets, trace_jobs.ELAPSED_SQL),
    "recent_traces": (trace_jobs.recent_traces, trace_jobs.RECENT_TRACES_SQL),
    "sample_traces": (trace_jobs.sample_traces, trace_jobs.SAMPLE_TRACES_SQL),
    "fetch_by_keys": (todo_jobs.items_named_by_updates, todo_jobs.FETCH_BY_KEYS_SQL),
    "label_values": (series_jobs.edge_label_values, series_jobs.LABEL_VALUES_SQL),
    "series_key": (series_jobs.series_catalog, series_jobs.SERIES_KEY_SQL),
    "series_stats": (series_jobs.memory_stats, series_jobs.SERIES_STATS_SQL),
    "select_series": (series_jobs.select_error_requests, series_jobs.SELECT_SERIES_SQL),
    "time_range": (series_jobs.up_time_ranges, series_jobs.TIME_RANGE_SQL),
    "derived_gauge": (series_jobs.memory_mib, series_jobs.DERIVED_GAUGE_SQL),
    "range_windows": (series_jobs.request_range_windows, series_jobs.RANGE_WINDOWS_SQL),
    "align_to_grid": (series_jobs.memory_on_grid, series_jobs.ALIGN_TO_GRID_SQL),
    "version_counts": (reports.version_counts, series_jobs.VERSION_COUNTS_SQL),
    "counter": (instrument_jobs.request_counters, instrument_jobs.COUNTER_SQL),
    "gauge": (instrument_jobs.backup_gauge, instrument_jobs.GAUGE_SQL),
    "histogram": (instrument_jobs.duration_histograms, instrument_jobs.HISTOGRAM_SQL),
    "in_flight": (instrument_jobs.requests_in_flight, instrument_jobs.IN_FLIGHT_SQL),
    "match_rules": (request_jobs.tag_routing_rules, request_jobs.MATCH_RULES_SQL),
    "drill_latency_impact": (request_jobs.drill_latency_impact, request_jobs.DRILL_LATENCY_IMPACT_SQL),
    "latency_heatmap": (request_jobs.latency_heatmap, request_jobs.LATENCY_HEATMAP_SQL),
    "edge_latency_from_logs": (request_jobs.hourly_edge_latency, request_jobs.HOURLY_EDGE_LATENCY_SQL),
    "ingest_access_log": (ingest_jobs.ingest_access_log, ingest_jobs.INGEST_ACCESS_LOG_SQL),
    "instant_first_value": (ingest_jobs.instant_first_value, ingest_jobs.INSTANT_FIRST_VALUE_SQL),
    "ingest_query_responses": (ingest_jobs.ingest_query_responses, ingest_jobs.INGEST_QUERY_RESPONSES_SQL),
    "match_labels": (series_jobs.match_shop_services, series_jobs.MATCH_LABELS_SQL),
    "with_labels": (series_jobs.upsert_series_labels, series_jobs.WITH_LABELS_SQL),
    "relabel": (series_jobs.relabel_series, series_jobs.RELABEL_SQL),
    "sum_by": (series_jobs.memory_by_app, series_jobs.SUM_BY_SQL),
    "target_outages": (series_jobs.target_outages, series_jobs.TARGET_OUTAGES_SQL),
    "edge_error_budget": (request_jobs.edge_error_budget, request_jobs.ERROR_BUDGET_SQL),
    "trace_dependencies": (trace_jobs.service_dependencies, trace_jobs.DEPENDENCIES_SQL),
    "rate_limit_replay": (traffic_jobs.rate_limit_replay, traffic_jobs.RATE_LIMIT_SQL),
    "hop_overhead": (traffic_jobs.hop_overhead, traffic_jobs.HOP_OVERHEAD_SQL),
    "version_comparison": (traffic_jobs.version_comparison, traffic_jobs.VERSION_COMPARISON_SQL),
    "edge_saturation": (traffic_jobs.edge_saturation, traffic_jobs.SATURATION_SQL),
    "scrape_staleness": (series_jobs.scrape_gaps, series_jobs.SCRAPE_GAPS_SQL),
}


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(col: str, typ: str) -> str:
    """Normalised text of one column: doubles to 9 significant digits (NaN
    spelled out), timestamps as UTC wall time, integers as BIGINT."""
    t = typ.upper()
    c = f'"{col}"'
    if any(x in t for x in ("DOUBLE", "FLOAT", "DECIMAL")):
        return f"replace(lower(printf('%.9g', CAST({c} AS DOUBLE))), '-nan', 'nan') AS {c}"
    if "TIMESTAMP" in t:
        return f"CAST({c} AS TIMESTAMP) AS {c}"
    if "INT" in t:
        return f"CAST({c} AS BIGINT) AS {c}"
    return c


def compare(con, got_arrow, sql: str) -> None:
    con.register("got_raw", got_arrow)
    con.execute(f"CREATE OR REPLACE TEMP VIEW want_raw AS {sql}")
    want_types = {r[0]: r[1] for r in con.execute("DESCRIBE want_raw").fetchall()}
    got_types = {r[0]: r[1] for r in con.execute("DESCRIBE got_raw").fetchall()}
    assert list(got_types) == list(want_types)
    def sel(view, types):
        cols = ", ".join(_norm(c, types[c] + " " + want_types[c]) for c in want_types)
        return f"SELECT {cols} FROM {view}"
    g, w = sel("got_raw", got_types), sel("want_raw", want_types)
    n_got = con.execute("SELECT count(*) FROM got_raw").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want_raw").fetchone()[0]
    assert n_got == n_want
    extra = con.execute(f"SELECT * FROM ({g} EXCEPT ALL {w}) LIMIT 5").fetchall()
    missing = con.execute(f"SELECT * FROM ({w} EXCEPT ALL {g}) LIMIT 5").fetchall()
    assert not extra and not missing, (extra, missing)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, small, name):
    job, sql = CASES[name]
    compare(duck(small), job(spark, small).toArrow(), sql)
