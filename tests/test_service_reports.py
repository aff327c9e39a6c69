"""Critical paths, mean latency, node-proxy figures and compacted history
against plain versions over the whole tables."""

import json
import math
import os
from collections import defaultdict

import duckdb
import pytest

from meshlens.plans import latency, reports, series_jobs, trace_jobs


def counter_rate(points, tick, window):
    """Reset-corrected growth per second over [tick - window, tick], extended
    to the window's ends by at most half a gap and never below zero."""
    p = sorted((t, v) for t, v in points.items() if tick - window <= t <= tick)
    if len(p) < 2:
        return None
    grown = p[-1][1] - p[0][1] + sum(a[1] for a, b in zip(p, p[1:]) if b[1] < a[1])
    span = p[-1][0] - p[0][0]
    gap, head, tail = span / (len(p) - 1), p[0][0] - (tick - window), tick - p[-1][0]
    if grown > 0 and p[0][1] >= 0:
        head = min(head, span * p[0][1] / grown)
    head, tail = (gap / 2 if x >= 1.1 * gap else x for x in (head, tail))
    return grown * (span + head + tail) / span / window


def series(folder, table, metrics):
    path = os.path.join(folder, table + ".parquet")
    out = defaultdict(dict)
    for metric, labels, us, value in duckdb.sql(f"SELECT metric, labels, epoch_us(ts), value FROM '{path}'").fetchall():
        if metric in metrics:
            out[metric, labels][us / 1e6] = value
    return out


def ticks(points, window, step):
    return {step * k for t in points for k in range(math.ceil(t / step), math.floor((t + window) / step) + 1)}


def test_mean_latency(spark, small):
    names = {"istio_request_duration_milliseconds_sum": 0, "istio_request_duration_milliseconds_count": 1}
    want = defaultdict(lambda: [None, None])
    for (metric, labels), points in series(small, "scrape_samples", names).items():
        own = json.loads(labels)
        for t in ticks(points, 60, 15):
            if (r := counter_rate(points, t, 60)) is not None:
                pair = want[own["reporter"], own["source_app"], own["destination_app"], t]
                pair[names[metric]] = (pair[names[metric]] or 0) + r
    want = {k: (n, s / n) for k, (s, n) in want.items() if n and s is not None}
    got = {(r.reporter, r.source_app, r.destination_app, r.ts.timestamp()): (r.request_rate, r.mean_ms) for r in latency.edge_mean_latency(spark, small).collect()}
    assert got.keys() == want.keys() and len(want) > 100
    assert all(got[k] == pytest.approx(v) for k, v in want.items())


def test_node_proxies(spark, small):
    want = defaultdict(float)
    for (metric, labels), points in series(small, "monitor_scrapes", reports.NODE_PROXY_RATES).items():
        own = json.loads(labels)
        for t in ticks(points, 3600, 3600):
            if own["app"] == "node-proxy" and (r := counter_rate(points, t, 3600)) is not None:
                want[own["instance"], t, reports.NODE_PROXY_RATES[metric], own.get("type", "") if "message" in metric else ""] += r
    for (metric, labels), points in series(small, "monitor_scrapes", reports.NODE_PROXY_GAUGES).items():
        for t in ticks(points, 300, 3600):
            want[json.loads(labels)["instance"], t, reports.NODE_PROXY_GAUGES[metric], ""] = points[max(x for x in points if x <= t)]
    got = {(r.instance, r.ts.timestamp(), r.figure, r.type): r.value for r in reports.node_proxy_report(spark, small).collect()}
    assert got == pytest.approx(dict(want)) and len(want) > 100


def test_critical_paths(spark, small):
    path = os.path.join(small, "trace_spans.parquet")
    traces = defaultdict(dict)
    for trace, span, parent, start, length in duckdb.sql(f"SELECT trace_id, span_id, parent_span_id, epoch_us(ts), duration_us FROM '{path}'").fetchall():
        traces[trace][span] = (parent, start, start + length)

    def last(own, span):
        return max([own[span][2], *(last(own, c) for c in own if own[c][0] == span)])

    want = {}
    for trace, own in traces.items():
        roots = sorted((v[1], k) for k, v in own.items() if v[0] is None)
        at, position = roots[0][1] if roots else None, 0
        while at:
            _, start, end = own[at]
            children = [c for c in own if own[c][0] == at]
            edges = sorted({start, end, *(min(max(x, start), end) for c in children for x in own[c][1:])})
            free = sum(b - a for a, b in zip(edges, edges[1:]) if not any(own[c][1] <= a and b <= own[c][2] for c in children))
            want[trace, position] = at, free
            at, position = min(children, key=lambda c: (-last(own, c), c), default=None), position + 1
    got = {(r.trace_id, r.position): (r.span_id, r.exclusive_us) for r in trace_jobs.critical_paths(spark, small).collect()}
    assert got == want and len({k[0] for k in want}) > 50


def test_compact_history(spark, small):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW scrape_samples AS SELECT * FROM '{os.path.join(small, 'scrape_samples.parquet')}'")
    want = con.execute(series_jobs.COMPACT_HISTORY_SQL).fetch_df()
    series_jobs.compact_history(spark, small)
    got = series_jobs.compact_history(spark, small).toPandas()
    assert len(got) == len(want)
    columns = ["n", "min_value", "max_value", "mean_value", "last_value", "increase"]
    for name in columns:
        assert sorted(got[name].fillna(-1)) == pytest.approx(sorted(want[name].fillna(-1)))
