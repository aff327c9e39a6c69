"""Retraining, incident reports, timelines and detector tuning against plain
versions written from their rules, over the stored edge series."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meshlens.plans import forecast_jobs as FJ, incident_jobs as IJ, retraining as RT
from meshlens.plans.ingest_jobs import ingest_proxy_logs
from meshlens.plans.request_jobs import error_bursts
from meshlens.plans.series_jobs import scrape_gaps

DAY = 86_400 * 10 ** 6
MAY_4 = 1_777_852_800 * 10 ** 6
MEMBERS = ["frontend->shippingservice", "checkoutservice->shippingservice"]


def us(name):
    return F.unix_micros(name).alias(name)


def fit(points):
    points = [(t, y) for t, y in points if np.isfinite(y)]
    x, y = np.array([(t - MAY_4) / 1e6 for t, _ in points]), np.array([y for _, y in points])
    if len(set(x)) < 2:
        return None
    slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
    rest, phases = y - y.mean() - slope * (x - x.mean()), defaultdict(list)
    for (t, _), r in zip(points, rest):
        phases[t % DAY // 15_000_000].append(r)
    profile = {p: np.mean(r) for p, r in phases.items()}
    left = [r - profile[t % DAY // 15_000_000] for (t, _), r in zip(points, rest)]
    return len(points), lambda t: y.mean() + slope * ((t - MAY_4) / 1e6 - x.mean()) + profile.get(t % DAY // 15_000_000, 0.0), np.sqrt(np.mean(np.square(left)))


def middle(values):
    return sorted(values)[len(values) // 2]


@pytest.fixture(scope="module")
def series(spark, small):
    out = defaultdict(list)
    for r in FJ.edge_series(spark, small, "monitor_scrapes").select("series_key", us("ts"), "y").orderBy("ts").collect():
        out[r.series_key].append((r.ts, r.y))
    return out


@pytest.fixture(scope="module")
def models(series):
    return {k: fit([p for p in points if p[0] < MAY_4 + 9 * DAY]) for k, points in series.items()}


def scored(series, models, z=2.5758):
    out = defaultdict(dict)
    for k in MEMBERS:
        for t, y in series[k]:
            if t >= MAY_4 + 9 * DAY:
                _, yhat, sigma = models[k]
                out[k][t] = (y, yhat(t), abs(y - yhat(t)) > z * sigma)
    return out


def episodes(points, threshold=5):
    ticks = [t for own in points.values() for t in own]
    score, out = dict.fromkeys(points, 0), []
    for t in range(min(ticks), max(ticks) + 1, 15_000_000):
        for k, own in points.items():
            if t in own:
                score[k] = max(0, score[k] + (1 if own[t][2] else -2))
        severity = (1 if min(score.values()) > 0 else 2) if sum(score.values()) >= threshold else None
        if severity and out and out[-1][1] == t - 15_000_000 and out[-1][2] == severity:
            out[-1][1] = t
        elif severity:
            out.append([t, t, severity])
    return out


def test_retraining(spark, small, series, models):
    got = {r.series_key: r for r in RT.retrain_gate(spark, small).collect()}
    assert got.keys() == set(MEMBERS)
    for k, r in got.items():
        flags = {t for t, (_, _, flag) in scored(series, models)[k].items() if flag and t < MAY_4 + 13 * DAY}
        newer = fit([p for p in series[k] if MAY_4 + 4 * DAY <= p[0] < MAY_4 + 13 * DAY and p[0] not in flags])
        test = [p for p in series[k] if p[0] >= MAY_4 + 13 * DAY]
        assert (r.n_train, r.n_left_out, r.n_test) == (newer[0], len(flags), len(test)) and flags
        errors = [middle([abs(y - m[1](t)) for t, y in test]) for m in (models[k], newer)]
        assert [r.current_error, r.candidate_error] == pytest.approx(errors, rel=1e-6, abs=1e-6)
        assert r.promote == (errors[1] < errors[0])


def test_only_approval_replaces_current_models(spark, small):
    RT.retrain_gate(spark, small)
    store = RT.model_store(spark, small)
    before, candidate = store.version("current"), store.version("candidate")
    RT.retrain_gate(spark, small)
    assert store.version("current") == before and store.version("candidate") not in (before, candidate)
    assert {len(r.profile) for r in store.read("candidate").collect()} == {5_760}
    with pytest.raises(ValueError):
        store.give_name("missing", "current")
    newest = store.version("candidate")
    RT.approve(spark, small)
    assert store.version("current") == newest
    store.give_name(before, "current")  # other tests expect the first models


def test_incident_report(spark, small, series, models):
    points = scored(series, models)
    calls = defaultdict(dict)
    for r in spark.read.parquet(f"{small}/mesh_requests.parquet").filter("reporter = 'source'").select("request_id", us("ts"), "source_app", "destination_app", "response_code", "user_id").collect():
        if f"{r.source_app}->{r.destination_app}" in MEMBERS:
            calls[r.request_id] = r
    want = {}
    for first, last, severity in episodes(points):
        own = [(k, *p) for k in MEMBERS for t, p in points[k].items() if first <= t <= last]
        hit = [r for r in calls.values() if first - 60_000_000 <= r.ts <= last]
        want[first] = (last, severity, ",".join(sorted({k for k, _, _, flag in own if flag})), max(y for _, y, _, _ in own), np.mean([y - f for _, y, f, _ in own]),
                       len(hit), sum(500 <= r.response_code <= 599 for r in hit), len({r.user_id for r in hit} - {None}))
    got = {r.start_ts: r for r in IJ.incident_report(spark, small).select("*", us("start_ts").alias("s"), us("end_ts").alias("e")).drop("start_ts", "end_ts").withColumnsRenamed({"s": "start_ts", "e": "end_ts"}).collect()}
    assert got.keys() == want.keys() and any(w[5] for w in want.values())
    for first, w in want.items():
        r = got[first]
        assert (r.end_ts, r.severity, r.edges, r.requests, r.failed, r.users) == (*w[:3], *w[5:])
        assert [r.peak_p95_ms, r.mean_excess_ms] == pytest.approx(w[3:5], rel=1e-6, abs=1e-6)


def test_timeline(spark, small, series, models):
    events = []
    for d in spark.read.parquet(f"{small}/fault_drills.parquet").select("*", us("start_ts").alias("a"), us("end_ts").alias("b")).collect():
        if d.destination_app == "shippingservice":
            events += [(d.a, "drill_start", d.scenario, str(d.fault_id)), (d.b, "drill_end", d.scenario, str(d.fault_id))]
    for df, ts, kind, subject, detail in ((error_bursts(spark, small), "start_ts", "error_burst", "destination_app", "sources"),
                                          (scrape_gaps(spark, small), "gap_start", "scrape_gap", "instance", "job"),
                                          (ingest_proxy_logs(spark, small).filter("level = 'error'"), "ts", "proxy_error", "file", "message")):
        events += [(r[0], kind, r[1], r[2]) for r in df.select(us(ts), subject, detail).collect()]
    want = sorted((first, t, (t - first) / 1e6, *rest) for first, last, _ in episodes(scored(series, models)) for t, *rest in events if first - 600_000_000 <= t <= last)
    got = sorted(tuple(r) for r in IJ.incident_timeline(spark, small).select(us("start_ts"), us("ts"), "offset_s", "kind", "subject", "detail").collect())
    assert got == want and len({x[3] for x in want}) > 2


def test_tuning(spark, small, series, models):
    drills = spark.read.parquet(f"{small}/fault_drills.parquet").select("*", us("start_ts").alias("a"), us("end_ts").alias("b")).collect()
    got = {(r.z, r.threshold): tuple(r)[2:] for r in IJ.detector_tuning(spark, small).collect()}
    assert len(got) == 20
    for (z, threshold), row in got.items():
        found = episodes(scored(series, models, z), threshold)
        match = {d.fault_id: [e for e in found if e[0] <= d.b and e[1] >= d.a] for d in drills}
        known = [d for d in drills if d.expected_severity is not None]
        lags = [(min(match[d.fault_id])[0] - d.a) / 1e6 for d in known if match[d.fault_id]]
        right = sum(bool(match[d.fault_id]) and min(e[2] for e in match[d.fault_id]) == d.expected_severity for d in known)
        false = sum(not any(e in own for own in match.values()) for e in found)
        assert row == (len(known), len(lags), right, middle(lags) if lags else None, len(found), false)


def test_no_incident(spark):
    none = spark.createDataFrame([], "series_key string, ts timestamp, y double, yhat double, yhat_lower double, yhat_upper double, is_anomaly boolean")
    assert IJ.monitored_incidents(spark, none).count() == 0
