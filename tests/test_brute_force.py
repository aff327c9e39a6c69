"""Jobs against plain-Python versions written straight from their rules."""

import bisect
import re
import json
import math
import os
from collections import defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from meshlens.operators import incidents as INC
from meshlens.operators import series as S
from meshlens.plans import latency, request_jobs, series_jobs, todo_jobs

STEP, WINDOW = 15.0, 60.0


def py_rate(pts, t, window):
    """Counter rate over the points of one window (sorted (micros, value));
    ``t`` in micros, ``window`` in seconds."""
    n = len(pts)
    if n < 2:
        return None
    t0, v0 = pts[0]
    t1, v1 = pts[-1]
    span = (t1 - t0) / 1e6
    if span <= 0:
        return None
    delta = v1 - v0 + sum(p[1] for p, c in zip(pts, pts[1:]) if c[1] < p[1])
    gap = span / (n - 1)
    head, tail = (t0 - (t - int(window * 1e6))) / 1e6, (t - t1) / 1e6
    if delta > 0 and v0 >= 0:
        head = min(head, span * v0 / delta)
    head = gap / 2 if head >= 1.1 * gap else head
    tail = gap / 2 if tail >= 1.1 * gap else tail
    return delta * (span + head + tail) / span / window


def py_irate(pts):
    if len(pts) < 2:
        return None
    (tp, vp), (tl, vl) = pts[-2], pts[-1]
    if tl - tp <= 0:
        return None
    return (vl if vl < vp else vl - vp) / ((tl - tp) / 1e6)


def windows(df, step=STEP, window=WINDOW, bound=True):
    """Per series (key column 'k') and tick (seconds): the distinct points
    (micros, value) of [t - window, t]."""
    step_us, win_us = int(step * 1e6), int(window * 1e6)
    newest = int(df["ts"].max())
    out = {}
    for k, g in df.groupby("k"):
        pts = sorted(set(zip(g["ts"].astype("int64"), g["v"])))
        times = [p[0] for p in pts]
        tick = -(-times[0] // step_us) * step_us
        last = (times[-1] + win_us) // step_us * step_us
        if bound:
            last = min(last, newest // step_us * step_us)
        while tick <= last:
            lo = bisect.bisect_left(times, tick - win_us)
            hi = bisect.bisect_right(times, tick)
            if hi > lo:
                out[(k, tick)] = pts[lo:hi]
            tick += step_us
    return out


def to_micros(series):
    return pd.to_datetime(series, utc=True).astype("int64") // 1000


def test_rate_and_irate_of_every_counter_series(spark, small):
    raw = series_jobs.counter_samples(spark, small).toPandas()
    raw["k"] = raw["metric"] + "|" + raw["labels"]
    pdf = pd.DataFrame({"k": raw["k"], "ts": to_micros(raw["ts"]), "v": raw["value"]})
    win = windows(pdf)
    want_rate = {k: py_rate(p, k[1], WINDOW) for k, p in win.items()}
    want_irate = {k: py_irate(p) for k, p in win.items()}
    s = series_jobs.counter_samples(spark, small).withColumn("k", F.concat_ws("|", "metric", "labels"))
    got_rate = {(r["k"], r["t"]): r["rate"] for r in
                S.rate(s, keys=["k"]).select("k", F.unix_micros("ts").alias("t"), "rate").collect()}
    got_irate = {(r["k"], r["t"]): r["irate"] for r in
                 S.irate(s, keys=["k"]).select("k", F.unix_micros("ts").alias("t"), "irate").collect()}
    assert got_rate.keys() == {k for k, v in want_rate.items() if v is not None}
    for k, v in got_rate.items():
        assert v == pytest.approx(want_rate[k], rel=1e-9, abs=1e-12), k
    assert got_irate.keys() == {k for k, v in want_irate.items() if v is not None}
    for k, v in got_irate.items():
        assert v == pytest.approx(want_irate[k], rel=1e-9, abs=1e-12), k


def py_quantile(q, buckets):
    """Quantile from (bound, cumulative count) pairs by the interpolation rule."""
    if q < 0:
        return -math.inf
    if q > 1:
        return math.inf
    merged = defaultdict(float)
    for b, c in buckets:
        merged[b] += c
    bs = sorted(merged.items())
    if len(bs) < 2 or bs[-1][0] != math.inf:
        return math.nan
    counts, run = [], -math.inf
    for _, c in bs:
        run = max(run, c)
        counts.append(run)
    total = counts[-1]
    if total == 0:
        return math.nan
    rank = q * total
    i = next((j for j, c in enumerate(counts[:-1]) if c >= rank), None)
    if i is None:
        return bs[-2][0]
    if i == 0 and bs[0][0] <= 0:
        return bs[0][0]
    lower = bs[i - 1][0] if i > 0 else 0.0
    below = counts[i - 1] if i > 0 else 0.0
    inside = counts[i] - below
    return lower + (bs[i][0] - lower) * ((rank - below) / inside if inside else math.nan)


def le_num(text):
    t = (text or "").strip().lower()
    return math.inf if t in ("+inf", "inf") else float(t)


def test_edge_latency_monitor_end_to_end(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    raw = spark.read.parquet(os.path.join(root, "scrape_samples.parquet")).filter(
        F.col("metric") == latency.BUCKET_METRIC).toPandas()
    lab = raw["labels"].map(json.loads)
    raw = raw[lab.map(lambda d: d.get("reporter")) == "source"].copy()
    lab = raw["labels"].map(json.loads)
    raw["edge"] = lab.map(lambda d: (d.get("source_app", ""), d.get("destination_app", "")))
    raw["le"] = lab.map(lambda d: le_num(d.get("le")))
    pdf = pd.DataFrame({"k": raw["labels"], "ts": to_micros(raw["ts"]), "v": raw["value"]})
    meta = dict(zip(raw["labels"], zip(raw["edge"], raw["le"])))
    sums = defaultdict(float)
    for (k, tick), pts in windows(pdf).items():
        r = py_rate(pts, tick, WINDOW)
        if r is not None:
            edge, le = meta[k]
            sums[(edge, tick, le)] += r
    per_tick = defaultdict(list)
    for (edge, tick, le), v in sums.items():
        per_tick[(edge, tick)].append((le, v))
    want = {}
    for key, b in per_tick.items():
        p50, p95 = py_quantile(0.5, b), py_quantile(0.95, b)
        if all(math.isfinite(x) for x in (p50, p95)):
            want[key] = (p50, p95)
    mon = latency.edge_latency_monitor(spark, root).select(
        "source_app", "destination_app", F.unix_micros("ts").alias("t"), "p50_ms", "p95_ms")
    got = {((r["source_app"], r["destination_app"]), r["t"]): (r["p50_ms"], r["p95_ms"]) for r in mon.collect()}
    assert got.keys() == want.keys() and len(got) > 1000
    for k, (a, b) in got.items():
        assert a == pytest.approx(want[k][0], rel=1e-9) and b == pytest.approx(want[k][1], rel=1e-9)


def test_todo_changes_against_replay(spark, small):
    items = spark.read.parquet(os.path.join(small, "todo_items.parquet")).toPandas()
    changes = spark.read.parquet(os.path.join(small, "todo_changes.parquet")).toPandas()
    changes = changes.drop_duplicates("change_id").sort_values("change_id")
    state = {r.id: (r.name, bool(r.completed), None) for r in items.itertuples()}
    for c in changes.itertuples():
        if c.op == "insert":
            state[("new", c.change_id)] = (c.name, False, c.change_id)
        elif c.item_id in state and not isinstance(c.item_id, tuple):
            if c.op == "update":
                state[c.item_id] = (c.name, bool(c.completed) if c.completed is not None else None, None)
            elif c.op == "delete":
                del state[c.item_id]
    order = lambda t: tuple((x is None, str(x)) for x in t)
    want = sorted(((None if isinstance(k, tuple) else k, v[2], v[0], v[1]) for k, v in state.items()), key=order)
    snap, _ = todo_jobs.apply_changes(spark.read.parquet(os.path.join(small, "todo_items.parquet"))
                                      .select("id", "name", "completed"),
                                      spark.read.parquet(os.path.join(small, "todo_changes.parquet")))
    rows = snap.collect()
    got = sorted(((r["id"] if r["origin_change_id"] is None else None, r["origin_change_id"], r["name"],
                   r["completed"]) for r in rows), key=order)
    assert got == want
    new_ids = [r["id"] for r in rows if r["origin_change_id"] is not None]
    assert len(set(new_ids)) == len(new_ids) and not set(new_ids) & set(items["id"])


def test_debounce_against_replay(spark, small):
    reqs = spark.read.parquet(os.path.join(small, "mesh_requests.parquet")).toPandas()
    ev = reqs[(reqs.reporter == "source") & reqs.response_code.between(500, 599)]
    ev = ev.drop_duplicates(["request_id", "reporter"]).sort_values(["destination_app", "ts", "request_id"])
    want = []
    for dest, g in ev.groupby("destination_app"):
        start = prev = None
        members, n = set(), 0
        for ts, src in zip(g["ts"], g["source_app"]):
            t = ts.value // 1000
            if start is not None and t - prev < 10_000_000 and t - start < 60_000_000:
                members.add(src)
                n += 1
                prev = t
                continue
            if start is not None:
                want.append((dest, start, min(prev + 10_000_000, start + 60_000_000), ",".join(sorted(members)), n))
            start, prev, members, n = t, t, {src}, 1
        want.append((dest, start, min(prev + 10_000_000, start + 60_000_000), ",".join(sorted(members)), n))
    out = request_jobs.error_bursts(spark, small).select(
        "destination_app", F.unix_micros("start_ts").alias("s"), F.unix_micros("emit_ts").alias("e"),
        "sources", "n_events").collect()
    got = sorted(tuple(r) for r in out)
    assert got == sorted(want)


def test_edge_latency_from_logs_within_one_percent(spark, small):
    out = request_jobs.hourly_edge_latency(spark, small).collect()
    reqs = spark.read.parquet(os.path.join(small, "mesh_requests.parquet")).toPandas()
    d = reqs[(reqs.reporter == "source") & reqs.duration_ms.notna()].drop_duplicates(["request_id", "reporter"])
    d = d.assign(hour=d.ts.dt.floor("h").dt.tz_localize(None))
    groups = {k: sorted(g.duration_ms) for k, g in d.groupby(["source_app", "destination_app", "hour"])}
    assert len(out) == len(groups)

    def exact(vals, q):
        q = min(max(q, 0.0), 1.0)
        return vals[int(math.floor(q * (len(vals) - 1) + 0.5))]
    for r in out:
        vals = groups[(r["source_app"], r["destination_app"], pd.Timestamp(r["hour"]))]
        assert r["n"] == len(vals)
        for q, v in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"])):
            assert exact(vals, q - 0.01) <= v <= exact(vals, q + 0.01)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.sampled_from([True, False, None]), min_size=1, max_size=40), min_size=1, max_size=6))
def test_score_closed_form_equals_recurrence(spark, seqs):
    from datetime import datetime, timedelta, timezone
    t0 = datetime(2026, 5, 13, tzinfo=timezone.utc)
    rows, groups = [], []
    for i, seq in enumerate(seqs):
        groups.append((f"g{i}", f"s{i}"))
        rows += [(f"s{i}", t0 + timedelta(seconds=15 * j), f) for j, f in enumerate(seq)]
    scored = spark.createDataFrame(rows, "series_key string, ts timestamp, is_anomaly boolean")
    g = spark.createDataFrame(groups, "group_id string, series_key string")
    got = {(r["series_key"], r["ts"]): r["score"] for r in INC.member_scores(scored, g).collect()}
    for i, seq in enumerate(seqs):
        s = 0
        for j, f in enumerate(seq):
            s = max(0, s + (1 if f is True else (-2 if f is False else 0)))
            assert got[(f"s{i}", (t0 + timedelta(seconds=15 * j)).replace(tzinfo=None))] == s


def labelled(spark, root, metrics):
    raw = spark.read.parquet(os.path.join(root, "scrape_samples.parquet")).filter(
        F.col("metric").isin(metrics)).toPandas()
    raw["lab"] = raw["labels"].map(json.loads)
    raw["k"] = raw["metric"] + "|" + raw["labels"]
    raw["ts"] = to_micros(raw["ts"])
    return raw


def rates_of(raw, step, window, bound, irate=False):
    pdf = pd.DataFrame({"k": raw["k"], "ts": raw["ts"], "v": raw["value"]})
    out = {}
    for (k, tick), pts in windows(pdf, step, window, bound).items():
        r = py_irate(pts) if irate else py_rate(pts, tick, window)
        if r is not None:
            out[(k, tick)] = r
    return out


def test_traffic_overview_and_series_ratio(spark, small):
    from meshlens.plans import reports
    raw = labelled(spark, small, ["istio_requests_total"])
    lab = dict(zip(raw["k"], raw["lab"]))
    rates = rates_of(raw, 15, 60, True)
    tot, c4, c5 = defaultdict(float), defaultdict(float), defaultdict(float)
    num, den = defaultdict(float), defaultdict(float)
    has_num = set()
    for (k, t), r in rates.items():
        code = lab[k].get("response_code", "") or ""
        tot[t] += r
        c4[t] += r if code.startswith("4") else 0.0
        c5[t] += r if code.startswith("5") else 0.0
        dest = lab[k].get("destination_app")
        den[(dest, t)] += r
        if not re.fullmatch("5..", code):
            num[(dest, t)] += r
            has_num.add((dest, t))
    got = {r["t"]: r for r in reports.traffic_overview(spark, small)
           .withColumn("t", F.unix_micros("ts")).collect()}
    assert got.keys() == tot.keys()
    for t, r in got.items():
        assert r["request_rate"] == pytest.approx(tot[t], rel=1e-9)
        assert r["rate_4xx"] == pytest.approx(c4[t], rel=1e-9, abs=1e-12)
        assert r["rate_5xx"] == pytest.approx(c5[t], rel=1e-9, abs=1e-12)
        want_ratio = None if tot[t] == 0 else (tot[t] - c5[t]) / tot[t]
        assert r["success_ratio"] == pytest.approx(want_ratio, rel=1e-9) if want_ratio is not None \
            else r["success_ratio"] is None
    ratio = {(r["destination_app"], r["t"]): r["ratio"] for r in reports.success_ratio_by_destination(spark, small)
             .withColumn("t", F.unix_micros("ts")).collect()}
    want = {k: num[k] / den[k] for k in has_num if den[k] != 0}
    assert ratio.keys() == want.keys()
    for k, v in ratio.items():
        assert v == pytest.approx(want[k], rel=1e-9)


def test_hourly_reports(spark, small):
    from meshlens.plans import reports
    hour = 3600.0
    raw = labelled(spark, small, ["istio_tcp_sent_bytes_total", "istio_tcp_received_bytes_total"])
    lab = dict(zip(raw["k"], zip(raw["metric"], raw["lab"])))
    sent, recv = defaultdict(float), defaultdict(float)
    seen_s, seen_r = set(), set()
    for (k, t), r in rates_of(raw, hour, hour, False).items():
        metric, lb = lab[k]
        key = (lb.get("destination_app"), t)
        if metric == "istio_tcp_sent_bytes_total":
            sent[key] += r
            seen_s.add(key)
        else:
            recv[key] += r
            seen_r.add(key)
    got = {(r["destination_app"], r["t"]): (r["sent_bps"], r["received_bps"]) for r in
           reports.tcp_report(spark, small).withColumn("t", F.unix_micros("ts")).collect()}
    assert got.keys() == seen_s | seen_r
    for k, (s, r) in got.items():
        assert (s is None) == (k not in seen_s) and (r is None) == (k not in seen_r)
        if s is not None:
            assert s == pytest.approx(sent[k], rel=1e-9)
        if r is not None:
            assert r == pytest.approx(recv[k], rel=1e-9)

    # workload latency part: destination-reported bucket rates per destination and le
    raw = labelled(spark, small, ["istio_request_duration_milliseconds_bucket"])
    raw = raw[raw["lab"].map(lambda d: d.get("reporter")) == "destination"]
    lab = dict(zip(raw["k"], raw["lab"]))
    per = defaultdict(list)
    for (k, t), r in rates_of(raw, hour, hour, False).items():
        per[(lab[k].get("destination_app"), t)].append((le_num(lab[k]["le"]), r))
    rows = {(r["destination_app"], r["t"]): r for r in reports.workload_report(spark, small)
            .withColumn("t", F.unix_micros("ts")).collect()}
    for key, b in per.items():
        for name, q in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
            w = py_quantile(q, b)
            if math.isfinite(w):
                assert rows[key][name] == pytest.approx(w, rel=1e-9)
            else:
                assert rows[key][name] is None


def test_scrape_health(spark, small):
    from meshlens.plans import reports
    day = 86400.0
    raw = labelled(spark, small, ["scrape_failures_total", "scrapes_total"])
    lab = dict(zip(raw["k"], zip(raw["metric"], raw["lab"])))
    num, den = defaultdict(float), defaultdict(float)
    has_den = set()
    for (k, t), r in rates_of(raw, day, day, False).items():
        metric, lb = lab[k]
        if metric == "scrapes_total":
            den[t] += r
            has_den.add(t)
        else:
            num[(lb.get("type", ""), t)] += r
    want = {k: v / den[k[1]] for k, v in num.items() if k[1] in has_den and den[k[1]] != 0}
    got = {(r["type"], r["t"]): r["failure_share"] for r in reports.scrape_health(spark, small)
           .withColumn("t", F.unix_micros("ts")).collect()}
    assert got.keys() == want.keys()
    for k, v in got.items():
        assert v == pytest.approx(want[k], rel=1e-9)


def test_instance_report(spark, small):
    from meshlens.plans import reports
    hour = 3600.0
    mets = ["process_resident_memory_bytes", "process_cpu_seconds_total", "istio_tcp_connections_opened_total",
            "istio_tcp_sent_bytes_total"]
    raw = labelled(spark, small, mets)
    lab = dict(zip(raw["k"], zip(raw["metric"], raw["lab"])))
    pdf = pd.DataFrame({"k": raw["k"], "ts": raw["ts"], "v": raw["value"]})
    want = defaultdict(dict)
    for (k, t), pts in windows(pdf, hour, 300, False).items():
        metric, lb = lab[k]
        key = (lb.get("instance"), t)
        if metric == "process_resident_memory_bytes":
            prev = want[key].get("mem")
            if prev is None or pts[-1][0] > prev[0]:
                want[key]["mem"] = pts[-1]
        else:
            r = py_irate(pts)
            if r is not None:
                want[key][metric] = want[key].get(metric, 0.0) + r
    got = {(r["instance"], r["t"]): r for r in reports.instance_report(spark, small)
           .withColumn("t", F.unix_micros("ts")).collect()}
    assert got.keys() == {k for k, v in want.items() if v}
    for k, r in got.items():
        w = want[k]
        mem = w.get("mem")
        assert (r["memory_bytes"] is None) == (mem is None)
        if mem is not None:
            assert (math.isnan(r["memory_bytes"]) and math.isnan(mem[1])) or r["memory_bytes"] == mem[1]
        for col, metric in (("cpu_cores", mets[1]), ("connections_per_s", mets[2]), ("sent_bps", mets[3])):
            if metric in w:
                assert r[col] == pytest.approx(w[metric], rel=1e-9)
            else:
                assert r[col] is None


def test_target_outages_against_runs(spark, small):
    raw = labelled(spark, small, ["up"]).drop_duplicates(["metric", "labels", "ts"])
    want = set()
    for k, g in raw.sort_values("ts").groupby("labels"):
        ts, vals = list(g["ts"]), list(g["value"])
        i = 0
        while i < len(ts):
            if vals[i] == 0:
                j = i
                while j + 1 < len(ts) and vals[j + 1] == 0:
                    j += 1
                before = max((t for t, v in zip(ts[:i], vals[:i]) if v != 0), default=None)
                after = min((t for t, v in zip(ts[j + 1:], vals[j + 1:]) if v != 0), default=None)
                want.add((json.loads(k).get("instance"), ts[i], ts[j], j - i + 1, before, after))
                i = j + 1
            else:
                i += 1
    from meshlens.plans import series_jobs as SJ
    cols = [F.unix_micros(c).alias(c) for c in ("first_failed", "last_failed", "last_ok_before", "first_ok_after")]
    got = {(r["instance"], r["first_failed"], r["last_failed"], r["failed_scrapes"], r["last_ok_before"],
            r["first_ok_after"]) for r in SJ.target_outages(spark, small).select("instance", "failed_scrapes", *cols)
           .collect()}
    assert got == want and len(got) > 0
