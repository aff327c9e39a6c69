"""Incident scoring, drill matching, forecast error and debouncing."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from meshlens.operators import forecast as FC
from meshlens.operators import incidents as INC
from meshlens.operators.requests import debounce

T0 = datetime(2026, 5, 13, 10, 0, 0, tzinfo=timezone.utc)


def at(k):
    return T0 + timedelta(seconds=15 * k)


def test_incident_worked_example(spark):
    a = [1, 1, 1, 1, 1, 1, 0, 0, 0]
    b = [0, 0, 0, 0, 0, 1, 1, 0, 0]
    rows = [("A", at(i), bool(v)) for i, v in enumerate(a)] + [("B", at(i), bool(v)) for i, v in enumerate(b)]
    scored = spark.createDataFrame(rows, "series_key string, ts timestamp, is_anomaly boolean")
    groups = spark.createDataFrame([("g", "A"), ("g", "B")], "group_id string, series_key string")
    scores = INC.member_scores(scored, groups)
    got = {(r["series_key"], r["ts"]): r["score"] for r in scores.collect()}
    naive = lambda ts: ts.replace(tzinfo=None)
    assert [got[("A", naive(at(i)))] for i in range(9)] == [1, 2, 3, 4, 5, 6, 4, 2, 0]
    assert [got[("B", naive(at(i)))] for i in range(9)] == [0, 0, 0, 0, 0, 1, 2, 0, 0]
    eps = sorted(INC.detect_incidents(scored, groups).collect(), key=lambda r: r["start_ts"])
    assert [(e["severity"], e["start_ts"], e["end_ts"], e["peak_score"]) for e in eps] == [
        (2, naive(at(4)), naive(at(4)), 5), (1, naive(at(5)), naive(at(6)), 7)]


def test_missing_and_null_ticks_score_zero(spark):
    rows = [("A", at(0), True), ("A", at(1), None), ("A", at(3), True)]
    scored = spark.createDataFrame(rows, "series_key string, ts timestamp, is_anomaly boolean")
    groups = spark.createDataFrame([("g", "A")], "group_id string, series_key string")
    s = sorted(INC.member_scores(scored, groups).collect(), key=lambda r: r["ts"])
    assert [r["score"] for r in s] == [1, 1, 1, 2]


def test_drill_scorecard_overlap_and_false_alarms(spark):
    drills = spark.createDataFrame(
        [(1, "svc", at(0), at(10), None), (2, "svc", at(20), at(30), 2), (3, "svc", at(100), at(110), 1)],
        "fault_id int, destination_app string, start_ts timestamp, end_ts timestamp, expected_severity int")
    inc = spark.createDataFrame(
        [("svc", at(10), at(12), 2, 5), ("svc", at(18), at(19), 1, 9), ("svc", at(19), at(25), 2, 6),
         ("svc", at(50), at(52), 2, 5), ("other", at(0), at(5), 1, 8)],
        "group_id string, start_ts timestamp, end_ts timestamp, severity int, peak_score bigint")
    card = {r["fault_id"]: r for r in INC.drill_scorecard(drills, inc).collect()}
    assert card[1]["detected"] and card[1]["n_episodes"] == 1 and card[1]["lag_s"] == 150.0
    assert card[1]["as_expected"] is None
    assert card[2]["n_episodes"] == 1 and card[2]["best_severity"] == 2 and card[2]["as_expected"] is True
    assert card[2]["lag_s"] == -15.0
    assert card[3]["detected"] is False and card[3]["first_ts"] is None and card[3]["n_episodes"] == 0
    fa = INC.false_alarms(drills, inc).collect()
    assert sorted((r["group_id"], r["peak_score"]) for r in fa) == [("other", 8), ("svc", 5), ("svc", 9)]


def test_forecast_error_worked_example(spark):
    df = spark.createDataFrame([("s", 100.0, 110.0), ("s", 50.0, 45.0), ("s", 20.0, 20.0), ("s", 0.0, 3.0),
                                ("s", float("nan"), 1.0)], "series_key string, y double, yhat double")
    r = FC.forecast_error(df, ["series_key"]).collect()[0]
    assert r["n"] == 4 and r["n_zero"] == 1
    assert r["mae"] == pytest.approx((10 + 5 + 0 + 3) / 4)
    assert r["mape"] == pytest.approx((0.1 + 0.1 + 0) / 3)


def test_profile_fit_line_and_phase_means(spark):
    line = [("s", x * 1.0, 10 + 0.001 * x, (x % 86400) // 15) for x in range(0, 3 * 86400, 7200)]
    models, _ = FC.fit_profile(spark.createDataFrame(line, "series_key string, x double, y double, phase int"),
                               ["series_key"])
    m = models.collect()[0]
    assert m["n"] == len(line) and m["slope_per_s"] == pytest.approx(0.001)
    assert m["intercept"] == pytest.approx(10.0) and m["sigma"] == pytest.approx(0.0, abs=1e-9)
    bumpy = [(k, x, y + (5.0 if p == 480 else 0.0) + (x % 7), p) for k, x, y, p in line]
    df = spark.createDataFrame(bumpy, "series_key string, x double, y double, phase int")
    models, prof = FC.fit_profile(df, ["series_key"])
    stored = models.join(FC.profile_array(prof, ["series_key"], 5760), "series_key")
    arr = stored.collect()[0]["profile"]
    assert len(arr) == 5760 and arr[1] == 0.0
    p = FC.predict(df, stored, ["series_key"]).withColumn("r", F.col("y") - F.col("yhat"))
    for r in p.groupBy("phase").agg(F.avg("r").alias("m")).collect():
        assert r["m"] == pytest.approx(0.0, abs=1e-9)


def test_debounce_worked_example(spark):
    rows = [(1, T0, "a"), (2, T0 + timedelta(seconds=4), "b"), (3, T0 + timedelta(seconds=8), "a"),
            (4, T0 + timedelta(seconds=30), "c")]
    ev = spark.createDataFrame([("dest", ts, src, rid) for rid, ts, src in rows],
                               "destination_app string, ts timestamp, source_app string, request_id long")
    out = sorted(debounce(ev, "destination_app", "ts", "source_app", "request_id", 10, 60).collect(),
                 key=lambda r: r["start_ts"])
    emit = [(r["emit_ts"] - T0.replace(tzinfo=None)).total_seconds() for r in out]
    assert [r["sources"] for r in out] == ["a,b", "c"] and emit == [18.0, 40.0]
    assert [r["n_events"] for r in out] == [3, 1]


def test_debounce_max_wait_closes_burst(spark):
    rows = [(i, T0 + timedelta(seconds=5 * i), "s") for i in range(20)]
    ev = spark.createDataFrame([("d", ts, src, rid) for rid, ts, src in rows],
                               "destination_app string, ts timestamp, source_app string, request_id long")
    out = sorted(debounce(ev, "destination_app", "ts", "source_app", "request_id", 10, 60).collect(),
                 key=lambda r: r["start_ts"])
    assert [r["n_events"] for r in out] == [12, 8]
    assert (out[0]["emit_ts"] - out[0]["start_ts"]).total_seconds() == 60.0


def test_keyed_item_operators(spark):
    from meshlens.plans import todo_jobs as T
    items = spark.createDataFrame([("a", "milk", False), ("b", " Eggs ", True), ("c", "tea", False)],
                                  "id string, name string, completed boolean")
    new = spark.createDataFrame([(7, "bread"), (8, "")], "request_id long, name string")
    added = T.insert_items(items, new)
    rows = added.collect()
    assert len(rows) == 5 and len({r["id"] for r in rows}) == 5
    assert {r["id"] for r in T.insert_items(items, new).collect()} == {r["id"] for r in rows}
    changes = spark.createDataFrame([(1, "a", "MILK", True), (3, "a", "oat milk", False), (2, "a", "x", True),
                                     (4, "zz", "ghost", True)],
                                    "change_id long, item_id string, name string, completed boolean")
    up = {r["id"]: (r["name"], r["completed"]) for r in T.update_items(items, changes).collect()}
    assert up == {"a": ("oat milk", False), "b": (" Eggs ", True), "c": ("tea", False)}
    ids = spark.createDataFrame([("b",), ("nope",), ("b",)], "item_id string")
    assert sorted(r["id"] for r in T.delete_items(items, ids).collect()) == ["a", "c"]


def test_fourier_ridge_recovers_planted_series(spark):
    import math as m
    import numpy as np
    rng = np.random.default_rng(4)
    t0 = datetime(2026, 5, 4, tzinfo=timezone.utc)
    rows, xs = [], []
    for i in range(0, 4 * 5760, 7):
        x = i * 15.0
        day = x / 86400
        y = (20 + 0.5 * day + 2.0 * max(0.0, day - 2) + 3 * m.sin(2 * m.pi * day) - 1.5 * m.cos(4 * m.pi * day)
             + rng.normal(0, 0.01))
        rows.append(("s", t0 + timedelta(seconds=x), x, y))
        xs.append((x, y))
    df = spark.createDataFrame(rows, "series_key string, ts timestamp, x double, y double")
    cps = [86400.0 * 2]
    fit = FC.fit_fourier(df, ["series_key"], "x", "ts", "y", cps, orders=2, ridge=1e-6).collect()[0]
    x = np.array([a for a, _ in xs]) / 86400
    y = np.array([b for _, b in xs])
    X = np.column_stack([np.ones_like(x), x, np.maximum(x - 2, 0), np.sin(2 * np.pi * x), np.cos(2 * np.pi * x),
                         np.sin(4 * np.pi * x), np.cos(4 * np.pi * x)])
    reg = np.eye(X.shape[1]) * 1e-6
    reg[0, 0] = 0
    beta = np.linalg.solve(X.T @ X + reg, X.T @ y)
    assert np.allclose(fit["beta"], beta, rtol=1e-6, atol=1e-6)
    assert np.allclose(beta, [20, 0.5, 2.0, 3, 0, 0, -1.5], atol=0.01)
    assert fit["sigma"] < 0.02 and fit["n"] == len(rows)
