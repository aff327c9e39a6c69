"""The forecast chain against a direct pandas / numpy version, on the edge
p95 series of the largest scale."""

import math
import os
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meshlens.plans import forecast_jobs as FJ
from meshlens.plans import latency

Z = 2.5758
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def us(dt):
    return int((dt - EPOCH) / timedelta(microseconds=1))


TRAIN0 = us(datetime(2026, 5, 4, tzinfo=timezone.utc))
SCORE0 = us(datetime(2026, 5, 13, tzinfo=timezone.utc))


def fit(df, origin_us):
    """Line, phase profile and sigma of one series (columns t = micros, y)."""
    d = df[np.isfinite(df["y"])]
    if d["t"].nunique() < 2:
        return None
    x = (d["t"] - origin_us) / 1e6
    y = d["y"]
    xm, ym = x.mean(), y.mean()
    slope = ((x - xm) * (y - ym)).sum() / ((x - xm) ** 2).sum()
    icpt = ym - slope * xm
    r = y - icpt - slope * x
    phase = ((d["t"] // 1_000_000) % 86400) // 15
    prof = r.groupby(phase).mean()
    sigma = float(np.sqrt(((r - phase.map(prof)) ** 2).mean()))
    return {"n": len(d), "intercept": icpt, "slope": slope, "sigma": sigma, "profile": prof.to_dict()}


def yhat_of(m, t, origin_us):
    phase = ((t // 1_000_000) % 86400) // 15
    return m["intercept"] + m["slope"] * (t - origin_us) / 1e6 + m["profile"].get(phase, 0.0)


@pytest.fixture(scope="module")
def series(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    mon = latency.edge_latency_monitor(spark, root).select(
        F.concat("source_app", F.lit("->"), "destination_app").alias("k"), F.unix_micros("ts").alias("t"),
        F.col("p95_ms").alias("y")).toPandas()
    return root, mon


def test_fit_score_error(spark, series):
    root, mon = series
    train = mon[(mon.t >= TRAIN0) & (mon.t < SCORE0)]
    models = {k: m for k, g in train.groupby("k") if (m := fit(g, TRAIN0)) is not None}
    got = {r["series_key"]: r for r in FJ.fit_forecast(spark, root).collect()}
    assert got.keys() == models.keys() and models
    for k, m in models.items():
        r = got[k]
        assert r["n"] == m["n"]
        assert r["slope_per_s"] == pytest.approx(m["slope"], rel=1e-6, abs=1e-12)
        assert r["intercept"] == pytest.approx(m["intercept"], rel=1e-6, abs=1e-9)
        assert r["sigma"] == pytest.approx(m["sigma"], rel=1e-6, abs=1e-6)
    scored = {(r["series_key"], r["t"]): r for r in FJ.score_anomalies(spark, root)
              .withColumn("t", F.unix_micros("ts")).collect()}
    test = mon[mon.t >= SCORE0]
    assert len(scored) == len(test)
    errs = {}
    for k, t, y in zip(test.k, test.t, test.y):
        r = scored[(k, t)]
        m = models.get(k)
        if m is None:
            assert r["yhat"] is None and r["is_anomaly"] is None
            continue
        yh = yhat_of(m, t, TRAIN0)
        assert r["yhat"] == pytest.approx(yh, rel=1e-6, abs=1e-6)
        lo, hi = yh - Z * m["sigma"], yh + Z * m["sigma"]
        if min(abs(y - lo), abs(y - hi)) > 1e-6:
            assert r["is_anomaly"] == (y < lo or y > hi)
        if math.isfinite(y):
            errs.setdefault(k, []).append((y, yh))
    fe = {r["series_key"]: r for r in FJ.forecast_error(spark, root).collect()}
    assert fe.keys() == errs.keys()
    for k, pairs in errs.items():
        assert fe[k]["n"] == len(pairs)
        assert fe[k]["mae"] == pytest.approx(np.mean([abs(a - b) for a, b in pairs]), rel=1e-6, abs=1e-6)


def test_rolling_refit(spark, series):
    root, mon = series
    want = {}
    for day in pd.date_range("2026-05-07", "2026-05-17", tz="UTC"):
        d0 = us(day.to_pydatetime())
        lo, hi = d0 - 3 * 86400 * 10**6, d0 + 86400 * 10**6
        for k, g in mon.groupby("k"):
            m = fit(g[(g.t >= lo) & (g.t < d0)], lo)
            test = g[(g.t >= d0) & (g.t < hi) & np.isfinite(g.y)]
            if m is None or test.empty:
                continue
            yh = np.array([yhat_of(m, t, lo) for t in test.t])
            e = np.abs(test.y.to_numpy() - yh)
            nz = test.y.to_numpy() != 0
            mape = float(np.mean(e[nz] / np.abs(test.y.to_numpy()[nz]))) if nz.any() else None
            want[(k, day.date())] = (m["n"], len(test), float(e.mean()), mape)
    got = {(r["series_key"], r["fold_day"]): r for r in FJ.rolling_refit(spark, root).collect()}
    assert got.keys() == want.keys() and want
    for key, (n_train, n_test, mae, mape) in want.items():
        r = got[key]
        assert (r["n_train"], r["n_test"]) == (n_train, n_test)
        assert r["mae"] == pytest.approx(mae, rel=1e-6, abs=1e-6)
        assert (r["mape"] is None) == (mape is None)
        if mape is not None:
            assert r["mape"] == pytest.approx(mape, rel=1e-6, abs=1e-6)


def test_decompose_and_predict_laws(spark, series):
    root, _ = series
    dec = FJ.decompose_series(spark, root)
    bad = dec.filter(F.abs(F.col("y") - F.col("trend") - F.col("seasonal") - F.col("residual")) > 1e-9)
    assert dec.count() > 0 and bad.count() == 0
    train = dec.filter((F.col("ts") >= F.lit("2026-05-04").cast("timestamp"))
                       & (F.col("ts") < F.lit("2026-05-13").cast("timestamp")))
    from meshlens.operators.forecast import day_phase
    per_phase = train.groupBy("series_key", day_phase("ts").alias("p")).agg(F.avg("residual").alias("m"))
    assert per_phase.filter(F.abs("m") > 1e-6).count() == 0
    pred = FJ.forecast_predict(spark, root)
    n_models = FJ.fit_forecast(spark, root).count()
    assert pred.count() == 5760 * n_models
    widths = pred.groupBy("series_key").agg(F.min(F.col("yhat_upper") - F.col("yhat_lower")).alias("a"),
                                            F.max(F.col("yhat_upper") - F.col("yhat_lower")).alias("b"))
    assert widths.filter(F.abs(F.col("a") - F.col("b")) > 1e-9).count() == 0


def test_profile_arrays_of_many_series_are_filled_in_one_pass(spark):
    from time import monotonic

    from meshlens.operators.forecast import profile_array

    phases = spark.range(40).select(F.col("id").alias("s"), F.explode(F.sequence(F.lit(1), F.lit(5758))).alias("phase")).filter("phase % 100 != s")
    profile = phases.withColumn("seasonal", F.col("phase") + F.col("s") / 100)
    begun = monotonic()
    got = {r.s: r.profile for r in profile_array(profile, ["s"], 5760).collect()}
    assert monotonic() - begun < 30  # searching a group once per phase takes minutes
    assert got == {s: [p + s / 100 if 1 <= p <= 5758 and p % 100 != s else 0.0 for p in range(5760)] for s in range(40)}
