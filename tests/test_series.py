"""Rates, instant rates, quantiles and series identity on small frames."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from meshlens.functions.labels import parse_labels, series_key
from meshlens.operators import series as S
from meshlens.plans import latency
from meshlens.plans.latency import round_to

T0 = datetime(2026, 5, 10, 12, 0, 0, tzinfo=timezone.utc)  # a tick: multiple of 60 s


def samples(spark, points, key="s"):
    rows = [(key, T0 + timedelta(seconds=sec), float(v)) for sec, v in points]
    return spark.createDataFrame(rows, "series_key string, ts timestamp, value double")


def rate_at_60(spark, points, closed="both"):
    df = samples(spark, points)
    r = S.rate(df, window_s=60, step_s=15, closed=closed, bound_to_newest=False)
    got = r.filter(F.col("ts") == F.lit(T0 + timedelta(seconds=60))).collect()
    return got[0]["rate"] if got else None


def irate_at_60(spark, points):
    df = samples(spark, points)
    r = S.irate(df, window_s=60, step_s=15, bound_to_newest=False)
    got = r.filter(F.col("ts") == F.lit(T0 + timedelta(seconds=60))).collect()
    return got[0]["irate"] if got else None


CASES = [
    ("steady", [(10, 100), (25, 130), (40, 160), (55, 190)], 2.0, 2.0),
    ("reset", [(10, 100), (25, 130), (40, 10), (55, 40)], 1.555556, 2.0),
    ("reset at the end", [(10, 100), (25, 130), (40, 160), (55, 15)], 1.666667, 1.0),
    ("starts near zero", [(10, 2), (25, 32), (40, 62), (55, 92)], 1.7, 2.0),
    ("starts late", [(40, 100), (55, 130)], 0.916667, 2.0),
    ("on both ends", [(0, 100), (30, 190), (60, 220)], 2.0, 1.0),
]


@pytest.mark.parametrize("name,points,want_rate,want_irate", CASES)
def test_rate_worked_cases(spark, name, points, want_rate, want_irate):
    assert rate_at_60(spark, points) == pytest.approx(want_rate, abs=1e-6)
    assert irate_at_60(spark, points) == pytest.approx(want_irate, abs=1e-6)


def test_rate_closed_right_drops_left_end(spark):
    assert rate_at_60(spark, [(0, 100), (30, 190), (60, 220)], closed="right") == pytest.approx(1.0)


def test_one_sample_gives_no_row(spark):
    assert rate_at_60(spark, [(55, 130)]) is None
    assert irate_at_60(spark, [(55, 130)]) is None


def test_repeated_samples_count_once(spark):
    pts = [(10, 100), (25, 130), (25, 130), (40, 160), (55, 190)]
    assert rate_at_60(spark, pts) == pytest.approx(2.0)


def test_rate_does_not_depend_on_row_order(spark):
    pts = [(55, 190), (10, 100), (40, 160), (25, 130)]
    assert rate_at_60(spark, pts) == pytest.approx(2.0)


def bucket_frame(spark, rows):
    return spark.createDataFrame([("e", float(le), float(v)) for le, v in rows], "g string, le double, value double")


def test_histogram_quantile_worked_example(spark):
    b = bucket_frame(spark, [(10, 20), (25, 60), (50, 90), (100, 98), (math.inf, 100)])
    q = S.histogram_quantiles_wide(b, ["g"], {"p10": 0.1, "p50": 0.5, "p95": 0.95, "p99": 0.99}).collect()[0]
    assert q["p10"] == pytest.approx(5.0)
    assert q["p50"] == pytest.approx(21.25)
    assert q["p95"] == pytest.approx(81.25)
    assert q["p99"] == pytest.approx(100.0)


def test_histogram_quantile_edge_cases(spark):
    zero = bucket_frame(spark, [(10, 0), (math.inf, 0)])
    assert math.isnan(S.histogram_quantiles_wide(zero, ["g"], {"p": 0.5}).collect()[0]["p"])
    no_inf = bucket_frame(spark, [(10, 5), (20, 10)])
    assert math.isnan(S.histogram_quantiles_wide(no_inf, ["g"], {"p": 0.5}).collect()[0]["p"])
    only_inf = bucket_frame(spark, [(10, 0), (20, 0), (math.inf, 10)])
    assert S.histogram_quantiles_wide(only_inf, ["g"], {"p": 0.5}).collect()[0]["p"] == pytest.approx(20.0)
    # non-monotone counts are made monotone; bounds sort numerically, not as text
    odd = bucket_frame(spark, [(100, 8), (25, 9), (5, 2), (math.inf, 10)])
    assert S.histogram_quantiles_wide(odd, ["g"], {"p": 0.5}).collect()[0]["p"] == pytest.approx(5 + 20 * 3 / 7)
    lo_hi = S.histogram_quantiles_wide(odd, ["g"], {"lo": -0.5, "hi": 1.5}).collect()[0]
    assert lo_hi["lo"] == -math.inf and lo_hi["hi"] == math.inf


def test_exact_quantiles_pick_elements(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (4, 1, 3, 2)] + [("b", 7.0)], "g string, v double")
    out = {r["g"]: r for r in S.exact_quantiles(df, ["g"], "v", {"q0": 0.0, "q25": 0.25, "q50": 0.5,
                                                                    "q100": 1.0}).collect()}
    assert (out["a"]["q0"], out["a"]["q25"], out["a"]["q50"], out["a"]["q100"]) == (1.0, 2.0, 3.0, 4.0)
    assert out["a"]["n"] == 4 and out["b"]["q50"] == 7.0


def test_exact_quantiles_against_sorting(spark):
    import random
    rnd = random.Random(7)
    vals = [rnd.choice([rnd.random() * 1000, rnd.randint(0, 5), -rnd.random()]) for _ in range(3000)]
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p01": 0.01}
    got = S.exact_quantiles(df, ["g"], "v", qs).collect()[0]
    s = sorted(vals)
    for name, q in qs.items():
        assert got[name] == s[int(math.floor(q * (len(s) - 1) + 0.5))]


def test_round_to_halves_up(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (float("nan"),), (float("inf"),), (1.005,)], "v double")
    out = [r[0] for r in df.select(round_to("v", 1.0)).collect()]
    assert out[0] == 3.0 and out[1] == -2.0 and math.isnan(out[2]) and out[3] == math.inf


def test_series_key_sorts_and_escapes(spark):
    df = spark.createDataFrame([("m", '{"b":"x\\"y","a":"back\\\\slash","c":"line\\nbreak"}'), ("m", "{}")],
                               "metric string, labels string")
    keys = [r[0] for r in df.select(series_key("metric", parse_labels("labels"))).collect()]
    assert keys[0] == 'm{a="back\\\\slash",b="x\\"y",c="line\\nbreak"}'
    assert keys[1] == "m{}"


def test_align_to_grid_takes_latest_in_lookback(spark):
    df = samples(spark, [(0, 1), (30, 2), (200, 3)])
    a = {r["ts"]: (r["value"], r["sample_ts"]) for r in
         S.align_to_grid(df, step_s=60, lookback_s=300, bound_to_newest=False).collect()}
    t = lambda s: (T0 + timedelta(seconds=s)).replace(tzinfo=None)
    assert a[t(0)][0] == 1 and a[t(60)][0] == 2 and a[t(240)][0] == 3
    assert a[t(300)][0] == 3 and t(540) not in a


def test_range_windows_counts(spark):
    df = samples(spark, [(15, 1), (20, 2)])
    w = S.range_windows(df, 60, 15).groupBy("ts").count().collect()
    counts = {r["ts"].second: r["count"] for r in w}
    assert counts == {15: 5, 20: 4}


@pytest.mark.parametrize("closed", ["both", "right"])
@pytest.mark.parametrize("window, step", [(60, 15), (600, 15), (45, 10)])
def test_running_sums_give_the_same_rates(spark, monkeypatch, closed, window, step):
    # Made-up counters with gaps, resets, NaN, repeats, and samples exactly on ticks.
    rnd, rows = random.Random(window + step), []
    for series in ("a", "b", "c"):
        t, value = 1_778_400_000.0, 0.0
        for _ in range(150):
            t += rnd.choice([15, 15, 15, 14.7, 15.3, 1, 90, 700])
            value = float(rnd.choice([value + rnd.randrange(50)] * 12 + [rnd.randrange(5), float("nan")]))
            rows += [(series, datetime.fromtimestamp(t, timezone.utc), value)] * rnd.choice([1, 1, 2])
    df = spark.createDataFrame(rows, "series_key string, ts timestamp, value double")
    of = lambda: {(r.series_key, r.ts): r.rate for r in S.rate(df, window_s=window, step_s=step, closed=closed).collect()}
    monkeypatch.setattr(S, "LONG_WINDOW", 10 ** 9)
    want = of()
    monkeypatch.setattr(S, "LONG_WINDOW", 0)
    got = of()
    assert got.keys() == want.keys() and len(got) > 100
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, nan_ok=True) for k in want)


@pytest.mark.parametrize("closed", ["both", "right"])
@pytest.mark.parametrize("together", [(), ("edge",)])
def test_window_points_hold_every_sample_of_each_window(spark, closed, together):
    rows = [("a" if i % 3 else "b", i % 2, i * 7 % 900 + (0.0 if i % 5 else 0.5), float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "edge string, s int, t double, value double").withColumn("ts", F.timestamp_micros((F.col("t") * 1e6).cast("long")))
    want = {}
    for edge, s, t, v in set(rows):
        for tick in range(0, 1000, 15):
            if tick - 60 <= t <= tick and tick <= max(r[2] for r in rows) and (closed == "both" or t > tick - 60):
                want.setdefault((edge, s, tick), []).append((int(t * 1e6), v))
    got = S.window_points(df, ["edge", "s"], 60, 15, closed, True, together).collect()
    assert {(r.edge, r.s, r.tick_us // 1_000_000): [tuple(p) for p in r.pts] for r in got} == {k: sorted(v) for k, v in want.items()}
    assert len(got) == len(want)


def test_edge_latency_groups_samples_without_their_label_text(spark):
    df = spark.createDataFrame([], "metric string, labels string, ts timestamp, value double")
    plan = latency.edge_latency_from_samples(df)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line or "RepartitionByExpression" in line]
    assert grouped and not any("labels#" in line for line in grouped)
