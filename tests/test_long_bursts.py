"""Bursts of a destination that never pauses, against a plain replay."""

import random
from datetime import datetime, timedelta, timezone

import pandas as pd

from meshlens.operators import requests as R


def replay(times, quiet=10, most=60):
    out, start, last, n = [], None, None, 0
    for t in sorted(times):
        if start is not None and t - last < quiet and t - start < most:
            last, n = t, n + 1
            continue
        if start is not None:
            out.append((start, min(last + quiet, start + most), n))
        start, last, n = t, t, 1
    return [*out, (start, min(last + quiet, start + most), n)]


def test_two_weeks_without_a_pause(spark, monkeypatch):
    rng = random.Random(1)
    day = datetime(2026, 5, 4, tzinfo=timezone.utc)
    steady = [5 * i for i in range(14 * 86_400 // 5)]
    uneven = [t := 3000.5]
    while t < 400_000:
        uneven.append(t := round(t + rng.choice([3, 9.5, 9.9, 9.9, 9.9, 9.9, 9.9, 9.9, 9.9, 9.9] * 60 + [10, 11]) / rng.choice([1, 1, 1, 4]), 3))
    rows = [(k, day + timedelta(seconds=s), "x", i) for k, times in (("steady", steady), ("uneven", uneven)) for i, s in enumerate(times)]

    df = spark.createDataFrame(pd.DataFrame(rows, columns=["key", "ts", "item", "id"]))
    got = {}
    for r in R.debounce(df, "key", "ts", "item", "id").collect():
        at = lambda x: round((x.astimezone(timezone.utc) - day).total_seconds(), 3)
        got.setdefault(r.key, []).append((at(r.start_ts), at(r.emit_ts), r.n_events))
    for name, times in (("steady", steady), ("uneven", uneven)):
        assert sorted(got[name]) == [tuple(round(x, 3) for x in b) for b in replay(times)]
