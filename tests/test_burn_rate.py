"""Burn-rate alerts against a plain count over every minute."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meshlens.streaming.burn_rate import Alerts, burn_rate_alerts

MINUTE = 60_000_000


def plain(requests):
    edges = defaultdict(list)
    for source, destination, at, bad in requests:
        edges[source, destination].append((-(-at // MINUTE), bad))
    out = set()
    for edge, own in edges.items():
        total, failed = defaultdict(int), defaultdict(int)
        for minute, bad in own:
            total[minute] += 1
            failed[minute] += bad
        alert = None
        for t in range(min(total), max(total) + 7):
            n, b, n5, b5 = (sum(c.get(t - k, 0) for k in range(length)) for length in (60, 5) for c in (total, failed))
            if n5 and 1000 * b >= 144 * n and 1000 * b5 >= 144 * n5:
                alert = alert or [t, t, 0, b5 - failed.get(t, 0)]
                alert[1:] = t, max(alert[2], b / n), alert[3] + failed.get(t, 0)
            elif alert:
                out.add((*edge, alert[0] * MINUTE, alert[1] * MINUTE, alert[2], alert[3]))
                alert = None
    return out


def test_alerts_and_rerun(spark, small):
    rows = {r.request_id: r for r in spark.read.parquet(f"{small}/mesh_requests.parquet").filter("reporter = 'source'").withColumn("t", F.unix_micros("ts")).collect()}
    want = plain((r.source_app, r.destination_app, r.t, 500 <= r.response_code <= 599 or (r.duration_ms or 0) > 500) for r in rows.values())
    of = lambda: [tuple(r) for r in burn_rate_alerts(spark, small).withColumns({c: F.unix_micros(c) for c in ("start_ts", "end_ts")}).collect()]
    first = of()
    assert want and sorted(first) == sorted(want)
    assert sorted(of()) == sorted(want)


@pytest.mark.parametrize("step", [1, 7, None])
def test_steps_of_any_length(step):
    # Made-up minutes: quiet ones, a gap of hours, and shares right at the limit.
    counts = {1: (125, 18), 2: (10, 0), 3: (5, 5), 9: (1, 1), 40: (100, 30), 41: (1, 0), 300: (7, 7), 301: (1, 0), 306: (1, 1)}
    want = {x[2:] for x in plain([("a", "b", m * MINUTE, i < bad) for m, (n, bad) in counts.items() for i in range(n)])}
    job, state, out = Alerts(), None, []
    if step:
        for until in range(step, 420, step):
            rows = [(m * MINUTE, *c) for m, c in counts.items() if until - step <= m < until]
            state, new, _ = job.step(state, rows, until * MINUTE)
            out += new
    rest = [] if step else [(m * MINUTE, *c) for m, c in counts.items()]
    out += job.step(state, rest, None)[1]
    assert len(out) == len(want) and set(out) == want
