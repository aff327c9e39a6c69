"""Live alerts for service edges that use up their error budget too fast.

Requests are counted per edge and minute by the stream itself.  Per edge, the
state then keeps the minutes of the last hour and the open alert.  An edge is in
alert while its share of bad requests is too high over the last hour and also
over the last five minutes, so an alert starts soon and ends soon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.sources.tables import read_requests
from meshlens.streaming import jobs as J
from meshlens.streaming.ordered import SLOT_US, InTimeOrder, typed_state

EDGE = ("source_app", "destination_app")


class Alerts(InTimeOrder):
    keys = EDGE
    fields = {"requests": "long", "bad": "long"}
    state = "ticks array<long>, requests array<long>, bad array<long>, seen long, start long, last long, peak double, hits long"
    output = "start_ts timestamp, end_ts timestamp, peak_share double, bad bigint"

    def __init__(self, per_mille: int = 144, long_minutes: int = 60, short_minutes: int = 5):
        self.per_mille, self.long, self.short = per_mille, long_minutes * SLOT_US, short_minutes * SLOT_US

    def step(self, state, rows, until):
        ticks, requests, bad, seen, start, last, peak, hits = state or ((), (), (), None, None, None, None, None)
        minutes = dict(zip(ticks, zip(requests, bad, strict=True), strict=True))
        for tick, *counts in rows:
            minutes[tick] = tuple(map(sum, zip(minutes.get(tick, (0, 0)), counts, strict=True)))
        # A tick's requests lie in the minute up to it, so the slot before ``until`` completes the tick at its start.
        known, out = float("inf") if until is None else until - SLOT_US, []
        given = lambda: (start, last, peak, hits)

        # Only ticks with requests in the short window can be in alert.
        for tick in sorted({t + k for t in minutes for k in range(0, self.short, SLOT_US)}):
            if tick > known or seen is not None and tick <= seen:
                continue
            within = lambda length: tuple(map(sum, zip(*(counts for t, counts in minutes.items() if tick - length < t <= tick), strict=True)))
            (n, failed), (recent, recent_failed) = within(self.long), within(self.short)
            alert = 1000 * failed >= self.per_mille * n and 1000 * recent_failed >= self.per_mille * recent
            if start is not None and not (alert and last == tick - SLOT_US):
                out.append(given())
                start = None
            if alert:
                if start is None:
                    start, peak, hits = tick, 0.0, recent_failed
                else:
                    hits += minutes.get(tick, (0, 0))[1]
                last, peak = tick, max(peak, failed / n)
            seen = tick
        if start is not None and last < known:
            out.append(given())
            start = None
        newest = max(minutes, default=0)
        minutes = {t: counts for t, counts in minutes.items() if t > min(known, newest) - self.long}
        due = until if until is not None and (start is not None or newest + self.short > known) else None
        counts = [[c[i] for c in minutes.values()] for i in range(2)]
        return (list(minutes), *counts, seen, start, last, peak, hits), out, due


def minute_counts(requests: DataFrame) -> DataFrame:
    """Requests and bad ones per edge and minute, from a stream with a watermark.  A
    minute ends with its tick, which belongs to it."""
    bad = F.col("response_code").between(500, 599) | F.coalesce(F.col("duration_ms") > 500, F.lit(False))
    minute = F.window("ts", "60 seconds", startTime="1 microsecond").alias("minute")
    counts = requests.groupBy(minute, *EDGE).agg(F.count("*").alias("requests"), F.count_if(bad).alias("bad"))
    return counts.select(*EDGE, F.window_time("minute").alias("ts"), "requests", "bad")


def burn_rate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Edges where 14.4 % of the requests or more fail or take over 500 ms: each
    alert with its first and last minute, highest share over an hour and number of bad requests."""
    s = (J.stream_table(spark, root, "mesh_requests").filter(F.col("reporter") == "source")
         .withWatermark("ts", J.REQUEST_LATENESS).dropDuplicates(["request_id", "reporter", "ts"]))
    path, cp = J._paths(spark, "burn_rate_stream", root)
    alerts = Alerts().stream(minute_counts(s))
    with typed_state(spark):
        query = J._append_files(alerts, path, cp)
    # Minutes that the stream still counts are counted from the end of the input.
    wm = J.final_watermark(spark, query, "burn_rate_stream", root)
    tail = read_requests(spark, root, ["ts", *EDGE, "response_code", "duration_ms"], "source")
    tail = minute_counts(tail.filter(wm.isNull() | (F.col("ts") > wm - F.expr("INTERVAL 60 SECONDS")))).filter(wm.isNull() | (F.col("ts") >= wm))
    return spark.read.schema(alerts.schema).parquet(path).unionByName(Alerts().finish(spark, cp, tail))
