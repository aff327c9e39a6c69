"""Incident detection as a stateful stream.

Scored rows arrive in any order.  Per group, the state keeps the member scores,
the open episode and the flags that the watermark has not passed yet.  A tick
that no member reported changes no score.  An episode is given out when it closes.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.plans import forecast_jobs as FJ
from meshlens.streaming import jobs as J
from meshlens.streaming.ordered import InTimeOrder, typed_state


class Episodes(InTimeOrder):
    keys = ("group_id",)
    fields = {"series_key": "string", "is_anomaly": "boolean"}
    state = "members array<string>, scores array<long>, last long, start long, severity int, peak long"
    output = "start_ts timestamp, end_ts timestamp, severity int, peak_score bigint"

    def __init__(self, step_s: int = FJ.STEP_S, up: int = 1, down: int = 2, threshold: int = 5):
        self.step_us, self.up, self.down, self.threshold = step_s * 1_000_000, up, down, threshold

    def step(self, state, rows, until):
        out = []
        members, scores, last, start, severity, peak = state or ((), (), None, None, None, None)
        scores = dict(zip(members, scores, strict=True))
        for tick, own in groupby(rows, key=lambda r: r[0]):
            flags = {member: flag for _, member, flag in own}
            for member, flag in flags.items():
                change = 0 if flag is None else self.up if flag else -self.down
                scores[member] = max(0, scores.get(member, 0) + change)
            total, now = sum(scores.values()), None
            if total >= self.threshold:
                now = 1 if sum(score > 0 for score in scores.values()) >= 2 else 2
            if severity is not None and now != severity:
                out.append((start, tick - self.step_us, severity, peak))  # unreported ticks before this one belong to it
                severity = None
            if now is not None and severity is None:
                start, severity, peak = tick, now, total
            if now is not None:
                peak = max(peak, total)
            last = tick
        if until is None and severity is not None:
            out.append((start, last, severity, peak))
        return (list(scores), list(scores.values()), last, start, severity, peak), out, None


def incident_stream(scored: DataFrame, groups: DataFrame, lateness: str, up: int = 1, down: int = 2,
                    threshold: int = 5) -> DataFrame:
    """Episodes from a stream of scored rows (``series_key, ts,
    is_anomaly``) joined with the static member table (``group_id,
    series_key``).  The query must be started within ``typed_state``."""
    # A stream-static join; Spark broadcasts the member table only when its
    # measured size is under the broadcast threshold.
    flags = scored.select("series_key", "ts", "is_anomaly").join(groups, "series_key").withWatermark("ts", lateness)
    return Episodes(up=up, down=down, threshold=threshold).stream(flags)


def stream_incidents(spark: SparkSession, root: str) -> DataFrame:
    """SEV 1 / SEV 2 episodes of the shippingservice group from the anomaly
    table that the anomaly stream appends to."""
    emitted, open_ticks = J.anomaly_parts(spark, root)
    anomaly_path, _ = J._paths(spark, "anomaly_stream", root)
    scored = spark.readStream.schema(emitted.schema).parquet(anomaly_path)
    groups = FJ.shipping_group(spark)
    path, cp = J._paths(spark, "incident_stream", root)
    episodes = incident_stream(scored, groups, J.SAMPLE_LATENESS)
    with typed_state(spark):
        J._append_files(episodes, path, cp)
    # Ticks that the anomaly stream holds back until its watermark passes them are added here.
    more = open_ticks.join(groups, "series_key")
    return spark.read.schema(episodes.schema).parquet(path).unionByName(Episodes().finish(spark, cp, more))
