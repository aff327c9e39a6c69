"""Debouncing server errors as a stateful stream.

Per destination, the state keeps the open burst and the events that the
watermark has not passed yet.  A burst is given out when an event opens the next
one, or when the watermark passes its emit time, as no later event can join it then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meshlens.streaming import jobs as J
from meshlens.streaming.ordered import InTimeOrder, typed_state


class Bursts(InTimeOrder):
    keys = ("destination_app",)
    fields = {"source_app": "string"}
    state = "start long, last long, sources array<string>, n long"
    output = "start_ts timestamp, emit_ts timestamp, sources string, n_events bigint"

    def __init__(self, quiet_s: float = 10, max_wait_s: float = 60):
        self.quiet, self.max_wait = int(quiet_s * 1_000_000), int(max_wait_s * 1_000_000)

    def step(self, state, rows, until):
        out = []
        start, last, sources, n = state or (None, None, (), 0)
        ends = lambda: min(last + self.quiet, start + self.max_wait)
        given = lambda: (start, ends(), ",".join(sorted(sources)), n)
        for at, source in rows:
            if start is not None and at >= ends():
                out.append(given())
                start = None
            if start is None:
                start, sources, n = at, set(), 0
            last, sources, n = at, {*sources, source}, n + 1
        if start is not None and (until is None or ends() <= until):
            out.append(given())
            start = None
        return (None, out, None) if start is None else ((start, last, sorted(sources), n), out, ends())


def debounce_stream(errors: DataFrame, lateness: str | None, quiet_s: float = 10,
                    max_wait_s: float = 60) -> DataFrame:
    """Bursts from a stream of error events (``destination_app, ts,
    source_app``), per destination.  ``lateness`` sets the watermark on
    ``ts``; pass None when the stream already has one.  The query must be
    started within ``typed_state``."""
    if lateness is not None:
        errors = errors.withWatermark("ts", lateness)
    return Bursts(quiet_s, max_wait_s).stream(errors)


def stream_debounce(spark: SparkSession, root: str) -> DataFrame:
    """Live notices of server-error bursts per destination, listing the
    calling services, from the access-log stream."""
    s = (J.stream_table(spark, root, "mesh_requests")
         .filter((F.col("reporter") == "source") & F.col("response_code").between(500, 599))
         .withWatermark("ts", J.REQUEST_LATENESS).dropDuplicates(["request_id", "reporter", "ts"])
         .select("destination_app", "ts", "source_app"))
    path, cp = J._paths(spark, "debounce_stream", root)
    bursts = debounce_stream(s, None)
    with typed_state(spark):
        J._append_files(bursts, path, cp)
    return spark.read.schema(bursts.schema).parquet(path).unionByName(Bursts().finish(spark, cp))
