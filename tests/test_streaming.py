"""Streams agree with their batch versions, whatever the arrival order, and
a rerun from the checkpoint neither loses nor repeats rows."""

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meshlens.operators import incidents as INC
from meshlens.plans import ingest_jobs
from meshlens.streaming import jobs as J
from meshlens.streaming.debounce import Bursts
from meshlens.streaming.incidents import Episodes, incident_stream
from meshlens.streaming.ordered import typed_state


def test_incident_stream_matches_batch_in_any_order(spark):
    t0 = datetime(2026, 5, 13, 10, 0, 0, tzinfo=timezone.utc)
    rnd = random.Random(3)
    rows = []
    for i in range(2400):
        hot = (i % 300) in range(100, 180) or (i % 500) in range(20, 60)
        for m in ("A", "B"):
            if rnd.random() < 0.9:
                flag = rnd.choice([True, True, False, None]) if hot else rnd.choice([False, False, True])
                rows.append((m, t0 + timedelta(seconds=15 * i), flag))
    # arrival order: up to 20 minutes out of order, well inside the 1 hour bound
    rows.sort(key=lambda r: r[1] + timedelta(seconds=rnd.uniform(0, 1200)))
    d = tempfile.mkdtemp(prefix="incident-stream-")
    schema = "series_key string, ts timestamp, is_anomaly boolean"
    for k in range(8):
        part = rows[k * len(rows) // 8:(k + 1) * len(rows) // 8]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{d}/in/part{k}")
    groups = spark.createDataFrame([("g", "A"), ("g", "B")], "group_id string, series_key string")
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{d}/in/*")
    with typed_state(spark):
        q = (incident_stream(src, groups, "1 hour").writeStream.format("parquet").option("path", f"{d}/out")
             .option("checkpointLocation", f"{d}/cp").trigger(availableNow=True).start())
    J.run_to_end(q)
    emitted = spark.read.parquet(f"{d}/out")
    batch = INC.detect_incidents(spark.createDataFrame(rows, schema), groups)
    got = sorted(tuple(r) for r in emitted.collect())
    want = sorted(tuple(r) for r in batch.collect())
    assert got and set(got) <= set(want) and len(got) == len(set(got))
    done = sorted(tuple(r) for r in J.finish_open_windows(emitted, batch, ["group_id", "start_ts"]).collect())
    assert done == want
    rest = [tuple(r) for r in Episodes().finish(spark, f"{d}/cp").collect()]
    assert rest and sorted(got + rest) == want


def test_rollup_stream_equals_batch_and_survives_rerun(spark, small):
    first = J.stream_rollup(spark, small)
    rows = sorted(tuple(r) for r in first.collect())
    reqs = spark.read.parquet(os.path.join(small, "mesh_requests.parquet"))
    batch = J.rollup(reqs.filter(F.col("reporter") == "source").dropDuplicates(["request_id", "reporter"]))
    assert rows == sorted(tuple(r) for r in batch.collect())
    again = sorted(tuple(r) for r in J.stream_rollup(spark, small).collect())
    assert again == rows


def test_access_log_stream_equals_batch(spark, small):
    stream = J.stream_access_log_ingest(spark, small)
    batch = ingest_jobs.ingest_access_log(spark, small).select(*stream.columns)
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0
    again = J.stream_access_log_ingest(spark, small)
    assert again.count() == stream.count()


def test_samples_stream_keeps_each_sample_once(spark, small):
    s = J.ingest_samples_stream(spark, small)
    raw = spark.read.parquet(os.path.join(small, "scrape_samples.parquet"))
    assert s.count() == raw.dropDuplicates(["metric", "labels", "ts"]).count()
    assert s.groupBy("series_key", "ts").count().filter("count > 1").count() == 0


def test_latest_stream_takes_greatest_ts(spark, small):
    s = {r["series_key"]: (r["ts"], r["value"]) for r in J.stream_latest(spark, small).collect()}
    from meshlens.functions.labels import parse_labels, series_key
    raw = (spark.read.parquet(os.path.join(small, "scrape_samples.parquet"))
           .filter(F.col("metric") == "process_resident_memory_bytes")
           .groupBy(series_key("metric", parse_labels("labels")).alias("k")).agg(F.max("ts").alias("ts")))
    want = {r["k"]: r["ts"] for r in raw.collect()}
    assert {k: v[0] for k, v in s.items()} == want


def test_latest_table_merges_changes(spark, tmp_path):
    """Late samples change nothing, repeated batches neither, and a batch writes only its own series."""
    rnd, t0 = random.Random(4), datetime(2026, 5, 13, tzinfo=timezone.utc)
    rows = [(f"s{rnd.randrange(9)}", t0 + timedelta(seconds=rnd.randrange(10_000)), float(i)) for i in range(60)] + [("nan", t0, float("nan"))]
    rows = list({r[:2]: r for r in rows}.values())
    table, want = J.LatestTable(spark, f"{tmp_path}/table", every=3), {}
    for batch_id in range(8):
        part = rows[batch_id * len(rows) // 8:(batch_id + 1) * len(rows) // 8]
        df = spark.createDataFrame(part, J.LatestTable.SCHEMA)
        for _ in range(1 + (batch_id in (2, 5))):  # the batch that merges is repeated, as after a failure
            table.write(df, batch_id)
        for key, ts, value in part:
            want[key] = max(want.get(key, (ts, value)), (ts, value), key=lambda x: x[0])
        written = spark.read.parquet(f"{tmp_path}/table/changes/{batch_id % 3}")
        assert {r.series_key for r in written.collect()} == {r[0] for r in part}
        got = {r.series_key: (r.ts, str(r.value)) for r in table.read().collect()}
        assert got == {k: (ts.replace(tzinfo=None), str(v)) for k, (ts, v) in want.items()}
    assert table.merged_up_to() == 5 and len(os.listdir(f"{tmp_path}/table/base")) == 2


def test_live_latency_anomalies_and_incidents_equal_batch(spark, data_dir):
    from meshlens.plans import forecast_jobs, latency
    from meshlens.streaming import incidents as live_incidents
    root = os.path.join(data_dir, "sf0.1")

    def same(a, b):
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    batch = latency.edge_latency_monitor(spark, root)
    same(J.stream_edge_latency(spark, root).select(*batch.columns), batch)
    scored = forecast_jobs.score_anomalies(spark, root)
    same(J.stream_anomalies(spark, root).select(*scored.columns), scored)
    eps = forecast_jobs.incidents(spark, root)
    same(live_incidents.stream_incidents(spark, root).select(*eps.columns), eps)


def test_debounce_stream_matches_batch_in_any_order(spark):
    from meshlens.operators.requests import debounce
    from meshlens.streaming.debounce import debounce_stream
    t0 = datetime(2026, 5, 13, 10, 0, 0, tzinfo=timezone.utc)
    rnd = random.Random(5)
    rows, t = [], 0.0
    for i in range(3000):
        t += rnd.choice([0.5, 2, 4, 9.9, 10, 11, 30, 0.0])
        rows.append((rnd.choice(["frontend", "checkout"]), t0 + timedelta(seconds=t), rnd.choice("abc"), i))
    rows.sort(key=lambda r: r[1] + timedelta(seconds=rnd.uniform(0, 900)))
    d = tempfile.mkdtemp(prefix="debounce-stream-")
    schema = "destination_app string, ts timestamp, source_app string, request_id long"
    for k in range(6):
        part = rows[k * len(rows) // 6:(k + 1) * len(rows) // 6]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{d}/in/part{k}")
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{d}/in/*")
    with typed_state(spark):
        q = (debounce_stream(src.select("destination_app", "ts", "source_app"), "1 hour").writeStream
             .format("parquet").option("path", f"{d}/out").option("checkpointLocation", f"{d}/cp")
             .trigger(availableNow=True).start())
    J.run_to_end(q)
    emitted = spark.read.parquet(f"{d}/out")
    batch = debounce(spark.createDataFrame(rows, schema), "destination_app", "ts", "source_app", "request_id")
    got = sorted(tuple(r) for r in emitted.collect())
    want = sorted(tuple(r) for r in batch.collect())
    assert got and set(got) <= set(want) and len(got) == len(set(got))
    done = sorted(tuple(r) for r in J.finish_open_windows(emitted, batch, ["destination_app", "start_ts"]).collect())
    assert done == want
    rest = [tuple(r) for r in Bursts().finish(spark, f"{d}/cp").collect()]
    assert rest and sorted(got + rest) == want


class CountedState:
    """A key's state in memory, which counts the calls a job makes."""

    def __init__(self):
        self.calls, self.rows, self.value, self.timers = 0, {}, None, set()

    def __getattr__(self, name):
        actions = {
            "getMapState": lambda *_: self, "getValueState": lambda *_: self, "registerTimer": self.timers.add,
            "containsKey": self.rows.__contains__, "getValue": self.rows.__getitem__, "updateValue": self.rows.__setitem__,
            "removeKey": self.rows.pop, "keys": lambda: iter(list(self.rows)), "exists": lambda: self.value is not None,
            "get": lambda: self.value, "update": lambda value: setattr(self, "value", value), "clear": lambda: setattr(self, "value", None)}

        def call(*args):
            self.calls += 1
            return actions[name](*args)
        return call


def test_waiting_rows_take_few_calls_to_the_state():
    """A key with an event in each of 5,000 minutes: bursts are those of one step
    over all events, rows above the watermark wait, and calls don't follow the minutes."""
    state, job = CountedState(), Bursts()
    job.init(state)
    rnd = random.Random(3)
    at = [minute * 60_000_000 + rnd.randrange(60_000_000) for minute in range(5000)]
    events = pd.DataFrame({"at": rnd.sample(at, len(at)), "source_app": "frontend"})
    list(job.handleInputRows(("checkout",), iter([events[k:k + 500] for k in range(0, 5000, 500)]), None))

    found = []
    for watermark in (60_000 * 1234 + 5, 60_000 * 4000):
        for timer in sorted(t for t in state.timers if t <= watermark):
            state.timers.remove(timer)
            times = SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark), SimpleNamespace(getExpiryTimeInMs=lambda: timer)
            found += [frame for frame in job.handleExpiredTimer(("checkout",), *times) if len(frame)]
    got = pd.concat(found)
    _, want, _ = job.step(None, [(t, "frontend") for t in at if t < 60_000_000 * 4000], 60_000_000 * 4000)
    assert len(want) > 3000 and got.reset_index(drop=True).equals(job.frame(("checkout",), want))
    assert sum(len(times) for times, _ in state.rows.values()) == 1000 and min(state.timers) > 60_000 * 4000
    assert state.calls < 3000


def test_stateful_streams_restart_midway_without_loss_or_repeats(spark):
    """Half the input arrives, the query stops; the rest arrives and the
    query restarts from its checkpoint.  The state carried across the
    restart must give exactly the batch result."""
    from meshlens.operators.requests import debounce
    from meshlens.streaming.debounce import debounce_stream
    t0 = datetime(2026, 5, 13, 10, 0, 0, tzinfo=timezone.utc)
    rnd = random.Random(11)
    rows, t = [], 0.0
    for i in range(2000):
        t += rnd.choice([0.5, 3, 9.9, 10, 25, 0.0])
        rows.append(("checkout", t0 + timedelta(seconds=t), rnd.choice("xyz"), i))
    rows.sort(key=lambda r: r[1] + timedelta(seconds=rnd.uniform(0, 600)))
    d = tempfile.mkdtemp(prefix="debounce-restart-")
    schema = "destination_app string, ts timestamp, source_app string, request_id long"
    parts = [rows[k * len(rows) // 6:(k + 1) * len(rows) // 6] for k in range(6)]

    def run():
        src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{d}/in/*")
        with typed_state(spark):
            q = (debounce_stream(src.select("destination_app", "ts", "source_app"), "1 hour").writeStream
                 .format("parquet").option("path", f"{d}/out").option("checkpointLocation", f"{d}/cp")
                 .trigger(availableNow=True).start())
        J.run_to_end(q)

    for k in range(3):
        spark.createDataFrame(parts[k], schema).coalesce(1).write.parquet(f"{d}/in/part{k}")
    run()
    first = spark.read.parquet(f"{d}/out").count()
    for k in range(3, 6):
        spark.createDataFrame(parts[k], schema).coalesce(1).write.parquet(f"{d}/in/part{k}")
    run()
    emitted = spark.read.parquet(f"{d}/out")
    batch = debounce(spark.createDataFrame(rows, schema), "destination_app", "ts", "source_app", "request_id")
    got = [tuple(r) for r in emitted.collect()]
    want = sorted(tuple(r) for r in batch.collect())
    assert 0 < first < len(got) and len(got) == len(set(got)) and set(got) <= set(want)
    done = sorted(tuple(r) for r in J.finish_open_windows(emitted, batch, ["destination_app", "start_ts"]).collect())
    assert done == want
    rest = [tuple(r) for r in Bursts().finish(spark, f"{d}/cp").collect()]
    assert rest and sorted(got + rest) == want


def test_registered_debounce_stream_answers_for_itself(spark, small):
    """Everything before the watermark comes from the stream, and a rerun changes nothing."""
    from meshlens.plans.request_jobs import error_bursts
    from meshlens.streaming.debounce import stream_debounce
    want = sorted(map(tuple, error_bursts(spark, small).collect()))
    assert sorted(map(tuple, stream_debounce(spark, small).collect())) == want
    emitted = spark.read.parquet(J._paths(spark, "debounce_stream", small)[0]).count()
    assert emitted > len(want) / 2
    assert sorted(map(tuple, stream_debounce(spark, small).collect())) == want


def test_restart_scores_with_the_stored_models(spark, small, monkeypatch):
    from meshlens.plans import forecast_jobs
    first = forecast_jobs.stored_models(spark, small).count()
    monkeypatch.setattr(forecast_jobs, "fit_forecast", lambda *a: pytest.fail("fitted again"))
    assert forecast_jobs.stored_models(spark, small).count() == first


def test_rerun_with_fewer_days_leaves_no_old_day(spark):
    from meshlens.plans import latency
    rows = spark.createDataFrame([("a", "b", 1.0, datetime(2026, 5, d), 1.0) for d in (4, 5)], "source_app string, destination_app string, le double, ts timestamp, bucket_rate double")
    latency.write_training_set(spark, rows, "two-days")
    path = latency.write_training_set(spark, rows.filter("day(ts) = 5"), "two-days")
    assert [r.date.day for r in spark.read.parquet(path).collect()] == [5]
