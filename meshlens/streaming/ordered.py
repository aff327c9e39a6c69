"""Streams whose answer depends on time order, whatever order rows arrive in.

Rows wait in the state.  When the watermark moves on, one timer a key hands over
every minute (slot) that it has passed, oldest first, so a step of the job always
sees time-ordered rows.  Each call to the state costs far more than the rows it
moves, so an entry of the state holds a page of ten minutes, and new rows are
gathered before they are stored.  What waits is bounded by the lateness that the
watermark allows.

When the input ends, ``finish`` reads what still waits from the state store and
takes the last steps in a batch job.  The state is left as it is, so a later run
with more input continues from there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import Any

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor

SLOT_US = 60_000_000
PAGE = 10                  # slots in an entry of the state, which is known by its first slot
HELD_ROWS = 200_000        # new rows of a key gathered in memory before they are stored
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _plain(value: Any) -> Any:
    """A cell of a data frame as Python has it: lists, and None for a missing value."""
    if isinstance(value, np.ndarray):
        return value.tolist()
    return None if pd.isna(value) else value


class InTimeOrder(StatefulProcessor):
    """A job with one step per slot.  Subclasses set the schemas and say what a step does."""

    keys: tuple[str, ...]        # grouping columns, strings
    fields: dict[str, str]       # what a step needs of each row besides its time, with types
    state: str                   # what a step keeps for the next
    output: str                  # columns of the result after the key

    def step(self, state: tuple | None, rows: list[tuple], until: int | None) -> tuple[tuple | None, list[tuple], int | None]:
        """Take the rows up to ``until`` (microseconds; None: the end of the input),
        each (time, *fields), in time order.  Returns the new state, finished
        results, and when to come back even without new rows."""
        raise NotImplementedError

    def init(self, handle: Any) -> None:
        self.handle = handle
        columns = ", ".join(f"{name} array<{kind}>" for name, kind in {"at": "long", **self.fields}.items())
        self.waiting = handle.getMapState("waiting", "slot long", columns)
        self.kept = handle.getValueState("kept", self.state)

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        new, first, held = defaultdict(list), None, 0
        for batch in rows:
            for row in zip(*(batch[name].tolist() for name in ("at", *self.fields)), strict=True):
                new[row[0] // SLOT_US // PAGE * PAGE].append(row)
            if len(batch):
                lowest = int(batch["at"].min())
                first, held = lowest if first is None else min(first, lowest), held + len(batch)
            if held >= HELD_ROWS:
                self._store(new)
                new, held = defaultdict(list), 0
        self._store(new)
        if first is not None:
            self.handle.registerTimer((first // SLOT_US + 1) * SLOT_US // 1000)
        yield pd.DataFrame()

    def _store(self, new: dict[int, list[tuple]]) -> None:
        for page, rows in new.items():
            if self.waiting.containsKey((page,)):
                rows = [*zip(*self.waiting.getValue((page,)), strict=True), *rows]
            self.waiting.updateValue((page,), tuple(map(list, zip(*rows, strict=True))))

    def _take(self, pages: Iterable[int], until: int) -> dict[int, list[tuple]]:
        """The rows before ``until`` by slot; later ones stay."""
        slots = defaultdict(list)
        for page in pages:
            rows = list(zip(*self.waiting.getValue((page,)), strict=True))
            self.waiting.removeKey((page,))
            self._store({page: later} if (later := [row for row in rows if row[0] >= until]) else {})
            for row in rows:
                if row[0] < until:
                    slots[row[0] // SLOT_US].append(row)
        return slots

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        until = max(timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs()) * 1000 // SLOT_US * SLOT_US
        state, out = self.kept.get() if self.kept.exists() else None, []
        pages = sorted(page for page, in self.waiting.keys())
        passed = [page for page in pages if page * SLOT_US < until]
        for _, some in groupby(passed, lambda page: page // PAGE):
            for slot, rows in sorted(self._take(some, until).items()):
                state, found, _ = self.step(state and tuple(state), sorted(rows, key=lambda r: r[0]), (slot + 1) * SLOT_US)
                out += found
        state, found, due = self.step(state and tuple(state), [], until)
        if state is None:
            self.kept.clear()
        else:
            self.kept.update(state)
        # Come back for what the step waits for, and for the first rows that still wait.
        again = [] if due is None else [-(-due // SLOT_US) * SLOT_US]
        again += [page * SLOT_US for page in pages if (page + PAGE) * SLOT_US > until][:1]
        if again:
            self.handle.registerTimer(max(min(again), until + SLOT_US) // 1000)
        yield self.frame(key, out + found)

    def close(self) -> None:
        pass

    def schema(self) -> str:
        return f"{self._key_schema()}, {self.output}"

    def _key_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.keys)

    def frame(self, key: tuple, out: list[tuple]) -> pd.DataFrame:
        """Results as rows; columns named ``..._ts`` hold microseconds until here."""
        names = [part.split()[0] for part in self.schema().split(", ")]
        df = pd.DataFrame([(*key, *row) for row in out], columns=names)
        return df.assign(**{name: pd.to_datetime(df[name], unit="us", utc=True) for name in names if name.endswith("_ts")}) if out else pd.DataFrame()

    def stream(self, rows: DataFrame) -> DataFrame:
        """Results of a stream of rows with a watermark on ``ts``."""
        rows = rows.select(*self.keys, "ts", F.unix_micros("ts").alias("at"), *self.fields)
        return rows.groupBy(*self.keys).transformWithStateInPandas(self, self.schema(), "Append", "EventTime")

    def finish(self, spark: SparkSession, checkpoint: str, more: DataFrame | None = None) -> DataFrame:
        """The results that the stream has not given yet, as of the end of its
        input: from its stored state, and from rows in ``more`` that never reached it."""
        names, own = ["at", *self.fields], [f"key.{name}" for name in self.keys]
        try:
            operators = spark.read.format("state-metadata").load(checkpoint)
            number = operators.filter(F.col("operatorName").startswith("transformWithState")).first().operatorId
            of = lambda name: spark.read.format("statestore").option("operatorId", number).option("stateVarName", name).load(checkpoint)
            kept = of("kept").select(*own, "value.*")
            waiting = of("waiting").select(*own, F.inline(F.arrays_zip(*[F.col(f"user_map_value.{name}").alias(name) for name in names])))
        except AnalysisException:  # the stream has not run a single batch
            kept = spark.createDataFrame([], f"{self._key_schema()}, {self.state}")
            waiting = spark.createDataFrame([], ", ".join([self._key_schema(), *(f"{n} {k}" for n, k in {"at": "long", **self.fields}.items())]))
        if more is not None:
            waiting = waiting.unionByName(more.select(*self.keys, F.unix_micros("ts").alias("at"), *self.fields))

        def last_step(key: tuple, rows: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
            old = next((tuple(map(_plain, row)) for row in state.drop(columns=list(self.keys)).itertuples(index=False)), None)
            values = sorted(zip(*(rows[name].tolist() for name in names), strict=True), key=lambda r: r[0])
            return self.frame(key, self.step(old, values, None)[1])

        return waiting.groupBy(*self.keys).cogroup(kept.groupBy(*self.keys)).applyInPandas(last_step, self.schema())


@contextmanager
def typed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which typed state needs."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)
