"""Metric instruments built from event tables: counters, gauges, histograms
and in-flight gauges on a regular tick grid.

Events are first reduced to sparse per-(series, tick) increments with
partial aggregation.  A running frame over those sparse rows gives the
cumulative value, and each sparse row is then exploded over the ticks until
the next change, so the dense grid is produced without a cross join and the
per-series sort covers only ticks that changed, never the raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from meshlens.operators.series import MICROS, tick_ceil

DURATION_BOUNDS_MS = [5.0, 10.0, 25.0, 50.0, 100.0, 250.0, 500.0, 1000.0, 2500.0, 5000.0, float("inf")]


def event_tick(ts: Column, step_s: float) -> Column:
    """An event counts at the first tick at or after it (micros)."""
    return tick_ceil(F.unix_micros(ts), int(step_s * MICROS))


def last_tick(df: DataFrame, ts: str, step_s: float) -> Column:
    """Scalar: the tick of the newest event of the whole table."""
    return df.select(F.max(event_tick(F.col(ts), step_s)).alias("t")).scalar()


def fill_ticks(sparse: DataFrame, keys: Sequence[str], tick: str, step_s: float, end_tick: Column,
               values: Sequence[str]) -> DataFrame:
    """Carry each sparse row's values forward over every tick up to the next
    row of its series, or up to ``end_tick`` after the last row."""
    step = int(step_s * MICROS)
    w = Window.partitionBy(*keys).orderBy(tick)
    nxt = F.lead(tick).over(w)
    stop = F.coalesce(nxt - F.lit(step), end_tick)
    spread = sparse.select(*keys, *values, F.col(tick).alias("_from"), stop.alias("_to"))
    return (spread.filter(F.col("_from") <= F.col("_to"))
            .select(*keys, *values, F.explode(F.sequence("_from", "_to", F.lit(step))).alias(tick)))


def running(sparse: DataFrame, keys: Sequence[str], tick: str, sums: Sequence[str]) -> DataFrame:
    """Cumulative sums of increments along each series."""
    w = Window.partitionBy(*keys).orderBy(tick).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sparse.select(*keys, tick, *[F.sum(c).over(w).alias(c) for c in sums])


def counter(events: DataFrame, by: Sequence[str], step_s: float, amounts: dict[str, Column],
            ts: str = "ts") -> DataFrame:
    """Running totals per label set at every tick from its first event to
    the last tick of the table.  ``amounts`` maps output names to the
    increment of each event (``F.lit(1)`` counts events)."""
    end = last_tick(events, ts, step_s)
    inc = (events.withColumn("_tick", event_tick(F.col(ts), step_s))
           .groupBy(*by, "_tick").agg(*[F.sum(a).cast("double").alias(n) for n, a in amounts.items()]))
    cum = running(inc, by, "_tick", list(amounts))
    dense = fill_ticks(cum, by, "_tick", step_s, end, list(amounts))
    return dense.select(*by, F.timestamp_micros("_tick").alias("ts"), *amounts)


def gauge(events: DataFrame, by: Sequence[str], step_s: float, value: str, order: Sequence[str],
          ts: str = "ts") -> DataFrame:
    """Last recorded value per label set at every tick, carried forward.
    Within a tick the newest event by ``order`` wins; setting never adds."""
    end = last_tick(events, ts, step_s)
    last = (events.withColumn("_tick", event_tick(F.col(ts), step_s))
            .groupBy(*by, "_tick").agg(F.max_by(F.col(value), F.struct(*order)).alias(value)))
    dense = fill_ticks(last, by, "_tick", step_s, end, [value])
    return dense.select(*by, F.timestamp_micros("_tick").alias("ts"), value)


def histogram(events: DataFrame, by: Sequence[str], step_s: float, value: str,
              bounds: Sequence[float] = DURATION_BOUNDS_MS, ts: str = "ts") -> DataFrame:
    """Cumulative histogram series per label set: one ``bucket`` row per
    bound (inclusive; +Inf is always present), plus ``sum`` and ``count``,
    all emitted at every tick once the series exists."""
    bounds = sorted(set(bounds) | {float("inf")})
    names = [f"_b{i}" for i in range(len(bounds))]
    v = F.col(value)
    end = last_tick(events, ts, step_s)
    inc = (events.withColumn("_tick", event_tick(F.col(ts), step_s))
           .groupBy(*by, "_tick")
           .agg(*[F.count_if(v <= F.lit(b)).cast("double").alias(n) for n, b in zip(names, bounds)],
                F.sum(v).cast("double").alias("_sum"), F.count(v).cast("double").alias("_count")))
    cols = names + ["_sum", "_count"]
    dense = fill_ticks(running(inc, by, "_tick", cols), by, "_tick", step_s, end, cols)
    rows = [F.struct(F.lit("bucket").alias("metric"), F.lit(b).alias("le"), F.col(n).alias("value"))
            for n, b in zip(names, bounds)]
    rows += [F.struct(F.lit("sum").alias("metric"), F.lit(None).cast("double").alias("le"), F.col("_sum").alias("value")),
             F.struct(F.lit("count").alias("metric"), F.lit(None).cast("double").alias("le"),
                      F.col("_count").alias("value"))]
    return dense.select(*by, F.timestamp_micros("_tick").alias("ts"), F.inline(F.array(*rows)))


def in_flight(requests: DataFrame, by: Sequence[str], step_s: float, ts: str = "ts",
              duration_ms: str = "duration_ms") -> DataFrame:
    """Requests active (``[ts, ts + duration)``, a null duration is zero
    length) and started so far, per group at every tick from the group's
    first request to the newest request of the table.

    Each request is a +1 at its start tick and a -1 at the first tick at or
    after its end; running sums of those give both gauges."""
    step = int(step_s * MICROS)
    t0 = F.unix_micros(F.col(ts))
    dur_us = F.greatest(F.coalesce(F.col(duration_ms), F.lit(0.0)) * 1000.0, F.lit(0.0))
    start_tick = tick_ceil(t0, step)
    # first tick at or after the (fractional) end instant: no longer in flight there
    end_tick = (F.ceil((t0 + dur_us) / F.lit(float(step))) * F.lit(step)).cast("long")
    last = requests.select((F.floor(F.unix_micros(F.max(ts)) / F.lit(step)).cast("long") * step).alias("t")).scalar()
    ev = requests.select(*by, F.inline(F.array(
        F.struct(start_tick.alias("_tick"), F.lit(1).alias("_active"), F.lit(1).alias("_total")),
        F.struct(end_tick.alias("_tick"), F.lit(-1).alias("_active"), F.lit(0).alias("_total")))))
    inc = ev.groupBy(*by, "_tick").agg(F.sum("_active").alias("active"), F.sum("_total").alias("total"))
    cum = running(inc, by, "_tick", ["active", "total"]).filter(F.col("_tick") <= last)
    dense = fill_ticks(cum, by, "_tick", step_s, last, ["active", "total"])
    return dense.select(*by, F.timestamp_micros("_tick").alias("ts"),
                        F.col("active").cast("long").alias("active"), F.col("total").cast("long").alias("total"))
