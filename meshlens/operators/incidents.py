"""From anomaly flags to incidents, and incidents against known fault drills.

A member series' score is ``max(0, previous + d)`` with ``d = +up`` for an
anomaly, ``-down`` for a normal point and 0 for a missing or null one.  With
``S`` the running sum of ``d`` this equals ``S - least(0, running_min(S))``,
so the whole score is two running window aggregates, no per-row Python.  A
group is in an incident while its members' scores total at least the
threshold: severity 1 when two or more members are positive, else 2.  An
episode is a maximal run of consecutive ticks at one severity.

The windows are keyed by (group, member) and then by group; their length is
the number of ticks in the period, which depends on time span and step, not
on the volume of requests behind the flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def member_scores(scored: DataFrame, groups: DataFrame, step_s: int = 15, up: int = 1,
                  down: int = 2) -> DataFrame:
    """Per group, member and tick (every ``step`` from the group's first to
    last scored tick): ``d`` and the running ``score``.

    ``scored`` has ``series_key``, ``ts``, ``is_anomaly``; ``groups`` has
    ``group_id``, ``series_key`` (one row per member)."""
    flags = scored.select("series_key", "ts", "is_anomaly").join(groups, "series_key")
    span = flags.groupBy("group_id").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    step = F.expr(f"INTERVAL {int(step_s)} SECONDS")
    spine = (groups.join(span, "group_id")
             .select("group_id", "series_key", F.explode(F.sequence("_first", "_last", step)).alias("ts")))
    j = spine.join(flags, ["group_id", "series_key", "ts"], "left")
    flag = F.col("is_anomaly")
    d = F.when(flag, F.lit(up)).when(~flag, F.lit(-down)).otherwise(F.lit(0))
    w = Window.partitionBy("group_id", "series_key").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    s = j.select("group_id", "series_key", "ts", d.alias("d")).withColumn("_s", F.sum("d").over(w))
    return s.withColumn("score", (F.col("_s") - F.least(F.lit(0), F.min("_s").over(w))).cast("long")).drop("_s")


def group_severity(scores: DataFrame, threshold: int | Column = 5) -> DataFrame:
    """Per group and tick: ``total`` score, positive members and
    ``severity`` (null outside an incident)."""
    g = scores.groupBy("group_id", "ts").agg(F.sum("score").alias("total"),
                                             F.count(F.when(F.col("score") > 0, 1)).alias("n_positive"))
    sev = F.when(F.col("total") >= threshold, F.when(F.col("n_positive") >= 2, 1).otherwise(2))
    return g.withColumn("severity", sev.cast("int"))


def episodes(ticks: DataFrame) -> DataFrame:
    """Maximal runs of consecutive ticks at one severity, with first and
    last tick and the peak total score."""
    w = Window.partitionBy("group_id").orderBy("ts")
    prev = F.lag("severity").over(w)
    new = F.when(F.col("severity").isNotNull() & (prev.isNull() | (prev != F.col("severity"))), 1).otherwise(0)
    runs = ticks.withColumn("_new", new).withColumn(
        "_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.filter(F.col("severity").isNotNull())
            .groupBy("group_id", "_episode")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.first("severity").alias("severity"), F.max("total").cast("long").alias("peak_score"))
            .select("group_id", "start_ts", "end_ts", "severity", "peak_score"))


def detect_incidents(scored: DataFrame, groups: DataFrame, step_s: int = 15, up: int = 1, down: int = 2,
                     threshold: int | Column = 5) -> DataFrame:
    """Incident episodes per group from member anomaly flags.  A column as
    ``threshold`` is read from ``group_id``."""
    return episodes(group_severity(member_scores(scored, groups, step_s, up, down), threshold))


def drill_scorecard(drills: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per drill: detected, first matching start, lag in seconds, best
    (smallest) severity, whether it is the expected one, matching count.
    An episode matches a drill of its group whose period it overlaps, ends
    included; every drill gets a row."""
    d = drills.select("fault_id", "destination_app", F.col("start_ts").alias("d_start"),
                      F.col("end_ts").alias("d_end"), F.col("expected_severity").cast("int").alias("expected"))
    i = incidents.select("group_id", F.col("start_ts").alias("i_start"), F.col("end_ts").alias("i_end"), "severity")
    cond = (i["group_id"] == d["destination_app"]) & (i["i_start"] <= d["d_end"]) & (i["i_end"] >= d["d_start"])
    j = d.join(i, cond, "left")
    g = j.groupBy("fault_id", "d_start", "expected").agg(
        F.count("i_start").alias("n_episodes"), F.min("i_start").alias("first_ts"),
        F.min("severity").alias("best_severity"))
    lag = (F.unix_micros("first_ts") - F.unix_micros("d_start")) / F.lit(1e6)
    return g.select(F.col("fault_id").cast("int").alias("fault_id"), (F.col("n_episodes") > 0).alias("detected"),
                    "first_ts", lag.alias("lag_s"), F.col("best_severity").cast("int").alias("best_severity"),
                    (F.col("best_severity") == F.col("expected")).alias("as_expected"),
                    F.col("n_episodes").cast("long").alias("n_episodes"))


def false_alarms(drills: DataFrame, incidents: DataFrame) -> DataFrame:
    """Episodes that overlap no drill of their group."""
    d = drills.select("destination_app", F.col("start_ts").alias("d_start"), F.col("end_ts").alias("d_end"))
    cond = ((incidents["group_id"] == d["destination_app"]) & (incidents["start_ts"] <= d["d_end"])
            & (incidents["end_ts"] >= d["d_start"]))
    return incidents.join(d, cond, "left_anti")
