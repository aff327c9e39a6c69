"""Operators over access-log request rows: attribute derivation, logging
filters, routing-rule matching, keyed lookup and error-burst debouncing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from meshlens.functions.labels import LABELS_TYPE
from meshlens.operators.ordered import carry_forward


def classify(requests: DataFrame, code: str = "response_code", method: str = "method",
             grpc_status: str = "grpc_status") -> DataFrame:
    """Response class (``2xx``..``5xx``, null otherwise), operation id
    (``getoperation`` for exact ``GET``) and gRPC status (``OK`` for 0)."""
    c = F.col(code)
    klass = F.lit(None).cast("string")
    for h in (5, 4, 3, 2):
        klass = F.when((c >= h * 100) & (c <= h * 100 + 99), F.lit(f"{h}xx")).otherwise(klass)
    return requests.select(
        "*", klass.alias("response_class"),
        F.when(F.col(method) == "GET", F.lit("getoperation")).alias("operation_id"),
        F.when(F.col(grpc_status) == 0, F.lit("OK")).alias("grpc_response_status"))


@dataclass(frozen=True)
class LogRule:
    """A logging rule: which side it applies to (``CLIENT`` keeps only
    source-reported rows, ``SERVER`` destination-reported, ``ANY`` both) and
    the rows it keeps.  A disabled rule keeps everything."""
    mode: str = "ANY"
    condition: Column | None = None
    enabled: bool = True


def filter_access_log(requests: DataFrame, rules: Sequence[LogRule], reporter: str = "reporter") -> DataFrame:
    """Keep the rows every enabled rule keeps."""
    out = requests
    for rule in rules:
        if not rule.enabled:
            continue
        if rule.mode == "CLIENT":
            out = out.filter(F.col(reporter) == "source")
        elif rule.mode == "SERVER":
            out = out.filter(F.col(reporter) == "destination")
        if rule.condition is not None:
            out = out.filter(rule.condition)
    return out


def match_rules(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Tag each request with the first matching routing rule (lowest
    priority, ties to lowest ``rule_id``) and its delay and abort status.

    A rule matches when its host equals the request's host and each of
    ``source_app``, ``uri_regex`` (whole path; a null path fails) and
    ``headers`` (every rule header present with an equal value) is null or
    holds.  The rules of a host form one ordered array, so a request meets
    them in a single join on host and takes the first that holds; it is never
    paired with each rule."""
    headers = F.map_entries(F.coalesce(F.from_json("headers", LABELS_TYPE), F.create_map().cast(LABELS_TYPE)))
    ordered = rules.groupBy("host").agg(F.array_sort(F.collect_list(F.struct(
        "priority", F.col("rule_id").cast("int").alias("rule_id"), "source_app", "uri_regex", headers.alias("headers"),
        F.col("delay_ms").cast("double").alias("delay_ms"), F.col("abort_status").cast("int").alias("abort_status")))).alias("_rules"))
    own = requests.withColumn("_headers", F.from_json("headers", LABELS_TYPE))

    def holds(rule: Column) -> Column:
        path = F.regexp_like(F.col("path"), F.concat(F.lit("^(?:"), rule["uri_regex"], F.lit(")\\z")))
        same = F.forall(rule["headers"], lambda h: F.coalesce(F.col("_headers")[h["key"]] == h["value"], F.lit(False)))
        return ((rule["source_app"].isNull() | F.coalesce(rule["source_app"] == F.col("source_app"), F.lit(False)))
                & (rule["uri_regex"].isNull() | F.coalesce(path, F.lit(False))) & same)

    tagged = own.join(ordered, "host", "left").withColumn("_rule", F.get(F.filter("_rules", holds), F.lit(0)))
    return tagged.select(*requests.columns, "_rule.rule_id", "_rule.delay_ms", "_rule.abort_status")


def lookup_by_index(df: DataFrame, extract: Callable[[], Sequence[Column]], keys: DataFrame,
                    key: str = "lookup_key") -> DataFrame:
    """Rows found by any of several keys derived from each row.

    Each row's distinct non-null keys are exploded and equi-joined with the
    lookup keys; a row found twice by one key appears once for it."""
    idx = df.select("*", F.explode(F.array_distinct(F.filter(F.array(*extract()), lambda x: x.isNotNull())))
                    .alias(key))
    return idx.join(keys.select(key).distinct(), key)


BLOCK_US = 3_600_000_000   # long stretches of events are split in blocks of an hour


def _exits(max_wait_us: int, reach_us: int):
    """For each event that may start the first burst of a block, the start that
    follows its bursts in the next block.  Neighbours with one exit are joined."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ts = np.sort(rows["ts_us"].to_numpy())
        end = (rows["block"].iloc[0] + 1) * BLOCK_US
        following = np.searchsorted(ts, ts + max_wait_us)
        out = np.full(len(ts) + 1, -1)  # -1: the stretch ends before
        for i in range(len(ts) - 1, -1, -1):
            out[i] = ts[i] if ts[i] >= end else out[following[i]]
        entry = ts < min(end, end - BLOCK_US + reach_us)
        entry[0] = True
        first, exits = ts[entry], out[:-1][entry]
        last = np.append(np.flatnonzero(np.diff(exits)), len(exits) - 1)
        return pd.DataFrame({"key": rows["key"].iloc[0], "session": rows["session"].iloc[0], "block": rows["block"].iloc[0],
                             "until": first[last], "exit": exits[last]})
    return run


def _chain(rows: pd.DataFrame) -> pd.DataFrame:
    """The first burst start of every block of one stretch."""
    blocks = {b: (g["until"].to_numpy(), g["exit"].to_numpy()) for b, g in rows.sort_values("until").groupby("block")}
    at, found = int(rows["session"].iloc[0]), []
    while at >= 0:
        block = at // BLOCK_US
        found.append((block, at))
        until, exits = blocks[block]
        at = int(exits[np.searchsorted(until, at)])
    return pd.DataFrame({"key": rows["key"].iloc[0], "session": rows["session"].iloc[0],
                         "block": [b for b, _ in found], "entry": [e for _, e in found]})


def _bursts(quiet_us: int, max_wait_us: int):
    """The bursts that start in one block, from its first start on."""
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts_us")
        ts, at, end = rows["ts_us"].to_numpy(), rows["entry"].iloc[0], (rows["block"].iloc[0] + 1) * BLOCK_US
        found, i = [], int(np.searchsorted(ts, at))
        while i < len(ts) and ts[i] < end:
            j = int(np.searchsorted(ts, ts[i] + max_wait_us))
            items = sorted(set().union(*rows["items"].iloc[i:j]))
            found.append((ts[i], min(ts[j - 1] + quiet_us, ts[i] + max_wait_us), ",".join(items), int(rows["n"].iloc[i:j].sum())))
            i = j
        return pd.DataFrame(found, columns=["start_us", "emit_us", "sources", "n_events"]).assign(key=rows["key"].iloc[0])
    return split


def debounce(events: DataFrame, key: str, ts: str, item: str, tiebreak: str,
             quiet_s: float = 10, max_wait_s: float = 60) -> DataFrame:
    """Merge bursts of events per key: an event joins the open burst when it
    is less than ``quiet`` after the previous event and less than
    ``max_wait`` after the burst's start.  A burst is emitted at
    ``min(last + quiet, start + max_wait)`` with its distinct items (sorted
    by code point, joined by ',') and event count.

    Events at one instant always share a burst, so they are first combined
    per (key, instant) with map-side aggregation.  Quiet gaps are found with
    the blocked look-back of ``carry_forward`` (one-minute blocks), never a
    window over a whole key.  A stretch between quiet gaps shorter than
    ``max_wait`` is one burst and is summarised by a grouped aggregate.
    Longer stretches are cut into hours: each hour tells where every possible
    first burst start leads in the next, a short chain of those answers gives
    the real ones, and all hours are then split in parallel.  ``tiebreak``
    orders events of one instant, which cannot change the result."""
    del tiebreak
    per_ts = (events.select(F.col(key).alias("key"), F.unix_micros(F.col(ts)).alias("ts_us"), F.col(item).alias("item"))
              .groupBy("key", "ts_us")
              .agg(F.collect_set("item").alias("items"), F.count(F.lit(1)).alias("n")))
    block = 60_000_000
    prev = carry_forward(per_ts, ["key"], "ts_us", F.col("ts_us"), "_prev", inclusive=False, block=block)
    new = F.col("_prev").isNull() | (F.col("ts_us") - F.col("_prev") >= int(quiet_s * 1_000_000))
    sess = carry_forward(prev.withColumn("_new", new), ["key"], "ts_us",
                         F.when(F.col("_new"), F.col("ts_us")), "_session", block=block)
    quiet_us, max_wait_us = int(quiet_s * 1_000_000), int(max_wait_s * 1_000_000)
    sess = sess.select("key", "_session", "ts_us", "items", "n")
    spans = sess.groupBy("key", "_session").agg(F.max("ts_us").alias("_last"))
    # A stretch between quiet gaps that is shorter than max_wait is one
    # burst; only longer stretches need the ordered step.
    short = (sess.join(spans.filter(F.col("_last") - F.col("_session") < max_wait_us), ["key", "_session"])
             .groupBy("key", "_session", "_last")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("_items"),
                  F.sum("n").alias("n_events"))
             .select("key", F.col("_session").alias("start_us"),
                     F.least(F.col("_last") + quiet_us, F.col("_session") + max_wait_us).alias("emit_us"),
                     F.array_join("_items", ",").alias("sources"), "n_events"))
    long_ = sess.join(spans.filter(F.col("_last") - F.col("_session") >= max_wait_us), ["key", "_session"]).drop("_last")
    # A burst may reach into the next hour, and the next one starts less than a
    # quiet gap after it, so each hour also sees the first events that follow.
    reach_us = max_wait_us + quiet_us
    hour = F.floor(F.col("ts_us") / BLOCK_US).cast("long")
    reached = F.floor((F.col("ts_us") - reach_us) / BLOCK_US).cast("long")
    starts_in = F.array_distinct(F.array(hour, F.greatest(reached, F.floor(F.col("_session") / BLOCK_US).cast("long"))))
    long_ = long_.withColumn("block", F.explode(starts_in)).withColumnRenamed("_session", "session")
    part = ["key", "session", "block"]
    exits = long_.select(*part, "ts_us").groupBy(*part).applyInPandas(_exits(max_wait_us, reach_us), "key string, session long, block long, until long, exit long")
    entries = exits.groupBy("key", "session").applyInPandas(_chain, "key string, session long, block long, entry long")
    long_ = long_.join(entries, part).groupBy(*part).applyInPandas(
        _bursts(quiet_us, max_wait_us), "key string, start_us long, emit_us long, sources string, n_events long")
    out = short.unionByName(long_)
    return out.select(F.col("key").alias(key), F.timestamp_micros("start_us").alias("start_ts"),
                      F.timestamp_micros("emit_us").alias("emit_ts"), "sources", "n_events")
