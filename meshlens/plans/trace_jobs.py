"""Jobs over distributed-trace spans."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from meshlens.operators.series import exact_quantiles
from meshlens.session import checkpoint_root
from meshlens.sources.tables import once, read_table


def spans(spark: SparkSession, root: str) -> DataFrame:
    """Spans with exact repeats removed (rows equal in span_id are copies)."""
    return once(read_table(spark, root, "trace_spans"), ["span_id"])


def link_spans(spark: SparkSession, root: str) -> DataFrame:
    """Each span with its parent's service and name, its child count, and
    whether it names a parent that does not exist in its trace."""
    s = spans(spark, root).select("trace_id", "span_id", "parent_span_id", "service", "name")
    parents = s.select("trace_id", F.col("span_id").alias("parent_span_id"),
                       F.col("service").alias("parent_service"), F.col("name").alias("parent_name"),
                       F.lit(True).alias("_found"))
    children = (s.filter(F.col("parent_span_id").isNotNull())
                .groupBy("trace_id", F.col("parent_span_id").alias("span_id"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    j = s.join(parents, ["trace_id", "parent_span_id"], "left").join(children, ["trace_id", "span_id"], "left")
    return j.select("span_id", "trace_id", "parent_service", "parent_name",
                    (F.col("parent_span_id").isNotNull() & F.col("_found").isNull()).alias("orphan"),
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"))


def service_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which service calls which, per UTC day: calls, errors, traces and total
    time of the called spans.  Steps inside one service are no calls."""
    s = spans(spark, root).select("trace_id", "span_id", "parent_span_id", "service", "ts", "status", "duration_us")
    parents = s.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("service").alias("caller"))
    calls = s.join(parents, ["trace_id", "parent_span_id"]).filter(F.col("caller") != F.col("service"))
    return calls.groupBy(F.to_date("ts").alias("day"), "caller", F.col("service").alias("callee")).agg(
        F.count("*").alias("calls"), F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.count_distinct("trace_id").alias("traces"), F.sum("duration_us").alias("total_us"))


def _critical_path(spans_of_trace: list) -> list[tuple]:
    """(position, span_id, service, name, exclusive_us, duration_us) along the children whose
    subtrees end last.  Spans are (start, span_id, parent, duration, service, name)."""
    children: dict = {}
    for s in spans_of_trace:
        children.setdefault(s[2], []).append(s)
    if not children.get(None):
        return []
    root = min(children[None], key=lambda s: s[:2])
    order, ends = [root], {}
    for s in order:
        order += children.get(s[1], [])
    for s in reversed(order):
        ends[s[1]] = max([s[0] + s[3], *(ends[c[1]] for c in children.get(s[1], []))])
    path, at = [], root
    while at:
        start, end = at[0], at[0] + at[3]
        free, reached = 0, start
        for c in sorted(children.get(at[1], [])):
            free += max(0, min(c[0], end) - reached)
            reached = max(reached, min(c[0] + c[3], end))
        path.append((len(path), at[1], at[4], at[5], free + max(0, end - reached), at[3]))
        at = min(children.get(at[1], []), key=lambda c: (-ends[c[1]], c[1]), default=None)
    return path


def critical_paths(spark: SparkSession, root: str) -> DataFrame:
    """Per trace, the chain of spans from the root that determines when the
    trace ends, with the time in which no child of the span was running."""
    return _path_spans(spark, root).drop("duration_us")


def _path_spans(spark: SparkSession, root: str) -> DataFrame:
    """The spans of all critical paths.

    A trace is one request, so its spans fit in one row; a batch of traces is
    walked at a time."""
    s = spans(spark, root)
    one = F.struct(F.unix_micros("ts").alias("start"), "span_id", "parent_span_id", "duration_us", "service", "name")
    traces = s.groupBy("trace_id").agg(F.collect_list(one).alias("spans"))

    def walk(batches):
        for batch in batches:
            rows = [(trace, *step) for trace, own in zip(batch["trace_id"], batch["spans"], strict=True)
                    for step in _critical_path([tuple(x.values()) for x in own])]
            yield pd.DataFrame(rows, columns=["trace_id", "position", "span_id", "service", "name", "exclusive_us", "duration_us"])

    return traces.mapInPandas(walk, "trace_id string, position int, span_id string, service string, name string, exclusive_us long, duration_us long")


def slow_trace_causes(spark: SparkSession, root: str) -> DataFrame:
    """For each entry operation, the mean time that its slowest traces (beyond the
    0.95 quantile of the root's duration) and its other traces spend in each
    operation on their critical path."""
    checkpoint_root(spark)
    path = _path_spans(spark, root).checkpoint()
    entry = ["entry_service", "entry_name"]
    roots = path.filter("position = 0").select("trace_id", F.col("service").alias("entry_service"), F.col("name").alias("entry_name"), "duration_us")
    limits = exact_quantiles(roots, entry, "duration_us", {"limit": 0.95}).drop("n")
    roots = roots.join(limits, entry).withColumn("slow", F.col("duration_us") > F.col("limit"))
    sizes = roots.groupBy(*entry).agg(F.count_if("slow").alias("slow_traces"), F.count_if(~F.col("slow")).alias("others")).filter("slow_traces > 0")
    spent = lambda slow: F.coalesce(F.sum(F.when(F.col("slow") == slow, F.col("exclusive_us"))), F.lit(0))
    times = path.select("trace_id", "service", "name", "exclusive_us").join(roots.select("trace_id", *entry, "slow"), "trace_id")
    times = times.groupBy(*entry, "service", "name").agg(spent(True).alias("_slow"), spent(False).alias("_others")).join(sizes, entry)
    return times.withColumns({"slow_us": F.col("_slow") / F.col("slow_traces"), "normal_us": F.try_divide("_others", "others")}).select(
        *entry, "service", "name", "slow_traces", "slow_us", "normal_us", (F.col("slow_us") - F.col("normal_us")).alias("extra_us"))


def recent_traces(spark: SparkSession, root: str, span_name: str = "shippingservice.GetQuote",
                  limit: int = 20) -> DataFrame:
    """The newest traces (by first span start, ties by id) that contain a
    span with the given name.  The limit is the report's purpose: Spark keeps
    a per-partition top-k, so no full sort happens."""
    t = spans(spark, root).groupBy("trace_id").agg(
        F.min("ts").alias("start_ts"), F.count_distinct("span_id").alias("n_spans"),
        F.bool_or(F.col("name") == span_name).alias("_has"))
    top = t.filter("_has").orderBy(F.col("start_ts").desc(), F.col("trace_id").asc()).limit(limit)
    ranked = top.withColumn("rank_no", F.row_number().over(
        Window.orderBy(F.col("start_ts").desc(), F.col("trace_id").asc())).cast("int"))
    return ranked.select("rank_no", "trace_id", "start_ts", "n_spans")


def keep_trace(trace_id, percent: float) -> F.Column:
    """Deterministic whole-trace sampling: the first 8 hex digits of the MD5
    of the id, as an unsigned number, modulo 10000, below ``percent * 100``."""
    h = F.conv(F.substring(F.md5(trace_id), 1, 8), 16, 10).cast("long")
    return (h % 10000) < int(round(percent * 100))


def sample_traces(spark: SparkSession, root: str, percent: float = 54.54) -> DataFrame:
    """Every span of the traces kept by id-based sampling."""
    s = spans(spark, root)
    return s.filter(keep_trace(F.col("trace_id"), percent)).select("trace_id", "span_id", "service", "name", "ts")


def span_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Each span's start and end as offsets (µs) from its trace's first span."""
    s = spans(spark, root)
    # A grouped minimum (combined map-side) joined back by trace, rather than
    # a window over each trace: a very large trace never sits in one task.
    origin = s.groupBy("trace_id").agg(F.min("ts").alias("_origin"))
    off = F.unix_micros("ts") - F.unix_micros("_origin")
    return (s.join(origin, "trace_id").select("span_id", "trace_id", off.alias("offset_us"), "duration_us")
            .select("span_id", "trace_id", "offset_us",
                    (F.col("offset_us") + F.col("duration_us")).alias("end_offset_us")))


# Reference SQL (DuckDB over the raw tables) for the span jobs.
LINK_SPANS_SQL = """
WITH s AS (SELECT DISTINCT * FROM trace_spans)
SELECT c.span_id, c.trace_id, p.service AS parent_service, p.name AS parent_name,
  (c.parent_span_id IS NOT NULL AND p.span_id IS NULL) AS orphan,
  (SELECT count(*) FROM s k WHERE k.trace_id = c.trace_id AND k.parent_span_id = c.span_id) AS n_children
FROM s c LEFT JOIN s p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
"""

ELAPSED_SQL = """
WITH s AS (SELECT DISTINCT * FROM trace_spans)
SELECT span_id, trace_id, epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY trace_id) AS offset_us,
       epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY trace_id) + duration_us AS end_offset_us
FROM s
"""

RECENT_TRACES_SQL = """
WITH s AS (SELECT DISTINCT * FROM trace_spans),
t AS (SELECT trace_id, min(ts) AS start_ts, count(DISTINCT span_id) AS n_spans FROM s GROUP BY trace_id
      HAVING bool_or(name = 'shippingservice.GetQuote'))
SELECT CAST(row_number() OVER (ORDER BY start_ts DESC, trace_id) AS INTEGER) AS rank_no, trace_id, start_ts, n_spans
FROM t ORDER BY start_ts DESC, trace_id LIMIT 20
"""

SAMPLE_TRACES_SQL = """
SELECT DISTINCT trace_id, span_id, service, name, ts FROM trace_spans
WHERE CAST(('0x' || substr(md5(trace_id), 1, 8)) AS UBIGINT) % 10000 < 5454
"""

DEPENDENCIES_SQL = """
WITH s AS (SELECT DISTINCT ON (span_id) * FROM trace_spans)
SELECT CAST(c.ts AS DATE) AS day, p.service AS caller, c.service AS callee, count(*) AS calls,
       count(*) FILTER (c.status = 'ERROR') AS errors, count(DISTINCT c.trace_id) AS traces,
       CAST(sum(c.duration_us) AS BIGINT) AS total_us
FROM s c JOIN s p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id AND p.service <> c.service
GROUP BY ALL
"""
