"""Sidecar log lines (tab-separated text or JSON) to timestamped entries.

Line order matters twice: a line starting with white space continues the
entry above it, and an entry equal to the previous entry of its file is a
repeat.  Both look-backs use ``carry_forward``, which splits files into
blocks of line ids, so a huge file never has to be sorted in one task.
Continuation lines are attached to their entry by a grouped aggregate keyed
by (file, entry line).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from meshlens.operators.ordered import carry_forward

JSON_SCHEMA = "level: string, time: string, scope: string, msg: string"
TEXT_RE = r"(?s)^([^\t]*)\t([^\t]*)\t([^\t]*)\t(.*)\z"
TIME_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+Z\z"


def parse_time(text) -> F.Column:
    """ISO-8601 time with fractional seconds and zone ``Z``; anything else,
    or an impossible date, gives null."""
    return F.when(text.rlike(TIME_RE), text.try_cast("timestamp"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every non-empty line: ``kind`` is ``entry``,
    ``continuation`` or ``reject`` (with ``reason``)."""
    line = F.col("line")
    is_json = line.startswith("{")
    # Read as the only element of an array, so that text after the object makes it malformed.
    objects = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<struct<{JSON_SCHEMA}>>")
    j = F.when(F.size(objects) == 1, objects[0])
    text_ok = line.rlike(TEXT_RE)
    time_text = F.when(is_json, j["time"]).otherwise(F.regexp_extract(line, TEXT_RE, 1))
    p = lines.filter(line != "").select(
        "line_id", "file", "line", line.rlike(r"^\s").alias("_cont"), is_json.alias("_json"),
        F.when(is_json, j).alias("_j"), text_ok.alias("_text_ok"), parse_time(time_text).alias("ts"),
        F.lower(F.when(is_json, j["level"]).otherwise(F.regexp_extract(line, TEXT_RE, 2))).alias("level"),
        F.when(is_json, j["scope"]).otherwise(F.regexp_extract(line, TEXT_RE, 3)).alias("scope"),
        F.when(is_json, j["msg"]).otherwise(F.regexp_extract(line, TEXT_RE, 4)).alias("message"))
    json_bad = F.col("_j").isNull() | F.col("_j.level").isNull() | F.col("_j.scope").isNull() | \
        F.col("_j.msg").isNull() | F.col("_j.time").isNull()
    reason = (F.when(F.col("_cont"), F.lit(None))
              .when(F.col("_json") & json_bad, F.lit("malformed json"))
              .when(~F.col("_json") & ~F.col("_text_ok"), F.lit("not a log line"))
              .when(F.col("ts").isNull(), F.lit("bad time")))
    kind = (F.when(F.col("_cont"), F.lit("continuation"))
            .when(reason.isNull(), F.lit("entry")).otherwise(F.lit("reject")))
    return p.select("line_id", "file", "line", kind.alias("kind"), reason.alias("reason"),
                    "ts", "level", "scope", "message")


def assemble_entries(lines: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """``(entries, rejects)``.  Entries: ``entry_id, file, ts, level, scope,
    message`` with continuation lines appended after newlines and repeats
    of the previous entry of the file dropped.  Rejects: ``line_id, file,
    line, reason``.  ``keep`` may store the parsed lines, which both results read."""
    p = parse_lines(lines)
    head = F.when(F.col("kind") != "continuation",
                  F.struct(F.col("line_id").alias("id"), (F.col("kind") == "entry").alias("is_entry")))
    p = keep(carry_forward(p, ["file"], "line_id", head, "_head"))
    cont = p.filter(F.col("kind") == "continuation")
    cont_ok = cont.filter(F.coalesce(F.col("_head.is_entry"), F.lit(False)))
    cont_bad = cont.filter(~F.coalesce(F.col("_head.is_entry"), F.lit(False))).select(
        "line_id", "file", "line", F.lit("continuation without entry").alias("reason"))
    tails = (cont_ok.groupBy("file", F.col("_head.id").alias("line_id"))
             .agg(F.array_sort(F.collect_list(F.struct("line_id", "line"))).alias("_tail")))
    entries = p.filter(F.col("kind") == "entry").join(tails, ["file", "line_id"], "left")
    message = F.when(F.col("_tail").isNull(), F.col("message")).otherwise(
        F.concat_ws("\n", F.col("message"), F.array_join(F.transform("_tail", lambda t: t["line"]), "\n")))
    entries = entries.select(F.col("line_id").alias("entry_id"), "file", "ts", "level", "scope",
                             message.alias("message"))
    ident = F.struct("ts", "level", "scope", "message")
    entries = carry_forward(entries, ["file"], "entry_id", ident, "_prev", inclusive=False)
    entries = entries.filter(~F.col("_prev").eqNullSafe(ident)).select(
        "entry_id", "file", "ts", "level", "scope", "message")
    rejects = p.filter(F.col("kind") == "reject").select("line_id", "file", "line", "reason").unionByName(cont_bad)
    return entries, rejects
