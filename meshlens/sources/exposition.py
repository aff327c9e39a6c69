"""Metric exposition text (scrape responses) to samples.

A body is split into lines with ``posexplode`` (no shuffle; each response is
handled where it is read).  A sample line is ``name``, an optional
``{label="value",...}`` block, a value and an optional integer timestamp in
milliseconds.  The line and label grammars are anchored regular
expressions evaluated by the JVM; label pairs come out of
``regexp_extract_all`` as two aligned arrays.  Repeated parts are possessive
(``*+``), so the JVM matches them in a loop and a label value may be of any length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from meshlens.functions.labels import labels_json, millis_to_ts, parse_number

_NAME = r"[a-zA-Z_:][a-zA-Z0-9_:]*"
_QUOTED = r'"[^"\\]*+(?:\\(?s:.)[^"\\]*+)*+"'
_PAIR = r"\s*([a-zA-Z_][a-zA-Z0-9_]*)\s*=\s*(" + _QUOTED + r")\s*"
# name, label block (without braces), value, timestamp
LINE_RE = (r"^(" + _NAME + r")(?:\{((?:[^\"}]++|" + _QUOTED + r")*+)\}[ \t]*|[ \t]+)(\S+)(?:[ \t]+(-?[0-9]+))?[ \t]*\z")
LABEL_BLOCK_RE = r"^(?:" + _PAIR + r"(?:," + _PAIR + r")*+,?\s*)?\z"
PAIR_RE = r"([a-zA-Z_][a-zA-Z0-9_]*)\s*=\s*(" + _QUOTED + r")"

UP_METRIC = "up"


def unescape_label_value(quoted: Column) -> Column:
    """Strip the quotes and decode ``\\\\``, ``\\"`` and ``\\n``; other text is kept
    as is.  The text is decoded between its escaped backslashes, so ``\\\\n`` stays a
    backslash followed by ``n``."""
    parts = F.split(F.substr(quoted, F.lit(2), F.length(quoted) - 2), r"\\\\", -1)
    decode = lambda part: F.replace(F.replace(part, F.lit('\\"'), F.lit('"')), F.lit("\\n"), F.lit("\n"))
    return F.array_join(F.transform(parts, decode), "\\")


def body_lines(pages: DataFrame, body: str = "body") -> DataFrame:
    """One row per body line with its 1-based ``line_no`` and ``text``
    (a trailing carriage return removed)."""
    return (pages.select("*", F.posexplode(F.split(F.col(body), "\n")).alias("_pos", "_text"))
            .withColumn("line_no", (F.col("_pos") + 1).cast("int"))
            .withColumn("text", F.regexp_replace("_text", r"\r\z", ""))
            .drop("_pos", "_text", body))


def parse_sample_lines(lines: DataFrame, text: str = "text") -> DataFrame:
    """Parse candidate sample lines.  Adds ``metric``, ``label_names``,
    ``label_values`` (decoded), ``value``, ``ts_ms`` and ``reject_reason``
    (null when the line is a valid sample)."""
    t = F.col(text)
    ok_line = t.rlike(LINE_RE)
    block = F.regexp_extract(t, LINE_RE, 2)
    names = F.regexp_extract_all(block, F.lit(PAIR_RE), 1)
    quoted = F.regexp_extract_all(block, F.lit(PAIR_RE), 2)
    p = lines.select(
        "*", ok_line.alias("_ok"), F.regexp_extract(t, LINE_RE, 1).alias("metric"),
        block.rlike(LABEL_BLOCK_RE).alias("_ok_labels"), names.alias("label_names"),
        F.transform(quoted, unescape_label_value).alias("label_values"),
        parse_number(F.regexp_extract(t, LINE_RE, 3)).alias("value"),
        F.when(F.regexp_extract(t, LINE_RE, 4) != "", F.regexp_extract(t, LINE_RE, 4).try_cast("long"))
        .alias("ts_ms"))
    reason = (F.when(~F.col("_ok"), F.lit("not a sample line"))
              .when(~F.col("_ok_labels"), F.lit("malformed labels"))
              .when(F.size(F.array_distinct("label_names")) != F.size("label_names"), F.lit("repeated label name"))
              .when(F.col("value").isNull(), F.lit("bad value"))
              .when((F.regexp_extract(t, LINE_RE, 4) != "") & millis_to_ts(F.col("ts_ms")).isNull(),
                    F.lit("bad timestamp")))
    return p.withColumn("reject_reason", reason).drop("_ok", "_ok_labels")


def scrape_samples_from_pages(pages: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[DataFrame, DataFrame]:
    """Samples and rejected lines of archived scrapes.

    Every scrape gives an ``up`` sample (line 0: 1 for status 200, else 0).
    Bodies of successful scrapes give one sample per valid line; labels with
    empty values are dropped, and ``job`` / ``instance`` are set from the
    scrape, replacing the line's own.  ``labels`` is canonical JSON text.
    Returns ``(samples, rejects)``; samples have ``scrape_id, line_no,
    metric, labels, ts, value``; rejects ``scrape_id, line_no, text,
    reason``.  ``keep`` may store the parsed lines, which both results read."""
    up_labels = labels_json(F.map_from_arrays(F.array(F.lit("instance"), F.lit("job")),
                                              F.array(F.col("target"), F.col("job"))))
    up = pages.select("scrape_id", F.lit(0).alias("line_no"), F.lit(UP_METRIC).alias("metric"),
                      up_labels.alias("labels"), F.col("scraped_at").alias("ts"),
                      F.when(F.col("status_code") == 200, 1.0).otherwise(0.0).alias("value"))
    ok_pages = pages.filter(F.col("status_code") == 200).select("scrape_id", "job", "target", "scraped_at", "body")
    lines = body_lines(ok_pages)
    candidates = lines.filter((F.col("text") != "") & ~F.col("text").startswith("#"))
    parsed = keep(parse_sample_lines(candidates))
    good = parsed.filter(F.col("reject_reason").isNull())
    pairs = F.arrays_zip(F.col("label_names").alias("k"), F.col("label_values").alias("v"))
    kept = F.filter(pairs, lambda e: (e["v"] != "") & ~e["k"].isin("job", "instance"))
    entries = F.array_union(
        F.transform(kept, lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value"))),
        F.array(F.struct(F.lit("instance").alias("key"), F.col("target").alias("value")),
                F.struct(F.lit("job").alias("key"), F.col("job").alias("value"))))
    lmap = F.map_from_entries(entries)
    ts = F.coalesce(millis_to_ts(F.col("ts_ms")), F.col("scraped_at"))
    samples = good.select("scrape_id", "line_no", "metric", labels_json(lmap).alias("labels"),
                          ts.alias("ts"), "value")
    rejects = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "scrape_id", "line_no", "text", F.col("reject_reason").alias("reason"))
    return up.unionByName(samples), rejects
