"""Column functions for label sets and series identity.

A series is a metric name plus a set of string labels.  Labels are stored as a
JSON object of text values; inside a job they are a ``map<string,string>``.
Maps cannot be join or distinct keys in Spark, so every series also carries a
canonical text identity, ``series_key``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import MapType, StringType

LABELS_TYPE = MapType(StringType(), StringType())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_labels(labels_json) -> Column:
    """JSON object text to ``map<string,string>`` (escapes decoded)."""
    return F.from_json(_col(labels_json), LABELS_TYPE)


def escape_label_value(value) -> Column:
    """Escape a label value for exposition text: backslash, quote, newline."""
    v = F.replace(_col(value), F.lit("\\"), F.lit("\\\\"))
    v = F.replace(v, F.lit('"'), F.lit('\\"'))
    return F.replace(v, F.lit("\n"), F.lit("\\n"))


def series_key(metric, labels_map) -> Column:
    """Canonical ``name{k="v",...}`` text: labels sorted by name in code-point
    order (Spark compares strings as UTF-8 bytes, which is code-point order),
    values escaped.  A series without labels is ``name{}``."""
    entries = F.array_sort(F.map_entries(F.coalesce(_col(labels_map), F.create_map().cast(LABELS_TYPE))))
    parts = F.transform(
        entries,
        lambda e: F.concat(e["key"], F.lit('="'), escape_label_value(e["value"]), F.lit('"')))
    return F.concat(_col(metric), F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def labels_json(labels_map) -> Column:
    """Canonical JSON object text of a label map: keys in code-point order and
    no white space outside names and values."""
    ordered = F.map_from_entries(F.array_sort(F.map_entries(_col(labels_map))))
    return F.to_json(ordered)


def label(labels_map, name: str, default: str | None = "") -> Column:
    """Value of one label; a missing label reads as ``default`` ('' as in
    selector semantics)."""
    v = _col(labels_map)[name]
    return v if default is None else F.coalesce(v, F.lit(default))


def parse_number(text) -> Column:
    """Metric value text to double: decimals, exponents, NaN, +Inf, -Inf.
    Anything else gives null."""
    t = F.trim(_col(text))
    lowered = F.lower(t)
    return (F.when(lowered.isin("nan"), F.lit(float("nan")))
            .when(lowered.isin("+inf", "inf"), F.lit(float("inf")))
            .when(lowered == "-inf", F.lit(float("-inf")))
            .when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), t.try_cast("double")))


def format_number(value) -> Column:
    """Double to text that reads back to the same double, with NaN, +Inf and
    -Inf spelled as exposition text spells them."""
    v = _col(value)
    return (F.when(F.isnan(v), F.lit("NaN"))
            .when(v == float("inf"), F.lit("+Inf"))
            .when(v == float("-inf"), F.lit("-Inf"))
            .otherwise(v.cast("string")))


def glob_regex(pattern: str) -> str:
    """Whole-value regex for a shell glob: ``*`` any run, ``?`` one character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
    return "^(?s:" + "".join(out) + r")\z"


def full_match(value, regex: str) -> Column:
    """True when the whole value matches ``regex`` (an anchored ``rlike``)."""
    return _col(value).rlike("^(?:" + regex + r")\z")


def is_finite(value) -> Column:
    """Not null, not NaN and not infinite."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))


def with_label_map(df, labels_col: str = "labels", out: str = "lmap"):
    """Add the parsed label map as ``out``, parsed once per row.

    The map leaves through a one-row generator, so filters on label values
    placed later are not inlined back into repeated JSON parses."""
    return df.select("*", F.inline(F.array(F.struct(parse_labels(labels_col).alias(out)))))


# Millisecond and microsecond bounds of timestamps Spark can hold
# (years 1 to 9999); outside them a conversion would overflow.
MIN_TS_MS, MAX_TS_MS = -62135596800000, 253402300799999


def millis_to_ts(ms) -> Column:
    """Epoch milliseconds (bigint) to a timestamp; null outside the years
    1 to 9999 instead of an overflow error."""
    m = _col(ms)
    return F.when(m.between(MIN_TS_MS, MAX_TS_MS), F.timestamp_millis(m))


def seconds_to_ts_micros(seconds) -> Column:
    """Epoch seconds (double) to a timestamp rounded to the microsecond;
    null for NaN, infinities and values outside the years 1 to 9999."""
    s = _col(seconds)
    ok = is_finite(s) & s.between(MIN_TS_MS / 1000.0, MAX_TS_MS / 1000.0)
    return F.when(ok, F.timestamp_micros(F.round(F.when(ok, s) * 1e6).try_cast("long")))
