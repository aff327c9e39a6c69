"""Label-set operators: selectors, matchers, relabelling and upserts.

All work on a ``map<string,string>`` column and stay inside Spark's
expression engine (``map_filter``, ``map_concat``, ``rlike``), so they run in
the scan's stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, functions as F

from meshlens.functions.labels import LABELS_TYPE, full_match, glob_regex


def _lv(lmap: Column, name: str) -> Column:
    return F.coalesce(lmap[name], F.lit(""))


def matcher(lmap: Column, name: str, op: str, value: str) -> Column:
    """One selector matcher: ``=``, ``!=``, ``=~`` or ``!~``.  A missing label
    equals ``''``; regexes match the whole value, case-sensitive."""
    v = _lv(lmap, name)
    if op == "=":
        return v == F.lit(value)
    if op == "!=":
        return v != F.lit(value)
    if op == "=~":
        return full_match(v, value)
    if op == "!~":
        return ~full_match(v, value)
    raise ValueError(f"unknown matcher {op!r}")


def select_matchers(lmap: Column, matchers: Sequence[tuple[str, str, str]]) -> Column:
    """AND of matchers ``(name, op, value)``; no matchers selects all."""
    cond = F.lit(True)
    for name, op, value in matchers:
        cond = cond & matcher(lmap, name, op, value)
    return cond


def selector_match(lmap: Column, globs: Mapping[str, str] | None = None,
                   any_globs: Mapping[str, Sequence[str]] | None = None,
                   subset: Mapping[str, str] | None = None,
                   in_values: Mapping[str, Sequence[str]] | None = None,
                   absent: Sequence[str] = ()) -> Column:
    """Label-selector test.  Unlike matchers, a missing label fails a glob,
    any-of-globs, subset or ``In`` test; ``absent`` names labels that must
    not exist.  An empty selector matches every series."""
    cond = F.lit(True)
    for name, pattern in (globs or {}).items():
        cond = cond & F.coalesce(lmap[name].rlike(glob_regex(pattern)), F.lit(False))
    for name, patterns in (any_globs or {}).items():
        any_ok = F.lit(False)
        for pattern in patterns:
            any_ok = any_ok | F.coalesce(lmap[name].rlike(glob_regex(pattern)), F.lit(False))
        cond = cond & any_ok
    for name, value in (subset or {}).items():
        cond = cond & F.coalesce(lmap[name] == F.lit(value), F.lit(False))
    for name, values in (in_values or {}).items():
        cond = cond & F.coalesce(lmap[name].isin(list(values)), F.lit(False))
    for name in absent:
        cond = cond & ~F.map_contains_key(lmap, F.lit(name))
    return cond


def upsert_labels(lmap: Column, upsert: Mapping[str, str], remove: Sequence[str] = ()) -> Column:
    """Overwrite or add labels (the new value wins), then remove labels."""
    drop = list(upsert.keys()) + list(remove)
    kept = F.map_filter(lmap, lambda k, v: ~k.isin(drop)) if drop else lmap
    if not upsert:
        return kept
    add = F.create_map(*[x for k, v in upsert.items() if k not in remove for x in (F.lit(k), F.lit(v))])
    return F.map_concat(kept, add.cast(LABELS_TYPE))


def relabel_keep(lmap: Column, source_labels: Sequence[str], regex: str, separator: str = ";") -> Column:
    """``keep``: the joined source values (missing as '') must fully match."""
    joined = F.concat_ws(separator, *[_lv(lmap, n) for n in source_labels])
    return full_match(joined, regex)


def relabel_replace(lmap: Column, source_labels: Sequence[str], regex: str, target: str,
                    replacement: str = "$1", separator: str = ";") -> Column:
    """``replace``: when the joined source values fully match, set ``target``
    to the replacement with capture groups expanded; else leave the map.
    An empty result removes the target label."""
    joined = F.concat_ws(separator, *[_lv(lmap, n) for n in source_labels])
    anchored = "^(?:" + regex + r")\z"
    value = F.regexp_replace(joined, anchored, replacement)
    without = F.map_filter(lmap, lambda k, v: k != F.lit(target))
    with_target = F.map_concat(without, F.create_map(F.lit(target), value))
    return (F.when(~joined.rlike(anchored), lmap)
            .when(value == "", without)
            .otherwise(with_target))


def relabel_labeldrop(lmap: Column, regex: str) -> Column:
    """``labeldrop``: remove labels whose names fully match."""
    anchored = "^(?:" + regex + r")\z"
    return F.map_filter(lmap, lambda k, v: ~k.rlike(anchored))
