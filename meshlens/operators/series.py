"""Series algebra over long sample frames.

A sample frame has one row per observation: the series identity columns
(``metric``, ``labels`` JSON text and/or ``series_key``), ``ts`` and ``value``.

As-of lookups and trailing windows are done by *fan-out*:
samples are hash-partitioned by series once, then inside each partition every
sample is copied to each evaluation tick whose window contains it and grouped
by (series, tick) with no further shuffle.  A group holds only the samples of
one window of one series, so no series is ever sorted as a whole, and repeated
samples collapse inside the group without a separate de-duplication shuffle.
The fan-out factor is ``window / step + 1``; a series gains one sample per
scrape interval, so its size is bounded by the time span.

Rates gather the samples of a series per stretch of a few windows and cut each
window out of that, so a sample is copied only near the border of two stretches.

Windows much longer than the step take another way to the same rates: running
sums along the series make the growth between any two samples a difference, so a
tick needs only the first and the last sample of its window (``window_ends``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


MICROS = 1_000_000
INF = float("inf")
NAN = float("nan")


def _us(seconds: float) -> int:
    return int(round(seconds * MICROS))


def distinct_samples(samples: DataFrame, keys: Sequence[str] = ("metric", "labels", "ts")) -> DataFrame:
    """Count exact repeats once (rows equal in series and time are copies)."""
    from meshlens.sources.tables import once
    return once(samples, keys)


SERIES_ID = ("series_a", "series_b")


def series_id(labels: str = "labels") -> list[Column]:
    """128 bits of hashes that stand for a label text, as the columns ``SERIES_ID``.
    The text is many times longer than a sample, and costs as much more to move and sort."""
    return [F.xxhash64(labels).alias(SERIES_ID[0]), F.xxhash64(F.lit("series"), labels).alias(SERIES_ID[1])]


def tick_ceil(ts_us: Column, step_us: int) -> Column:
    """First multiple of ``step`` at or after ``ts`` (micros)."""
    return F.floor((ts_us + F.lit(step_us - 1)) / F.lit(step_us)).cast("long") * F.lit(step_us)


def tick_floor(ts_us: Column, step_us: int) -> Column:
    return F.floor(ts_us / F.lit(step_us)).cast("long") * F.lit(step_us)


def covering_ticks(ts: Column, window_s: float, step_s: float, closed: str = "both") -> Column:
    """Array of tick times (micros) t, multiples of ``step``, whose trailing
    window ``[t - window, t]`` contains ``ts``.  ``closed='right'`` makes the
    window ``(t - window, t]``."""
    step_us, win_us = _us(step_s), _us(window_s)
    t = F.unix_micros(ts)
    first = tick_ceil(t, step_us)
    if closed == "right":
        last = tick_ceil(t + F.lit(win_us), step_us) - F.lit(step_us)
    else:
        last = tick_floor(t + F.lit(win_us), step_us)
    return F.when(first <= last, F.sequence(first, last, F.lit(step_us))).otherwise(F.array().cast("array<bigint>"))


def fan_out(samples: DataFrame, window_s: float, step_s: float, closed: str = "both",
            max_ts: Column | None = None, tick_col: str = "tick_us") -> DataFrame:
    """One row per sample and tick whose window contains it.  Ticks later than
    ``max_ts`` (a scalar column, e.g. the newest sample) are left out."""
    out = samples.withColumn(tick_col, F.explode(covering_ticks(F.col("ts"), window_s, step_s, closed)))
    if max_ts is not None:
        out = out.filter(F.col(tick_col) <= F.unix_micros(max_ts))
    return out


def newest(samples: DataFrame, col: str = "ts") -> Column:
    """Scalar subquery: the greatest ``col`` of the frame."""
    return samples.select(F.max(col)).scalar()


def _points(ts: str = "ts", value: str = "value") -> Column:
    """Sorted, de-duplicated (time, value) points of a group."""
    return F.array_sort(F.array_distinct(F.collect_list(F.struct(
        F.unix_micros(F.col(ts)).alias("t"), F.col(value).alias("v")))))


def window_points_column() -> Column:
    """Aggregate: the sorted, de-duplicated points of a (series, tick) group."""
    return _points()


def _is_reset(cur: Column, prev: Column) -> Column:
    # NaN never counts as a decrease (in Spark NaN compares above everything).
    return (cur < prev) & ~F.isnan(cur) & ~F.isnan(prev)


def rate_from_points(df: DataFrame, pts: str, tick_us: str, window_s: float, out: str = "rate") -> DataFrame:
    """Extrapolated, reset-corrected per-second rate of each row's window
    points (``pts``: sorted array of struct<t micros, v>), added as ``out``.

    ``delta`` is last minus first plus the previous value at every decrease;
    the sampled span is extrapolated towards both window ends by at most half
    an average gap when the gap to the end is 1.1 average gaps or more, and
    towards the start by no more than the time the counter needs to reach
    zero.  Fewer than two points (or a zero span) gives null.

    The terms are computed in successive projections so each array pass runs
    once per row (Catalyst keeps projections apart when collapsing them
    would repeat a costly expression)."""
    p = F.col(pts)
    n = F.size(p)
    resets = F.aggregate(
        F.zip_with(F.slice(p, 2, n - 1), F.slice(p, 1, n - 1),
                   lambda c, q: F.when(_is_reset(c["v"], q["v"]), q["v"]).otherwise(F.lit(0.0))),
        F.lit(0.0), lambda acc, x: acc + x)
    ends = df.withColumn("_n", n).filter(F.col("_n") >= 2).select(
        "*", (p[0]["t"]).alias("_t0"), F.element_at(p, -1)["t"].alias("_t1"),
        (p[0]["v"]).alias("_v0"), F.element_at(p, -1)["v"].alias("_v1"), resets.alias("_rs"))
    return rate_from_ends(ends, df.columns, tick_us, window_s, out)


def rate_from_ends(s1: DataFrame, keep: Sequence[str], tick_us: str, window_s: float, out: str = "rate") -> DataFrame:
    """``rate_from_points`` from what it needs of a window: number of samples
    ``_n``, times and values of the first and last one (``_t0``, ``_v0``, ``_t1``,
    ``_v1``) and the sum of values lost at resets (``_rs``)."""
    m = float(MICROS)
    s2 = s1.select("*", (F.col("_v1") - F.col("_v0") + F.col("_rs")).alias("_delta"),
                   ((F.col("_t1") - F.col("_t0")) / m).alias("_span"),
                   ((F.col("_t0") - (F.col(tick_us) - F.lit(_us(window_s)))) / m).alias("_head0"),
                   ((F.col(tick_us) - F.col("_t1")) / m).alias("_tail0")).filter(F.col("_span") > 0)
    # try_divide: a filter placed on the result downstream can be evaluated
    # together with the guards above, before rows are dropped, so no
    # division here may fail on the rows those guards remove.
    s3 = s2.select("*", F.try_divide(F.col("_span"), (F.col("_n") - 1).cast("double")).alias("_gap"),
                   F.when((F.col("_delta") > 0) & (F.col("_v0") >= 0),
                          F.try_divide(F.col("_span") * F.col("_v0"), F.col("_delta"))).alias("_zero"))
    s4 = s3.select("*", F.when(F.col("_zero").isNotNull() & (F.col("_zero") < F.col("_head0")), F.col("_zero"))
                   .otherwise(F.col("_head0")).alias("_head1"))
    head = F.when(F.col("_head1") >= F.col("_gap") * 1.1, F.col("_gap") / 2).otherwise(F.col("_head1"))
    tail = F.when(F.col("_tail0") >= F.col("_gap") * 1.1, F.col("_gap") / 2).otherwise(F.col("_tail0"))
    res = F.try_divide(F.col("_delta") * (F.col("_span") + head + tail), F.col("_span")) / F.lit(float(window_s))
    return s4.select(*keep, res.alias(out))


def irate_from_points(pts: Column) -> Column:
    """Per-second rate from the last two points; after a reset the last value
    alone is the increase."""
    n = F.size(pts)
    last, prev = F.element_at(pts, -1), F.element_at(pts, -2)
    dt = (last["t"] - prev["t"]) / F.lit(float(MICROS))
    inc = F.when(_is_reset(last["v"], prev["v"]), last["v"]).otherwise(last["v"] - prev["v"])
    ok = (n >= 2) & (dt > 0)
    return F.when(ok, F.try_divide(inc, dt))


def by_series(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition samples by series before fanning them out.

    The fan-out then runs after the exchange, inside each partition, and
    the (series, tick) aggregate needs no second one: each sample crosses
    the network once instead of once per window that holds it.  A series
    gains one sample per scrape interval, so its size is bounded by the
    time span and partitioning by series cannot concentrate a hot key."""
    return samples.repartition(*keys)


def window_points(samples: DataFrame, keys: Sequence[str], window_s: float, step_s: float,
                  closed: str, bound_to_newest: bool, together: Sequence[str] = ()) -> DataFrame:
    """The sorted, distinct points ``pts`` of every window that holds any, as
    ``keys``, ``tick_us``, ``pts`` and the ``stretch`` of the tick.

    Points are gathered once per series and stretch (four windows, at least one
    step).  With ``together``, some of ``keys``, rows equal in these and in
    ``stretch`` share a partition; else those of one series do."""
    keys, step_us, win_us = list(keys), _us(step_s), _us(window_s)
    length = max(1, 4 * win_us // step_us) * step_us
    ticks = covering_ticks(F.col("ts"), window_s, step_s, closed)
    stretch = lambda tick: F.floor(tick / F.lit(length)).cast("long")
    held = F.when(F.size("_ticks") > 0, F.sequence(stretch(F.get("_ticks", F.lit(0))), stretch(F.element_at("_ticks", -1))))
    s = samples if together else by_series(samples, keys)
    s = s.select(*keys, "ts", "value", ticks.alias("_ticks")).select(*keys, "ts", "value", F.explode(held).alias("stretch"))
    if together:
        s = s.repartition(*together, "stretch")
    g = s.groupBy(*keys, "stretch").agg(_points().alias("_all"))
    first = F.col("stretch") * F.lit(length)
    g = g.select(*keys, "stretch", "_all", F.explode(F.sequence(first, first + F.lit(length - step_us), F.lit(step_us))).alias("tick_us"))
    if bound_to_newest:
        g = g.filter(F.col("tick_us") <= F.unix_micros(newest(samples)))
    start = F.col("tick_us") - F.lit(win_us)
    inside = lambda p: (p["t"] > start if closed == "right" else p["t"] >= start) & (p["t"] <= F.col("tick_us"))
    return g.select(*keys, "tick_us", F.filter("_all", inside).alias("pts"), "stretch").filter(F.size("pts") > 0)


LONG_WINDOW = 16          # steps from which on a window's samples are no longer copied to each tick


def window_ends(samples: DataFrame, keys: Sequence[str], window_s: float, step_s: float,
                closed: str, bound_to_newest: bool) -> DataFrame:
    """For each series and tick with at least two samples in its trailing window,
    what ``rate_from_ends`` needs, as ``keys``, ``tick_us`` and its columns.

    A sample is the last of the windows that end before the next sample, and the
    first of those that begin after the one before.  Both are short runs of ticks,
    so a tick gets two rows, however many samples its window holds."""
    from pyspark.sql import Window

    keys, step_us, win_us = list(keys), _us(step_s), _us(window_s)
    inside = 0 if closed == "right" else 1  # whether a sample at the very start of a window belongs to it
    once = by_series(samples, keys).select(*keys, F.unix_micros("ts").alias("t"), F.col("value").alias("v")).distinct()
    along = Window.partitionBy(*keys).orderBy("t")
    before = F.lag("v").over(along)
    s = once.select("*", F.lag("t").over(along).alias("_before"), F.lead("t").over(along).alias("_after"), F.row_number().over(along).alias("i"),
                    F.when(_is_reset(F.col("v"), before), before).otherwise(0.0).alias("_lost"))
    s = s.withColumn("lost", F.sum("_lost").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    end = F.col("t") + F.lit(win_us + inside)  # the first time whose window no longer holds the sample
    last = (F.col("t"), F.least(F.coalesce("_after", end), end))
    first = (F.greatest(F.coalesce(F.col("_before") + F.lit(win_us + inside), F.col("t")), F.col("t")), end)
    ticks = lambda a, b: F.when(tick_ceil(a, step_us) < b, F.sequence(tick_ceil(a, step_us), tick_floor(b - 1, step_us), F.lit(step_us))).otherwise(
        F.array().cast("array<bigint>"))
    sample = F.struct("t", "v", "i", "lost")
    marked = lambda side, span: F.transform(ticks(*span), lambda t: F.struct(t.alias("tick_us"), F.lit(side).alias("side")))
    rows = s.select(*keys, sample.alias("s"), F.inline(F.concat(marked("first", first), marked("last", last))))
    if bound_to_newest:
        rows = rows.filter(F.col("tick_us") <= F.unix_micros(newest(samples)))
    at = lambda side: F.max(F.when(F.col("side") == side, F.col("s"))).alias(side)
    g = rows.groupBy(*keys, "tick_us").agg(at("first"), at("last"))
    return g.select(*keys, "tick_us", (F.col("last.i") - F.col("first.i") + 1).alias("_n"), F.col("first.t").alias("_t0"), F.col("last.t").alias("_t1"),
                    F.col("first.v").alias("_v0"), F.col("last.v").alias("_v1"), (F.col("last.lost") - F.col("first.lost")).alias("_rs")).filter("_n >= 2")


def rate(samples: DataFrame, keys: Sequence[str] = ("series_key",), window_s: float = 60,
         step_s: float = 15, closed: str = "both", bound_to_newest: bool = True) -> DataFrame:
    """Per-second counter growth over a trailing window at every tick.

    Ticks are multiples of ``step`` since the epoch, up to the newest sample;
    a (series, tick) with fewer than two samples gives no row.  Output: keys,
    ``ts`` (the tick), ``rate``."""
    if window_s > LONG_WINDOW * step_s:
        ends = window_ends(samples, keys, window_s, step_s, closed, bound_to_newest)
        r = rate_from_ends(ends, [*keys, "tick_us"], "tick_us", window_s)
        return r.select(*keys, F.timestamp_micros("tick_us").alias("ts"), "rate")
    g = window_points(samples, keys, window_s, step_s, closed, bound_to_newest)
    r = rate_from_points(g, "pts", "tick_us", window_s)
    return r.select(*keys, F.timestamp_micros("tick_us").alias("ts"), "rate")


def irate(samples: DataFrame, keys: Sequence[str] = ("series_key",), window_s: float = 60,
          step_s: float = 15, bound_to_newest: bool = True) -> DataFrame:
    """Instant rate from the last two samples of each trailing window."""
    g = window_points(samples, keys, window_s, step_s, "both", bound_to_newest)
    return (g.select(*keys, F.timestamp_micros("tick_us").alias("ts"),
                     irate_from_points(F.col("pts")).alias("irate"))
            .filter(F.col("irate").isNotNull()))


def align_to_grid(samples: DataFrame, keys: Sequence[str] = ("series_key",), step_s: float = 60,
                  lookback_s: float = 300, bound_to_newest: bool = True) -> DataFrame:
    """As-of join of every series onto a tick grid: at each tick the sample
    with the greatest ``ts`` in ``[t - lookback, t]``; no sample, no row.
    Output: keys, ``ts`` (tick), ``value``, ``sample_ts``."""
    max_ts = newest(samples) if bound_to_newest else None
    latest = F.max_by(F.struct(F.col("ts").alias("sample_ts"), F.col("value")), F.col("ts"))
    return (fan_out(by_series(samples, keys), lookback_s, step_s, "both", max_ts)
            .groupBy(*keys, "tick_us").agg(latest.alias("s"))
            .select(*keys, F.timestamp_micros("tick_us").alias("ts"),
                    F.col("s.value").alias("value"), F.col("s.sample_ts").alias("sample_ts")))


def range_windows(samples: DataFrame, window_s: float = 60, step_s: float = 15,
                  closed: str = "both") -> DataFrame:
    """Every (sample, window) pair where the trailing window ending at a tick
    contains the sample; adds ``window_end``.  No aggregation, no shuffle."""
    return (fan_out(samples, window_s, step_s, closed, None, "window_end_us")
            .withColumn("window_end", F.timestamp_micros("window_end_us"))
            .drop("window_end_us"))


def sum_by(df: DataFrame, by: Sequence[str], value: str = "value", ts: str = "ts") -> DataFrame:
    """Sum series at each time, overall (``by=()``) or per label columns; also
    counts the series summed.  A NaN input makes the sum NaN."""
    return df.groupBy(ts, *by).agg(F.sum(value).alias(value), F.count(F.lit(1)).alias("n_series"))


# ---------------------------------------------------------------------------
# Histogram quantile


def _monotone_buckets(df: DataFrame, buckets: str = "buckets") -> DataFrame:
    """Add ``_bounds`` and ``_counts`` (running maximum of the counts) for a
    bucket array sorted by bound."""
    bk = F.col(buckets)
    counts = F.transform(
        bk, lambda b, i: F.aggregate(F.slice(bk, 1, i + 1), F.lit(-INF),
                                     lambda acc, x: F.when(x["v"] > acc, x["v"]).otherwise(acc)))
    return df.select("*", F.transform(bk, lambda b: b["le"]).alias("_bounds"), counts.alias("_counts"))


def _bucket_search(q: float, name: str, bounds: str = "_bounds", counts: str = "_counts") -> list[Column]:
    """Columns locating quantile ``q``: the zero-based bucket whose count
    first reaches ``q * total`` (``-1`` when only the +Inf bucket does)."""
    co = F.col(counts)
    n = F.size(co)
    rank = F.element_at(co, -1) * F.lit(float(q))
    hit = F.array_position(F.transform(F.slice(co, 1, n - 1), lambda c: c >= rank), True)
    return [(hit - 1).cast("int").alias(f"_b_{name}")]


def bucket_quantile(q: float, name: str, bounds: str = "_bounds", counts: str = "_counts") -> Column:
    """Quantile ``q`` from sorted unique bounds and monotone cumulative counts
    (or rates), given the bucket found by ``_bucket_search``.

    The bound is interpolated linearly inside the first bucket whose count
    reaches ``q * total`` (the first bucket starts at 0, or returns its own
    bound when that is not positive).  Reaching only the +Inf bucket gives
    the highest finite bound.  No +Inf bucket, fewer than two buckets or a
    zero total gives NaN; q < 0 gives -Inf and q > 1 +Inf."""
    if q < 0:
        return F.lit(-INF)
    if q > 1:
        return F.lit(INF)
    bo, co = F.col(bounds), F.col(counts)
    n = F.size(bo)
    total = F.element_at(co, -1)
    rank = total * F.lit(float(q))
    b = F.col(f"_b_{name}")
    lower = F.when(b > 0, F.get(bo, b - 1)).otherwise(F.lit(0.0))
    below = F.when(b > 0, F.get(co, b - 1)).otherwise(F.lit(0.0))
    upper = F.get(bo, b)
    inside = F.get(co, b) - below
    part = rank - below
    frac = F.when(inside != 0, F.try_divide(part, inside)).otherwise(F.lit(NAN))
    return (F.when(n < 2, F.lit(NAN))
            .when(F.element_at(bo, -1) != F.lit(INF), F.lit(NAN))
            .when(total == 0, F.lit(NAN))
            .when(b < 0, F.get(bo, n - 2))
            .when((b == 0) & (F.get(bo, 0) <= 0), F.get(bo, 0))
            .otherwise(lower + (upper - lower) * frac))


def quantile_columns(g: DataFrame, group: Sequence[str], qs: dict[str, float]) -> DataFrame:
    """From bucket arrays to one column per named quantile, in two
    projections so the bucket search runs once per row and quantile."""
    searched = g.select(*group, "_bounds", "_counts",
                        *[c for name, q in qs.items() for c in _bucket_search(q, name)])
    # The results leave through a one-row generator: a later filter on them
    # then stays above it instead of being inlined into the array passes.
    out = F.struct(*[bucket_quantile(q, name).alias(name) for name, q in qs.items()])
    return searched.select(*group, F.inline(F.array(out)))


def collect_buckets(df: DataFrame, group: Sequence[str], le: str = "le", value: str = "value") -> DataFrame:
    """Per group, the bucket array sorted by bound with monotone counts;
    equal bounds are summed first (with partial aggregation), so '5' and
    '5.0' buckets merge and a hot group is reduced before its shuffle."""
    per_bound = df.groupBy(*group, le).agg(F.sum(value).alias("v"))
    g = per_bound.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct(F.col(le).alias("le"), F.col("v")))).alias("buckets"))
    return _monotone_buckets(g)


def histogram_quantile(df: DataFrame, group: Sequence[str], qs: Sequence[float],
                       le: str = "le", value: str = "value") -> DataFrame:
    """Long form: one row per group and ``q`` with the interpolated ``value``."""
    names = {f"q{i}": float(q) for i, q in enumerate(qs)}
    wide = quantile_columns(collect_buckets(df, group, le, value), group, names)
    cols = [F.struct(F.lit(q).alias("q"), F.col(name).alias("value")) for name, q in names.items()]
    return wide.select(*group, F.inline(F.array(*cols)))


def histogram_quantiles_wide(df: DataFrame, group: Sequence[str], qs: dict[str, float],
                             le: str = "le", value: str = "value") -> DataFrame:
    """Wide form: one column per named quantile."""
    return quantile_columns(collect_buckets(df, group, le, value), group, qs)


# ---------------------------------------------------------------------------
# Whole-period statistics


def series_stats(samples: DataFrame, by: Sequence[str] = ("series_key",), value: str = "value") -> DataFrame:
    """Count, minimum, maximum and mean of the finite values per series."""
    v = F.col(value)
    return (samples.filter(~F.isnan(v) & v.isNotNull() & (F.abs(v) != INF))
            .groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("min"),
                              F.max(v).alias("max"), F.avg(v).alias("mean")))


def log_bucket(v: Column, per_e: float) -> Column:
    """Order-preserving bucket of a double: ``per_e`` buckets per factor e
    of magnitude, sign-aware; NaN sorts after +Inf as in Spark.  With
    ``per_e`` a power-of-two multiple of a coarser one, every fine bucket
    lies inside one coarse bucket (the scaling is exact)."""
    mag = F.floor(F.log1p(F.abs(v)) * 256.0 * (per_e / 256.0)).cast("long")
    return (F.when(F.isnan(v), F.lit(1 << 60))
            .when(v == INF, F.lit((1 << 60) - 1))
            .when(v == -INF, F.lit(-((1 << 60) - 1)))
            .when(v < 0, -mag).otherwise(mag))


COARSE_PER_E = 256.0
FINE_PER_E = 256.0 * 4096.0


def _locate(counts: DataFrame, part: Sequence[str], order: str, targets: DataFrame, k: str) -> DataFrame:
    """For each target (``part`` plus a local rank ``k``), the ``order``
    bucket of ``counts`` (``part``, ``order``, ``_c``) holding that rank and
    the rank inside it."""
    from pyspark.sql import Window
    run = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = counts.withColumn("_hi", F.sum("_c").over(run))
    j = c.join(targets, list(part))
    return (j.filter((F.col(k) >= F.col("_hi") - F.col("_c")) & (F.col(k) < F.col("_hi")))
            .withColumn(k, F.col(k) - (F.col("_hi") - F.col("_c"))).drop("_hi", "_c"))


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group: the sorted element at zero-based index
    ``floor(q * (n - 1) + 0.5)``; values come from the data, never averaged.

    Distributed selection instead of a per-group sort.  Values are counted
    per (group, coarse bucket: 256 per factor e of magnitude) with map-side
    combining, and running counts over those few hundred buckets locate the
    one holding each wanted rank.  Only the rows of those buckets are counted
    again per fine bucket (4,096 inside each coarse one), and only the rows
    of the located fine buckets are counted per distinct value to pick the
    element.  Every window runs over a bounded number of buckets or over
    the distinct values of one fine bucket (a relative width of about 1e-6),
    so no task ever sorts a whole group.  Output: ``by``, ``n`` and one
    column per named quantile."""
    by = list(by)
    v = (df.select(*by, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
         .withColumn("_b", log_bucket(F.col("_v"), COARSE_PER_E)))
    coarse = v.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    totals = coarse.groupBy(*by).agg(F.sum("_c").alias("_n"))
    wanted = F.array(*[F.struct(F.lit(name).alias("qname"),
                                F.floor(F.lit(float(q)) * (F.col("_n") - 1) + 0.5).cast("long").alias("_k"))
                       for name, q in qs.items()])
    ranks = totals.select(*by, "_n", F.explode(wanted).alias("_w")).select(*by, "_n", "_w.qname", "_w._k")
    in_coarse = _locate(coarse.select(*by, "_b", "_c"), by, "_b", ranks, "_k")
    rows = (v.join(in_coarse.select(*by, "_b").distinct(), by + ["_b"], "left_semi")
            .withColumn("_s", log_bucket(F.col("_v"), FINE_PER_E)))
    mid = rows.groupBy(*by, "_b", "_s").agg(F.count(F.lit(1)).alias("_c"))
    in_fine = _locate(mid, by + ["_b"], "_s", in_coarse, "_k")
    fine = (rows.join(in_fine.select(*by, "_b", "_s").distinct(), by + ["_b", "_s"], "left_semi")
            .groupBy(*by, "_b", "_s", "_v").agg(F.count(F.lit(1)).alias("_c")))
    picked = _locate(fine, by + ["_b", "_s"], "_v", in_fine, "_k")
    return picked.groupBy(*by).agg(
        F.max("_n").cast("long").alias("n"),
        *[F.max(F.when(F.col("qname") == name, F.col("_v"))).alias(name) for name in qs])
