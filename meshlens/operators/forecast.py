"""Seasonal forecasts per series: fit, predict, decompose, score, measure.

The model is ``y = trend + daily seasonal part + noise``.  The default
``profile`` method fits a least-squares line, then takes the mean residual
of every phase of the day (phase = seconds of the UTC day // step).  The band
is ``yhat +- z * sigma``, sigma being the population standard deviation of
what line and profile leave over.

Every fit is a handful of grouped aggregates keyed by series (and fold),
with partial aggregation before the shuffle, so a long or hot series never
sits in one task: the line from ``regr_slope``/``regr_intercept``, the
profile from ``avg`` per (series, phase), sigma from ``stddev_pop``.  The
model tables are tiny (one row per series, one per series and phase) and
are joined back by key; Spark broadcasts them when their measured size is
under the broadcast threshold and shuffles otherwise.

The ``fourier`` method (piecewise-linear trend plus daily Fourier terms,
ridge-regularised) aggregates the normal equations per series with
``Summarizer.sum`` (JVM-side, partial aggregation) and solves the small
``p x p`` systems in a vectorised ``mapInPandas`` step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from meshlens.functions.labels import is_finite

DAY_S = 86400
Z_99 = 2.5758


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_since(ts, origin) -> Column:
    """Seconds from ``origin`` (timestamp text or column) to ``ts``, as double."""
    o = F.lit(origin).cast("timestamp") if isinstance(origin, str) else origin
    return (F.unix_micros(_c(ts)) - F.unix_micros(o)) / F.lit(1e6)


def day_phase(ts, step_s: int = 15) -> Column:
    """Phase of the UTC day: seconds since midnight // step."""
    sec = F.pmod(F.floor(F.unix_micros(_c(ts)) / F.lit(1_000_000)), F.lit(DAY_S))
    return F.floor(sec / F.lit(step_s)).cast("int")


def fit_profile(train: DataFrame, keys: Sequence[str], x: str = "x", y: str = "y",
                phase: str = "phase") -> tuple[DataFrame, DataFrame]:
    """Fit line + per-phase mean residual per group of ``keys``.

    ``train`` holds ``keys``, ``x`` (seconds from the fit origin), ``y`` and
    ``phase``; non-finite ``y`` is dropped.  Returns ``(models, profile)``:
    ``models`` has keys, ``n``, ``intercept``, ``slope_per_s``, ``sigma``
    (groups with fewer than two distinct x get no model); ``profile`` has
    keys, ``phase``, ``seasonal``."""
    keys = list(keys)
    t = train.filter(is_finite(y))
    line = (t.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
                 F.regr_slope(F.col(y), F.col(x)).alias("slope_per_s"))
            .filter(F.col("slope_per_s").isNotNull()))
    resid = (t.join(line, keys)
             .select(*keys, phase, (F.col(y) - F.col("intercept") - F.col("slope_per_s") * F.col(x)).alias("_r")))
    profile = resid.groupBy(*keys, phase).agg(F.avg("_r").alias("seasonal"))
    sigma = (resid.join(profile, keys + [phase])
             .groupBy(*keys).agg(F.stddev_pop(F.col("_r") - F.col("seasonal")).alias("sigma")))
    models = line.join(sigma, keys).select(*keys, F.col("n").cast("long").alias("n"), "intercept",
                                           "slope_per_s", "sigma")
    return models, profile


def profile_array(profile: DataFrame, keys: Sequence[str], n_phases: int, phase: str = "phase") -> DataFrame:
    """The profile as one dense ``array<double>`` per group (index = phase,
    0 for an unseen phase), for storing the model as one row.  Gaps are filled
    between neighbours in phase order, in one pass over a group."""
    keys = list(keys)
    seen = F.when(F.col(phase).between(0, n_phases - 1), F.struct(F.col(phase).alias("p"), F.coalesce("seasonal", F.lit(0.0)).alias("s")))
    g = profile.groupBy(*keys).agg(F.array_sort(F.collect_list(seen)).alias("_seen"))
    before = F.concat(F.array(F.lit(-1)), F.transform("_seen", lambda x: x["p"].cast("int")))
    zeros = lambda x, last: F.array_repeat(F.lit(0.0), (F.coalesce(x["p"], F.lit(n_phases)) - last - 1).cast("int"))
    filled = F.zip_with("_seen", before, lambda x, last: F.when(x.isNull(), zeros(x, last)).otherwise(F.concat(zeros(x, last), F.array(x["s"]))))
    return g.select(*keys, F.flatten(filled).alias("profile"))


def predict(points: DataFrame, models: DataFrame, keys: Sequence[str], x: str = "x",
            phase: str = "phase", z: float | Column = Z_99, how: str = "inner") -> DataFrame:
    """Add ``trend``, ``seasonal``, ``yhat``, ``yhat_lower``, ``yhat_upper``
    from a stored model (``profile`` array indexed by phase).  With
    ``how='left'`` points without a model keep nulls."""
    j = points.join(models.select(*keys, "intercept", "slope_per_s", "sigma", "profile"), list(keys), how)
    trend = F.col("intercept") + F.col("slope_per_s") * F.col(x)
    seasonal = F.coalesce(F.get(F.col("profile"), F.col(phase)), F.lit(0.0))
    out = j.select("*", trend.alias("trend"),
                   F.when(F.col("intercept").isNotNull(), seasonal).alias("seasonal"))
    out = out.withColumn("yhat", F.col("trend") + F.col("seasonal"))
    half = F.lit(z) * F.col("sigma")
    return (out.withColumn("yhat_lower", F.col("yhat") - half)
            .withColumn("yhat_upper", F.col("yhat") + half)
            .drop("intercept", "slope_per_s", "sigma", "profile"))


def flag_anomalies(scored: DataFrame, y: str = "y") -> DataFrame:
    """``is_anomaly``: strictly outside the band; null without a model or a
    finite value."""
    v = F.col(y)
    flag = (v < F.col("yhat_lower")) | (v > F.col("yhat_upper"))
    return scored.withColumn("is_anomaly", F.when(F.col("yhat").isNotNull() & is_finite(y), flag))


def forecast_error(scored: DataFrame, keys: Sequence[str], y: str = "y", yhat: str = "yhat") -> DataFrame:
    """Per group: ``n`` rows with finite y and yhat, ``mae``, ``mape`` (a
    fraction, over rows with y != 0; null when there are none) and
    ``n_zero`` (rows left out of mape)."""
    s = scored.filter(is_finite(y) & is_finite(yhat))
    err = F.abs(F.col(y) - F.col(yhat))
    nz = F.col(y) != 0
    return s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae"),
        F.avg(F.when(nz, F.try_divide(err, F.abs(F.col(y))))).alias("mape"),
        F.count(F.when(~nz, F.lit(1))).alias("n_zero"))


# ---------------------------------------------------------------------------
# Fourier method


def fourier_features(x: Column, ts: Column, changepoints_s: Sequence[float], orders: int) -> Column:
    """Design row: intercept, x (days), hinge terms ``max(0, x - c)`` per
    changepoint (days), then sin/cos of the daily phase for k = 1..orders."""
    xd = x / F.lit(float(DAY_S))
    sec = F.pmod(F.unix_micros(ts) / F.lit(1e6), F.lit(float(DAY_S)))
    ang = sec * F.lit(2 * math.pi / DAY_S)
    cols = [F.lit(1.0), xd]
    cols += [F.greatest(xd - F.lit(c / DAY_S), F.lit(0.0)) for c in changepoints_s]
    for k in range(1, orders + 1):
        cols += [F.sin(ang * F.lit(float(k))), F.cos(ang * F.lit(float(k)))]
    return F.array(*cols)


def _solver(p: int, ridge: float):
    def solve(batches):
        for pdf in batches:
            betas = []
            for xtx, xty in zip(pdf["xtx"], pdf["xty"]):
                a = np.asarray(xtx, dtype=float).reshape(p, p)
                b = np.asarray(xty, dtype=float)
                reg = np.eye(p) * ridge
                reg[0, 0] = 0.0  # the intercept is not shrunk
                try:
                    beta = np.linalg.solve(a + reg, b)
                except np.linalg.LinAlgError:
                    beta = np.linalg.lstsq(a + reg, b, rcond=None)[0]
                betas.append(beta.tolist())
            out = pdf.drop(columns=["xtx", "xty"])
            out["beta"] = pd.Series(betas, index=pdf.index, dtype=object)
            yield out
    return solve


def fit_fourier(train: DataFrame, keys: Sequence[str], x: str, ts: str, y: str,
                changepoints_s: Sequence[float], orders: int = 4, ridge: float = 1.0) -> DataFrame:
    """Ridge fit of ``fourier_features`` per group.  Normal equations are
    summed per group as ML vectors (partial aggregation on the JVM), then
    each small system is solved in a ``mapInPandas`` step.  Returns keys,
    ``n``, ``beta`` (array), ``sigma`` (population std of the residuals)."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    keys = list(keys)
    p = 2 + len(changepoints_s) + 2 * orders
    t = train.filter(is_finite(y)).select(*keys, y, fourier_features(F.col(x), F.col(ts), changepoints_s,
                                                                     orders).alias("f"))
    outer = F.flatten(F.transform(F.col("f"), lambda a: F.transform(F.col("f"), lambda b: a * b)))
    xty = F.transform(F.col("f"), lambda a: a * F.col(y))
    eq = t.select(*keys, array_to_vector(F.concat(outer, xty)).alias("v"))
    sums = eq.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), Summarizer.sum(F.col("v")).alias("s"))
    sums = sums.select(*keys, "n", vector_to_array("s").alias("s"))
    sums = sums.select(*keys, "n", F.slice("s", 1, p * p).alias("xtx"), F.slice("s", p * p + 1, p).alias("xty"))
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in sums.schema.fields
                        if f.name not in ("xtx", "xty")]) + ", beta array<double>"
    coef = sums.mapInPandas(_solver(p, ridge), schema)
    fitted = t.join(coef.select(*keys, "beta"), keys).select(
        *keys, (F.col(y) - F.aggregate(F.zip_with("beta", "f", lambda b, f: b * f), F.lit(0.0),
                                       lambda acc, v: acc + v)).alias("_r"))
    sig = fitted.groupBy(*keys).agg(F.stddev_pop("_r").alias("sigma"))
    return coef.join(sig, keys).select(*keys, F.col("n").cast("long").alias("n"), "beta", "sigma")
