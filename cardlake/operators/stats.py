"""Distributed statistics: least-squares fits, box-plot numbers, grouped dispersion.

Fits are closed forms over per-group moments, so each group reduces to one
aggregate row and nothing is collected.  Quartiles are exact: values are first
reduced to ``(group, value, count)``, so the ordered scan inside a group is
bounded by the number of distinct values, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quadratic_fit(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Least-squares ``y = a2*x^2 + a1*x + a0`` per group of ``by``, over rows where both are non-null.

    Returns ``by..., n, a2, a1, a0``, where ``n`` counts all rows.  Coefficients are null below three
    distinct x values.  One pass collects moments around the mean, which merge
    between tasks and keep the normal equations well conditioned.
    """
    by = list(by)
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xx, yy = (F.when(both, F.col(c).cast("double")) for c in (x, y))
    moments = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(xx).alias("_dx"), F.avg(xx).alias("_m"), F.avg(yy).alias("_y"),
        F.var_pop(xx).alias("_s2"), F.skewness(xx).alias("_skew"), F.kurtosis(xx).alias("_kurt"),
        F.covar_pop(xx, yy).alias("_xy"), F.covar_pop(xx * xx, yy).alias("_xxy"))
    m, s2, xy = F.col("_m"), F.col("_s2"), F.col("_xy")
    # With u = x - m, the curve is a*u^2 + b*u + c.
    s3 = F.col("_skew") * s2 * F.sqrt(s2)
    s4 = (F.col("_kurt") + 2) * s2 * s2  # The variance of u^2.
    uuy = F.col("_xxy") - 2 * m * xy
    det = s2 * s4 - s3 * s3
    ok = (F.col("_dx") >= 3) & (det > 0)
    a, b = (s2 * uuy - s3 * xy) / det, (s4 * xy - s3 * uuy) / det
    c = F.col("_y") - a * s2
    return moments.select(
        *by, F.col("n").cast("long").alias("n"),
        F.when(ok, a).alias("a2"), F.when(ok, b - 2 * a * m).alias("a1"), F.when(ok, a * m * m - b * m + c).alias("a0"))


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Ordinary least squares ``y = slope*x + intercept`` per group of ``by``, over rows where both are non-null.

    Returns ``by..., n, slope, intercept, r2``, one row if ``by`` is empty; a fit
    is null below two points or when all x are equal.
    """
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
    return pts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(yy, xx).alias("slope"),
        F.regr_intercept(yy, xx).alias("intercept"), F.regr_r2(yy, xx).alias("r2"))


def multiple_fit(df: DataFrame, y: str, terms: str) -> DataFrame:
    """Ordinary least squares of ``y`` on an intercept and many terms: ``term, coefficient, std_error, t``.

    ``terms`` is an array of ``term, value`` per row, both not null; a term that a row does not
    list is 0 there.  Coefficients that the rows do not determine are null, and
    so are errors without degrees of freedom.  No rows give no rows.  Only sums of
    products per pair of terms reach the driver, so terms must be few.
    """
    listed = F.concat(F.array(F.struct(F.lit("intercept").alias("term"), F.lit(1.0).alias("value"))), F.col(terms))
    # The null term stands for y, so that one pass gives all sums.
    factors = F.concat(listed, F.array(F.struct(F.lit(None).cast("string").alias("term"), F.col(y).alias("value"))))
    products = F.flatten(F.transform(factors, lambda a: F.transform(factors, lambda b: F.struct(
        a["term"].alias("a"), b["term"].alias("b"), (a["value"] * b["value"]).alias("product")))))
    sums = {(r["a"], r["b"]): r["total"] for r in df.select(F.inline(products)).groupBy("a", "b").agg(F.sum("product").alias("total")).collect()}
    names = sorted({a for a, _ in sums if a is not None})
    schema = "term string, coefficient double, std_error double, t double"
    if not names:
        return df.sparkSession.createDataFrame([], schema)

    scale = np.array([np.sqrt(sums[a, a]) or 1.0 for a in names])
    moments = np.array([[sums.get((a, b), 0.0) for b in names] for a in names]) / np.outer(scale, scale)
    roots, axes = np.linalg.eigh(moments)
    firm = roots > 1e-11 * roots[-1]
    determined = (np.abs(axes[:, ~firm]) < 1e-6).all(axis=1)
    inverse = (axes[:, firm] / roots[firm]) @ axes[:, firm].T
    fitted = inverse @ (np.array([sums[a, None] for a in names]) / scale) / scale

    weights = F.create_map(*[F.lit(v) for pair in zip(names, fitted.tolist()) for v in pair])
    residual = F.aggregate(listed, F.col(y), lambda rest, t: rest - t["value"] * weights[t["term"]])
    squares = df.agg(F.sum(residual * residual)).first()[0]
    if squares < 1e-24 * sums[None, None]:
        squares = 0.0  # Rounding.
    free = int(sums["intercept", "intercept"]) - int(firm.sum())
    rows = []
    for i, name in enumerate(names):
        coefficient = float(fitted[i]) if determined[i] else None
        error = float(np.sqrt(squares / free * inverse[i, i]) / scale[i]) if determined[i] and free > 0 else None
        rows.append((name, coefficient, error, coefficient / error if error else None))
    return df.sparkSession.createDataFrame(rows, schema)


def group_dispersion(df: DataFrame, keys: Sequence[str], value: str, min_rows: int = 1) -> DataFrame:
    """Per group: exact mean (decimal sum over count), sample standard deviation and row count.

    Groups with fewer than ``min_rows`` rows are dropped.
    """
    v = F.col(value)
    out = df.groupBy(*keys).agg(
        (F.sum(v).cast("double") / F.count(v)).alias("mean"),
        F.stddev_samp(v.cast("double")).alias("stddev"),
        F.count(F.lit(1)).alias("rows"))
    return out.where(F.col("rows") >= min_rows)


def box_stats(df: DataFrame, keys: Sequence[str], value: str, method: str = "midpoint") -> DataFrame:
    """Box-plot numbers per group.

    For sorted values x1..xn the quantile p sits at position ``n*p + 0.5``, or
    at ``(n-1)*p + 1`` if ``method`` is ``linear``, interpolated linearly between
    neighbours and clamped to x1 and xn.
    Whiskers are the furthest values within 1.5 interquartile ranges of the
    quartiles; ``outliers`` counts rows outside them.  Returns ``keys..., n,
    q1, median, q3, lower_whisker, upper_whisker, outliers``.
    """
    position = {"midpoint": lambda n, p: n * p + 0.5, "linear": lambda n, p: (n - 1) * p + 1}[method]
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_hi", F.sum("_c").over(w)).withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("n"))

    def clamp_rank(expr):
        return F.greatest(F.lit(1), F.least(F.col("n"), expr))

    ranks = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = position(F.col("n"), p)
        lo = F.floor(pos)
        ranks.append(F.struct(F.lit(name).alias("q"), F.lit("lo").alias("side"),
                              clamp_rank(lo).cast("long").alias("r"), (pos - lo).alias("frac")))
        ranks.append(F.struct(F.lit(name).alias("q"), F.lit("hi").alias("side"),
                              clamp_rank(lo + 1).cast("long").alias("r"), (pos - lo).alias("frac")))
    wanted = totals.select(*keys, "n", F.inline(F.array(*ranks)))
    # Each wanted rank falls in exactly one distinct-value run [_lo, _hi] of its group.
    at_rank = wanted.join(cum, keys).where((F.col("r") >= F.col("_lo")) & (F.col("r") <= F.col("_hi")))
    per_q = at_rank.groupBy(*keys, "n", "q").agg(
        F.max(F.when(F.col("side") == "lo", F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("side") == "hi", F.col("_v"))).alias("_b"),
        F.first("frac").alias("_f"))
    per_q = per_q.withColumn("_val", F.col("_a") + F.col("_f") * (F.col("_b") - F.col("_a")))
    quart = per_q.groupBy(*keys, "n").agg(
        F.max(F.when(F.col("q") == "q1", F.col("_val"))).alias("q1"),
        F.max(F.when(F.col("q") == "median", F.col("_val"))).alias("median"),
        F.max(F.when(F.col("q") == "q3", F.col("_val"))).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(*keys, "n", "q1", "median", "q3",
                          (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf"))
    inside = (F.col("_v") >= F.col("_lf")) & (F.col("_v") <= F.col("_uf"))
    whiskers = counts.join(fences, keys).groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("_c")).otherwise(0)).cast("long").alias("outliers"))
    return whiskers.select(*keys, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                           "lower_whisker", "upper_whisker", "outliers")
