"""Fits and box statistics against NumPy and a direct midpoint-rule computation."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.operators import stats


def test_quadratic_example(spark):
    df = spark.createDataFrame([("a", float(x), float(y)) for x, y in zip(range(1, 6), [2, 5, 7, 12, 20])] +
                               [("b", 1.0, 1.0), ("b", 2.0, 2.0)], "g string, x double, y double")
    got = {r.g: r for r in stats.quadratic_fit(df, "x", "y", ["g"]).collect()}
    assert math.isclose(got["a"].a2, 0.928571, abs_tol=1e-6)
    assert math.isclose(got["a"].a1, -1.271429, abs_tol=1e-6)
    assert math.isclose(got["a"].a0, 2.8, abs_tol=1e-6)
    assert got["b"].n == 2 and got["b"].a2 is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(-5, 40)), min_size=3, max_size=40))
def test_quadratic_matches_polyfit(spark, pts):
    df = spark.createDataFrame([("g", float(x), float(y)) for x, y in pts], "g string, x double, y double")
    row = stats.quadratic_fit(df, "x", "y", ["g"]).first()
    xs = np.array([p[0] for p in pts], float)
    ys = np.array([p[1] for p in pts], float)
    if len(set(xs)) < 3:
        assert row.a2 is None
    else:
        a2, a1, a0 = np.polyfit(xs, ys, 2)
        assert np.allclose([row.a2, row.a1, row.a0], [a2, a1, a0], atol=1e-6)


def test_quadratic_needs_one_pass_and_no_centred_input(spark):
    xs, ys = [2000.0, 2001.0, 2003.0, 2010.0, 2010.0, 2024.0], [1.0, 4.0, 2.0, 8.0, 5.0, 7.0]
    df = spark.createDataFrame(list(zip(xs, ys)) + [(None, 5.0), (1999.0, None)], "x double, y double")
    fit = stats.quadratic_fit(df, "x", "y", [])
    row = fit.first()
    assert row.n == 8 and np.allclose([row.a2 * x * x + row.a1 * x + row.a0 for x in xs], np.polyval(np.polyfit(np.array(xs) - 2000, ys, 2), np.array(xs) - 2000))
    plan = fit._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Scan ") == 1


def test_linear_fit_by_group(spark):
    rows = [(g, x, (g + 1) * x + g) for g in (0, 1) for x in range(4)] + [(2, 5, 5)]
    got = {r.g: (r.n, r.slope, r.intercept) for r in stats.linear_fit(spark.createDataFrame(rows, "g int, x int, y int"), "x", "y", ["g"]).collect()}
    assert np.allclose(got[0], (4, 1, 0)) and np.allclose(got[1], (4, 2, 1)) and got[2] == (1, None, None)


def test_linear_quartiles_equal_numpy(spark):
    values = {"a": [1.0, 2.0, 3.0, 10.0], "b": [5.0], "c": [2.5, 7.0, 7.0, 7.0, 1.0, 30.0, 4.0]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "g string, v double")
    for r in stats.box_stats(df, ["g"], "v", method="linear").collect():
        assert np.allclose([r.q1, r.median, r.q3], np.percentile(values[r.g], [25, 50, 75]))


def test_linear_fit(spark):
    xs = [2000, 2001, 2003, 2010, 2010]
    ys = [10, 30, 25, 80, 60]
    df = spark.createDataFrame([(x, y) for x, y in zip(xs, ys)] + [(None, 5), (1999, None)], "x int, y int")
    row = stats.linear_fit(df, "x", "y").first()
    slope, intercept = np.polyfit(xs, ys, 1)
    r2 = np.corrcoef(xs, ys)[0, 1] ** 2
    assert row.n == 5 and np.allclose([row.slope, row.intercept, row.r2], [slope, intercept, r2])
    same = spark.createDataFrame([(2000, 1), (2000, 2)], "x int, y int")
    assert stats.linear_fit(same, "x", "y").first().slope is None


def midpoint_quantile(values, p):
    xs = sorted(values)
    n = len(xs)
    pos = n * p + 0.5
    lo = math.floor(pos)
    a = xs[min(max(lo, 1), n) - 1]
    b = xs[min(max(lo + 1, 1), n) - 1]
    return a + (pos - lo) * (b - a)


def brute_box(values):
    q1, med, q3 = (midpoint_quantile(values, p) for p in (0.25, 0.5, 0.75))
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in values if lo <= v <= hi]
    return (len(values), q1, med, q3, min(inside), max(inside), sum(1 for v in values if v < lo or v > hi))


def test_box_example(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4, 5, 100]], "g string, v double")
    row = stats.box_stats(df, ["g"], "v").first()
    assert tuple(row)[1:] == (6, 2.0, 3.5, 5.0, 1.0, 5.0, 1)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.integers(0, 30), min_size=1, max_size=25), min_size=1, max_size=4))
def test_box_matches_direct_rule(spark, groups):
    rows = [(f"g{i}", v / 4) for i, vs in enumerate(groups) for v in vs]
    got = {r.g: tuple(r)[1:] for r in stats.box_stats(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    for i, vs in enumerate(groups):
        expect = brute_box([v / 4 for v in vs])
        assert np.allclose(got[f"g{i}"], expect), (got[f"g{i}"], expect)
