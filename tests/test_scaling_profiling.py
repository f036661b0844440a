"""Scaler statistics and correlations on hand-checkable columns."""

import math

import numpy as np

import pytest
from pyspark.sql import functions as F

from sparkfit.operators import profiling, scaling


def test_population_scale_and_constant_column(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0), (4, 4.0, 5.0)], "k long, a double, c double")
    stats = {r["column_name"]: r for r in scaling.fit_scaler(df, ["a", "c"]).collect()}
    assert stats["a"]["mean"] == pytest.approx(2.5) and stats["a"]["scale"] == pytest.approx(1.118034, abs=1e-6)
    assert stats["c"]["scale"] == 1.0
    params = scaling.scaler_params(scaling.fit_scaler(df, ["a", "c"]))
    z = {r["k"]: r for r in scaling.standardize(df, params).collect()}
    assert [round(z[k]["a"], 6) for k in (1, 2, 3, 4)] == [-1.341641, -0.447214, 0.447214, 1.341641]
    assert all(z[k]["c"] == 0.0 for k in z)
    back = {r["k"]: r["a"] for r in scaling.unstandardize(scaling.standardize(df, params), params).collect()}
    assert all(back[k] == pytest.approx(float(k)) for k in back)


def test_non_finite_values_are_skipped(spark):
    rows = [(1, 1.0), (2, None), (3, float("nan")), (4, float("inf")), (5, 3.0)]
    df = spark.createDataFrame(rows, "k long, a double")
    stats = scaling.fit_scaler(df, ["a"]).collect()[0]
    assert stats["n"] == 2 and stats["mean"] == 2.0 and stats["scale"] == 1.0
    z = {r["k"]: r["a"] for r in scaling.standardize(df, scaling.scaler_params(scaling.fit_scaler(df, ["a"]))).collect()}
    assert z[2] is None and z[3] is None and z[4] is None


@pytest.mark.parametrize("missing", [None, float("nan"), float("inf")])
def test_correlation_drops_missing_pairwise(spark, missing):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, missing), (3.0, 5.0), (4.0, 9.0)], "x double, y double")
    r = {(row["col_a"], row["col_b"]): row["r"] for row in profiling.correlation_matrix(df, ["x", "y"]).collect()}
    assert r[("x", "y")] == pytest.approx(0.963123, abs=1e-6)
    assert r[("y", "x")] == r[("x", "y")]
    assert r[("x", "x")] == pytest.approx(1.0)


def test_correlation_with_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "x double, c double")
    r = {(row["col_a"], row["col_b"]): row["r"] for row in profiling.correlation_matrix(df, ["x", "c"]).collect()}
    assert r[("x", "c")] is None and r[("c", "c")] is None and r[("x", "x")] == pytest.approx(1.0)


def test_profile_counts_add_up(spark):
    rows = [(1.0,), (None,), (float("nan"),), (float("-inf"),), (3.0,), (3.0,)]
    df = spark.createDataFrame(rows, "a double")
    p = profiling.profile(df, ["a"]).collect()[0]
    assert (p["n_rows"], p["n_null"], p["n_nan"], p["n_inf"], p["n_finite"]) == (6, 1, 1, 1, 3)
    assert p["min"] == 1.0 and p["max"] == 3.0 and p["stddev"] == pytest.approx(math.sqrt(8 / 9))


def test_value_problems_lists_each_bad_value(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, float("nan"), float("inf")), (3, 1.0, 2.0)], "k long, a double, b double")
    got = sorted(tuple(r) for r in profiling.value_problems(df, "k", ["a", "b"]).collect())
    assert got == [(1, "a", "null"), (2, "a", "nan"), (2, "b", "infinite")]


def test_quantiles_are_elements_in_order(spark):
    df = spark.range(1000).select(F.col("id").cast("double").alias("v"))
    rows = profiling.approx_quantiles(df, ["v"], [0.1, 0.5, 0.9]).orderBy("q").collect()
    assert [r["value"] for r in rows] == sorted(r["value"] for r in rows)
    for r in rows:
        assert abs(r["value"] - r["q"] * 1000) <= 10


def test_iqr_outliers_match_brute_force(spark):
    # Small hand-made column with NULL, NaN and infinities that must never be flagged.
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0, -50.0, None, float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(i, v, 5.0) for i, v in enumerate(vals)], "k long, a double, c double")
    got = {r["k"]: r for r in profiling.iqr_outliers(df, "k", ["a", "c"]).collect()}
    finite = np.array([v for v in vals if v is not None and np.isfinite(v)])
    q1, q3 = np.quantile(finite, [0.25, 0.75], method="inverted_cdf")
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    expected = {i for i, v in enumerate(vals) if v is not None and np.isfinite(v) and (v < lo or v > hi)}
    assert set(got) == expected == {8, 9}
    assert all(r["column_name"] == "a" and r["q1"] == q1 and r["q3"] == q3 for r in got.values())


def test_iqr_outliers_without_finite_values(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan"))], "k long, a double")
    out = profiling.iqr_outliers(df, "k", ["a"])
    assert out.columns == ["k", "column_name", "value", "q1", "q3", "lower", "upper"] and out.count() == 0
