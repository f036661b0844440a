"""Positions, splits, batches and the moment-based linear fit."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.operators import positions, regression


def test_split_sizes_and_seeded_members(spark):
    df = spark.range(1, 12).withColumnRenamed("id", "key")
    split = {r["key"]: r["split"] for r in positions.train_test_split(df, "key", 0.2, 42).collect()}
    assert sorted(k for k, s in split.items() if s == "test") == [5, 6, 8]
    assert len(split) == 11


def test_split_is_exact_and_partition_independent(spark):
    df = spark.range(0, 5003).withColumnRenamed("id", "key")
    a = positions.train_test_split(df.repartition(1), "key").where("split = 'test'")
    b = positions.train_test_split(df.repartition(7), "key").where("split = 'test'")
    keys_a = {r["key"] for r in a.collect()}
    assert len(keys_a) == math.ceil(0.2 * 5003)
    assert keys_a == {r["key"] for r in b.collect()}


def test_positions_match_a_global_sort(spark):
    rng = np.random.default_rng(1)
    keys = [int(k) for k in rng.permutation(2000)]
    df = spark.createDataFrame([(k, f"s{k % 17}") for k in keys], "k long, g string").repartition(5)
    got = {r["k"]: r["pos"] for r in positions.with_position(df, ["g", "k"]).collect()}
    expected = {k: i for i, k in enumerate(sorted(keys, key=lambda k: (f"s{k % 17}", k)))}
    assert got == expected


def test_batches_keep_the_short_last_one(spark):
    df = spark.range(70).withColumnRenamed("id", "pos")
    sizes = [r["n"] for r in positions.collate_batches(positions.assign_batches(df), "pos").orderBy("batch_id").collect()]
    assert sizes == [32, 32, 6]


def test_epoch_orders_are_permutations_that_differ(spark):
    df = spark.range(300).withColumnRenamed("id", "key")
    orders = positions.shuffle_epochs(df, "key", [1, 2], seed=42).collect()
    by_epoch = {e: {r["key"]: r["pos"] for r in orders if r["epoch"] == e} for e in (1, 2)}
    for e in (1, 2):
        assert sorted(by_epoch[e].values()) == list(range(300))
    assert by_epoch[1] != by_epoch[2]


def brute_force_adam(x, y, lr=0.01, steps=500):
    """Row-by-row full-batch Adam on mean squared error (test reference)."""
    X = np.column_stack([x, np.ones(len(x))])
    theta = np.zeros(X.shape[1])
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    losses = []
    for t in range(1, steps + 1):
        err = X @ theta - y
        losses.append(float(np.mean(err ** 2)))
        g = 2 * X.T @ err / len(y)
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        theta = theta - lr * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return theta, losses


def test_adam_hand_case(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1) for x in (1, 2, 3, 4)], "x double, y double")
    fit = regression.fit_linear(df, ["x"], "y", epochs=500)
    assert fit.trace[0][0] == pytest.approx(0.01) and fit.trace[0][1] == pytest.approx(0.01)
    assert fit.weights[0] == pytest.approx(1.775951, abs=1e-6) and fit.bias == pytest.approx(1.629915, abs=1e-6)
    assert fit.losses[0] == pytest.approx(41.0) and fit.losses[1] == pytest.approx(40.53135, abs=1e-5)


def test_adam_matches_row_by_row_training(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    y = x @ np.array([0.5, -1.0, 2.0]) + 0.3 + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, y double")
    fit = regression.fit_linear(df.repartition(4), ["a", "b", "c"], "y")
    theta, losses = brute_force_adam(x, y)
    assert np.allclose(np.r_[fit.weights, fit.bias], theta, atol=1e-9)
    assert np.allclose(fit.losses, losses, atol=1e-9)
    exact = regression.fit_linear(df, ["a", "b", "c"], "y", solver="normal")
    ls = np.linalg.lstsq(np.column_stack([x, np.ones(200)]), y, rcond=None)[0]
    assert np.allclose(np.r_[exact.weights, exact.bias], ls, atol=1e-9)


def test_mean_squared_error(spark):
    df = spark.createDataFrame([(1.0, 0.0), (3.0, 1.0)], "prediction double, target double")
    r = regression.mean_squared_error(df).collect()[0]
    assert r["n"] == 2 and r["mse"] == pytest.approx(2.5)
