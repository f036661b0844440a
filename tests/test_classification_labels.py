"""Class dictionary, cross-entropy, batch losses and head training against NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfit.operators import features, labels
from sparkfit.sources import image_files


def test_class_index_sorts_binary_strings(spark):
    df = spark.createDataFrame([(n,) for n in ["b", "b", "a", "Z", "10", "2"]], "class_name string")
    got = [(r["label"], r["class_name"]) for r in labels.class_index(df).orderBy("label").collect()]
    assert got == [(0, "10"), (1, "2"), (2, "Z"), (3, "a"), (4, "b")]


def test_encode_and_decode_labels(spark):
    index = labels.class_index(spark.createDataFrame([("x",), ("y",)], "class_name string"))
    enc = {r["class_name"]: r["label"] for r in labels.encode_labels(
        spark.createDataFrame([("y",), ("q",)], "class_name string"), index).collect()}
    assert enc == {"y": 1, "q": None}
    dec = {r["label"]: r["class_name"] for r in labels.decode_labels(
        spark.createDataFrame([(0,), (5,)], "label int"), index).collect()}
    assert dec == {0: "x", 5: None}


def test_folder_classes_take_the_first_folder(spark):
    rows = [("/r/ace of x/sub/UP.PNG",), ("/r/a+b/grey.png",), ("/r/a+b/notes.txt",), ("/r/top.png",)]
    files = spark.createDataFrame(rows, "path string")
    got = sorted((r["path"], r["class_name"]) for r in image_files.class_folder_files(files, "/r").collect())
    assert got == [("/r/a+b/grey.png", "a+b"), ("/r/ace of x/sub/UP.PNG", "ace of x")]


def synthetic(spark, n=150, d=6, k=3, seed=0):
    """Separable made-up rows for training tests."""
    rng = np.random.default_rng(seed)
    y = rng.integers(0, k, size=n)
    centres = rng.normal(scale=2.0, size=(k, d))
    x = centres[y] + rng.normal(size=(n, d))
    rows = [(f"p{i:04d}", int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "key string, label int, features array<float>"), x.astype(np.float32).astype(np.float64), y


def numpy_adam(x, y, orders, k, lr=0.001, bs=32):
    """Mini-batch Adam on softmax cross-entropy in plain NumPy (test reference)."""
    theta = np.zeros((k, x.shape[1] + 1))
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    t = 0
    for order in orders:
        for s in range(0, len(order), bs):
            idx = order[s:s + bs]
            xb, yb = x[idx], y[idx]
            z = xb @ theta[:, :-1].T + theta[:, -1]
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(idx)), yb] -= 1
            g = np.column_stack([p.T @ xb, p.sum(axis=0)]) / len(idx)
            t += 1
            m = 0.9 * m + 0.1 * g
            v = 0.999 * v + 0.001 * g * g
            theta -= lr * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return theta


def test_join_small_broadcasts_only_counted_small_sides(spark):
    from sparkfit.operators.lookups import join_small

    big = spark.range(0, 50).withColumn("k", (F.col("id") % 7).cast("int"))
    side = spark.range(0, 5).select(F.col("id").cast("int").alias("k"), (F.col("id") * 10).alias("v"))
    small_plan = join_small(big, side, "k", "left")
    large_plan = join_small(big, side, "k", "left", max_rows=4)
    assert "BroadcastHashJoin" in small_plan._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, small_plan.collect())) == sorted(map(tuple, large_plan.collect()))
    assert small_plan.where(F.col("v").isNull()).count() == 14  # keys 5 and 6 have no match


def test_mean_vector_drift_matches_numpy(spark):
    rng = np.random.default_rng(3)
    schema = "class_name string, features array<float>"
    # Made-up vectors: class "a" in both runs, "b" in the stored run only, "c" with
    # a different vector length in the fresh run, and a row without a class.
    stored = [("a", rng.normal(size=4).astype(np.float32).tolist()) for _ in range(7)]
    stored += [("b", [1.0, 2.0, 3.0, 4.0]), ("c", [0.0, 0.0, 0.0, 1.0]), (None, [9.0, 9.0, 9.0, 9.0])]
    fresh = [("a", rng.normal(loc=0.5, size=4).astype(np.float32).tolist()) for _ in range(5)]
    fresh += [("c", [1.0, 1.0])]
    got = {r["class_name"]: r for r in features.mean_vector_drift(
        spark.createDataFrame(stored, schema), spark.createDataFrame(fresh, schema)).collect()}
    assert set(got) == {"a", "b", "c"}
    ma = np.mean([np.array(v, dtype=np.float64) for c, v in stored if c == "a"], axis=0)
    mb = np.mean([np.array(v, dtype=np.float64) for c, v in fresh if c == "a"], axis=0)
    a = got["a"]
    assert (a["n_stored"], a["n_current"]) == (7, 5)
    assert a["distance"] == pytest.approx(np.linalg.norm(ma - mb), rel=1e-9)
    assert a["cosine"] == pytest.approx(ma @ mb / (np.linalg.norm(ma) * np.linalg.norm(mb)), rel=1e-9)
    assert a["max_shift"] == pytest.approx(np.abs(ma - mb).max(), rel=1e-9)
    assert (got["b"]["n_stored"], got["b"]["n_current"], got["b"]["distance"]) == (1, 0, None)
    assert (got["c"]["n_current"], got["c"]["distance"], got["c"]["cosine"]) == (1, None, None)
