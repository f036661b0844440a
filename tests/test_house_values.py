"""Cross-validation, prediction ranges and stream training of the house value model, against NumPy."""

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest

from sparkfit.operators import nearby, profiling
from sparkfit.plans import house_values
from sparkfit.sources.tables import DISTRICT_FEATURES, DISTRICT_NUMERIC, DISTRICT_SCHEMA, DISTRICT_TARGET
from sparkfit.streaming import training


def usable(folder):
    d = pd.read_parquet(os.path.join(folder, "districts.parquet")).drop_duplicates("block_id")
    d = d[np.isfinite(d[DISTRICT_NUMERIC].astype(float)).all(axis=1)]
    d["h"] = [hashlib.md5(f"42:{b}".encode()).hexdigest() for b in d.block_id]
    return d.sort_values(["h", "block_id"]).reset_index(drop=True)


def least_squares(d):
    x = np.column_stack([d[DISTRICT_FEATURES], np.ones(len(d))])
    return np.linalg.lstsq(x, d[DISTRICT_TARGET], rcond=None)[0]


def test_cross_validation_agrees_with_refits(spark, small):
    d = usable(small)
    fold, errors = np.arange(len(d)) % 5, {}
    for penalty in (0.001, 0.01, 0.1, 1.0):
        for f in range(5):
            rest, own = d[fold != f], d[fold == f]
            mean, scale = rest[DISTRICT_NUMERIC].mean(), rest[DISTRICT_NUMERIC].std(ddof=0)
            z = (rest[DISTRICT_NUMERIC] - mean) / scale
            x, y = z[DISTRICT_FEATURES].to_numpy(), z[DISTRICT_TARGET].to_numpy()
            w = np.linalg.solve(x.T @ x / len(x) + penalty * np.eye(8), x.T @ y / len(x))
            predicted = ((own[DISTRICT_FEATURES] - mean[DISTRICT_FEATURES]) / scale[DISTRICT_FEATURES]) @ w * scale[DISTRICT_TARGET] + mean[DISTRICT_TARGET]
            errors.setdefault(penalty, []).append(((predicted - own[DISTRICT_TARGET]) ** 2).mean())
    found = {r.penalty: r for r in house_values.house_value_cross_validation(spark, small).collect()}
    for penalty, e in errors.items():
        assert found[penalty].mean_mse == pytest.approx(np.mean(e), rel=1e-8)
        assert found[penalty].std_mse == pytest.approx(np.std(e), rel=1e-6)
    assert [p for p, r in found.items() if r.selected] == [min(errors, key=lambda p: np.mean(errors[p]))]


def test_ranges_hold_their_share(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.1")
    found = house_values.house_value_intervals(spark, folder, output_dir=str(tmp_path / "out")).toPandas()
    d = usable(folder)
    test, train = d[:math.ceil(0.2 * len(d))], d[math.ceil(0.2 * len(d)):]
    assert sorted(found.block_id) == sorted(test.block_id)
    assert (found.lower <= found.predicted).all() and (found.predicted <= found.upper).all()
    covered = found.actual.between(found.lower, found.upper).mean()
    assert 0.82 <= covered <= 0.97
    low, high = np.percentile(train[DISTRICT_TARGET], [5, 95])
    assert (found.upper - found.lower).median() < high - low
    assert spark.read.parquet(str(tmp_path / "out" / "coverage")).first().covered == pytest.approx(covered)


@pytest.mark.parametrize("rows", [0, 1, 2, 6])
def test_few_districts(spark, small, tmp_path, rows):
    spark.createDataFrame(spark.read.parquet(f"{small}/districts.parquet").dropna().limit(rows).collect(), DISTRICT_SCHEMA).write.parquet(
        str(tmp_path / "districts.parquet"))
    ranges = house_values.house_value_intervals(spark, str(tmp_path)).toPandas()
    assert len(ranges) == math.ceil(0.2 * rows) and np.isfinite(ranges.to_numpy(float)).all()
    assert house_values.house_value_cross_validation(spark, str(tmp_path)).count() == 4
    assert training.house_value_stream_training(spark, str(tmp_path)).count() == 9


@pytest.mark.parametrize("n", [1, 2, 4000, 15_000, 29_999, 30_000])
def test_nth_smallest(spark, n):
    values = np.round(np.random.default_rng(1).lognormal(0, 4, 30_000), 2)
    values[:9000] = 1.5  # a very common value
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    assert profiling.nth_smallest(df, "v", n, buckets=16, sortable=100) == np.sort(values)[n - 1]


def test_stream_training_in_any_order_and_after_a_restart(spark, data_root, tmp_path):
    stored = pd.read_parquet(os.path.join(data_root, "sf0.01", "districts.parquet"))
    whole = usable(os.path.join(data_root, "sf0.01"))
    source, out = tmp_path / "districts.parquet", str(tmp_path / "out")
    source.mkdir()
    shuffled = stored.sample(frac=1, random_state=2)
    for i, part in enumerate(np.array_split(np.arange(len(shuffled)), 4)):
        shuffled.iloc[part].to_parquet(source / f"{i}.parquet", index=False)
        if i == 1:  # two files, then a stop, and the rest after a restart
            training.house_value_stream_training(spark, str(tmp_path), out, max_files_per_trigger=1)
    shuffled[:50].to_parquet(source / "again.parquet", index=False)
    model = {r.name: r for r in training.house_value_stream_training(spark, str(tmp_path), out, max_files_per_trigger=1).collect()}
    assert {r.n_districts for r in model.values()} == {len(whole)}
    theta = np.array([model[c].value for c in [*DISTRICT_FEATURES, "bias"]])
    assert np.allclose(theta, least_squares(whole), rtol=1e-6, atol=1e-9)
    quarantined = spark.read.parquet(f"{out}/quarantine").select("block_id").distinct().count()
    assert quarantined == stored.block_id.nunique() - len(whole)

    # A batch that is replayed after a stop appends its sums and its model once more.
    for name in ("moments", "models"):
        log = spark.read.parquet(f"{out}/{name}")
        spark.createDataFrame(log.where("version = 1").collect(), log.schema).write.mode("append").parquet(f"{out}/{name}")
    shuffled[:9].to_parquet(source / "later.parquet", index=False)
    again = {r.name: r for r in training.house_value_stream_training(spark, str(tmp_path), out).collect()}
    assert {name: (r.value, r.n_districts) for name, r in again.items()} == {name: (r.value, r.n_districts) for name, r in model.items()}


def nearest_values(d, others, k):
    """Mean value of the ``k`` nearest other rows for each row of ``d``, by comparing all pairs."""
    grid = lambda t: np.column_stack([5 * np.round(t.Latitude * 100), 4 * np.round(t.Longitude * 100)]).astype(int)
    places, means = grid(others), []
    for place, key in zip(grid(d), d.block_id, strict=True):
        order = np.lexsort((others.block_id, ((places - place) ** 2).sum(axis=1)))
        order = order[others.block_id.to_numpy()[order] != key][:k]
        means.append(others[DISTRICT_TARGET].to_numpy()[order].mean() if len(order) else np.nan)
    return np.array(means)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_neighbours_enter_the_regression(spark, data_root, tmp_path, folder):
    d = usable(os.path.join(data_root, folder))
    n_test = math.ceil(0.2 * len(d))
    d["near"] = nearest_values(d, d[n_test:], 10)
    columns = [*DISTRICT_NUMERIC, "near"]
    mean, scale = d[columns].mean(), d[columns].std(ddof=0)
    z = (d[columns] - mean) / scale
    x = np.column_stack([z[[*DISTRICT_FEATURES, "near"]], np.ones(len(d))])
    theta, first, second = np.zeros(10), np.zeros(10), np.zeros(10)
    xt, yt = x[n_test:], z[DISTRICT_TARGET].to_numpy()[n_test:]
    for t in range(1, 501):
        slope = 2 * xt.T @ (xt @ theta - yt) / len(xt)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        theta = theta - 0.01 * first / (1 - 0.9 ** t) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    expected = d[:n_test].assign(predicted=(x[:n_test] @ theta) * scale[DISTRICT_TARGET] + mean[DISTRICT_TARGET]).sort_values("block_id")
    found = house_values.house_value_neighbour_regression(spark, os.path.join(data_root, folder), output_dir=str(tmp_path / "out")).toPandas().sort_values("block_id")
    assert found.block_id.tolist() == expected.block_id.tolist()
    assert np.allclose(found.neighbour_value, expected.near)
    assert np.allclose(found.actual, expected[DISTRICT_TARGET])
    assert np.allclose(found.predicted, expected.predicted)


def test_few_and_crowded_neighbours(spark):
    # Many rows share one place, one is far away, and one has no coordinates.
    rows = [(i, float(i), 1.0, 1.0) for i in range(40)] + [(40, 100.0, 80.0, -170.0), (41, 7.0, None, 1.0)]
    df = spark.createDataFrame(rows, "key long, value double, x double, y double")
    found = {r.key: r.near for r in nearby.nearby_mean(df, df, "key", "value", "x", "y", k=3, name="near").collect()}
    assert [found[i] for i in (0, 1, 2, 3, 39, 40, 41)] == [2.0, 5 / 3, 4 / 3, 1.0, 1.0, 1.0, None]
    alone = df.where("key = 5")
    assert nearby.nearby_mean(alone, alone, "key", "value", "x", "y", name="near").first().near is None
    assert nearby.nearby_mean(df.limit(0), df, "key", "value", "x", "y", name="near").count() == 0
