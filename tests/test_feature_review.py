"""The extraction worklist, the label audit and the correlations of stored features, against pandas and NumPy."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkfit.operators.vector_correlation import vector_correlations
from sparkfit.plans import cards, feature_review


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_backlog(spark, tables):
    current = cards.decodable_images(spark, tables).select("path").toPandas().path
    files = spark.read.parquet(f"{tables}/image_files.parquet").groupBy("path").agg(F.max("modificationTime").alias("t")).toPandas()
    stored = spark.read.parquet(f"{tables}/image_features.parquet").toPandas()
    stored["valid"] = [v is not None and len(v) == 1280 and np.isfinite(np.array(v, float)).all() for v in stored.features]
    expected = {}
    for path, t in files[files.path.isin(current)].itertuples(index=False):
        own = stored[stored.image_path == path]
        valid = own[own.valid]
        if not len(valid) or valid.extracted_at.max() < t:
            expected[path] = "missing" if not len(own) else "invalid" if not len(valid) else "stale"
    found = feature_review.image_extraction_backlog(spark, tables).collect()
    assert {r.path: r.reason for r in found} == expected and len(found) == len(expected)


def test_moved_images_are_suspects(spark, data_root, tmp_path):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.1", "image_features.parquet"))
    # Made-up mistakes: one image in a hundred lies in the next class's folder.
    moved = F.crc32("image_path") % 100 == 0
    path = F.regexp_replace("image_path", "/(train|valid|test)/[^/]+/", "/$1/queen of hearts/")
    stored.withColumn("image_path", F.when(moved, path).otherwise(F.col("image_path"))).write.parquet(
        str(tmp_path / "image_features.parquet"))
    wrong = {r[0] for r in stored.where(moved & ~F.col("image_path").contains("/queen of hearts/")).select(path).distinct().collect()}
    found = feature_review.card_label_audit(spark, str(tmp_path), output_dir=str(tmp_path / "out")).toPandas()
    assert len(found) >= 1000 and found.probability.between(0, 1).all()
    assert found.suspect[found.image_path.isin(wrong)].mean() >= 0.9
    assert found.suspect[~found.image_path.isin(wrong)].mean() <= 0.05
    review = spark.read.parquet(str(tmp_path / "out" / "suspects")).toPandas()
    assert sorted(review.image_path) == sorted(found.image_path[found.suspect])


def test_correlations_agree_with_pandas(spark):
    rng = np.random.default_rng(2)
    x = np.float32(rng.normal(size=(300, 1)) * rng.normal(size=(1, 90)) + rng.normal(size=(300, 90)) + 1000)
    x[:, 5], x[:, 6], x[0, 6] = 0.1, 0.1, np.nan  # constant
    x[rng.random(x.shape) < 0.002] = np.inf
    x[3, 7], x[1:, 8] = np.nan, np.nan  # the last has one value only
    rows = [(None if i == 9 else v[:50] if i == 10 else v,) for i, v in enumerate(x.tolist())]
    found = vector_correlations(spark.createDataFrame(rows, "features array<float>").repartition(5), 90).toPandas()
    kept = pd.DataFrame(np.delete(x, [9, 10], axis=0).astype(float)).replace([np.inf, -np.inf], np.nan)
    r = kept.corr(min_periods=2).to_numpy()
    r[[5, 6]], r[:, [5, 6]] = np.nan, np.nan
    present = kept.notna().to_numpy().astype(int)
    assert len(found) == 90 * 91 // 2 and (found.dim_a <= found.dim_b).all()
    assert (found.n == (present.T @ present)[found.dim_a, found.dim_b]).all()
    assert np.allclose(found.r.astype(float), r[found.dim_a, found.dim_b], atol=1e-9, equal_nan=True)


def test_no_vectors(spark):
    empty = vector_correlations(spark.createDataFrame([(None,)], "features array<float>"), 4)
    assert [tuple(r) for r in empty.where("n = 0 and r is null").select("dim_a", "dim_b").collect()] == [(a, b) for a in range(4) for b in range(a, 4)]


def test_all_stored_dimensions_correlate(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = feature_review.image_feature_correlation(spark, folder)
    assert found.count() == 1280 * 1281 // 2
    newest = spark.read.parquet(f"{folder}/image_features.parquet").toPandas().sort_values("extracted_at").drop_duplicates("image_path", keep="last")
    x = pd.DataFrame(np.stack([v for v in newest.features if v is not None and len(v) == 1280]).astype(float)[:, [0, 77, 1279]]).corr().to_numpy()
    some = {(r.dim_a, r.dim_b): r.r for r in found.where("dim_a in (0, 77, 1279) and dim_b in (0, 77, 1279)").collect()}
    for i, a in enumerate([0, 77, 1279]):
        for j, b in enumerate([0, 77, 1279]):
            if a <= b:
                assert some[a, b] == pytest.approx(x[i, j], abs=1e-9)
