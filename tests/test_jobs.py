"""Whole jobs over the small and the odd tables, checked against brute force in pandas."""

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from sparkfit.functions import imaging
from sparkfit.plans import cards, features, tabular
from sparkfit.sources.image_files import IMAGE_EXTENSIONS
from sparkfit.streaming import jobs

NUMERIC = ["MedInc", "HouseAge", "AveRooms", "AveBedrms", "Population", "AveOccup", "Latitude", "Longitude", "MedHouseVal"]


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def image_rows(folder):
    """Current image files with split and class, computed directly in pandas."""
    f = table(folder, "image_files").sort_values("modificationTime").drop_duplicates("path", keep="last")
    ext = f.path.str.lower().str.rsplit(".", n=1).str[-1]
    parts = f.path.str.slice(len("/data/cards/")).str.split("/")
    keep = f.path.str.startswith("/data/cards/") & ext.isin(IMAGE_EXTENSIONS) & (parts.str.len() >= 3)
    f = f[keep].copy()
    f["split"] = parts[keep].str[0]
    f["class_name"] = parts[keep].str[1]
    return f


@pytest.mark.parametrize("which", ["small", "odd"])
def test_dedup_split_and_scaler(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = table(folder, "districts")
    distinct = raw.drop_duplicates("block_id")
    assert tabular.districts_dedup(spark, folder).count() == len(distinct)
    usable = distinct[np.isfinite(distinct[NUMERIC]).all(axis=1)]
    split = tabular.train_test_split(spark, folder).toPandas()
    assert len(split) == len(usable)
    assert (split.split == "test").sum() == math.ceil(0.2 * len(usable))
    stats = {r["column_name"]: r for r in tabular.fit_scaler(spark, folder).collect()}
    for c in NUMERIC:
        v = distinct[c][np.isfinite(distinct[c])]
        assert stats[c]["n"] == len(v)
        assert stats[c]["mean"] == pytest.approx(v.mean())
        assert stats[c]["scale"] == pytest.approx(v.std(ddof=0) or 1.0)


def test_regression_job_outputs(spark, small):
    out = tempfile.mkdtemp(prefix="regression-")
    preds = tabular.house_value_regression(spark, small, output_dir=out).toPandas()
    for name in ("quarantine", "scaler", "model", "test_mse", "predictions"):
        assert os.path.isdir(os.path.join(out, name))
    assert np.allclose(preds.offset, preds.predicted - preds.actual)
    mse = spark.read.parquet(os.path.join(out, "test_mse")).collect()[0]
    assert mse["n"] == len(preds)
    distinct = table(small, "districts").drop_duplicates("block_id")
    bad = (~np.isfinite(distinct[NUMERIC])).to_numpy().sum()
    problems = spark.read.parquet(os.path.join(out, "quarantine"))
    assert problems.count() == problems.select("block_id", "column_name").distinct().count() == bad > 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_listing_jobs_match_pandas(spark, request, which):
    folder = request.getfixturevalue(which)
    cur = image_rows(folder)
    splits = cards.read_image_splits(spark, folder).toPandas()
    assert sorted(splits.path) == sorted(cur.path)
    train_classes = sorted(cur[cur.split == "train"].class_name.unique())
    index = cards.class_index(spark, folder).orderBy("label").toPandas()
    assert list(index.class_name) == train_classes and list(index.label) == list(range(len(train_classes)))
    counts = cards.image_split_class_counts(spark, folder).toPandas()
    assert counts.n.sum() == len(cur)
    assert np.allclose(counts.groupby("split").share.sum(), 1.0)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decoding_and_quarantine(spark, request, which):
    folder = request.getfixturevalue(which)
    cur = image_rows(folder)
    ok = {}
    for p, content in zip(cur.path, cur.content):
        try:
            ok[p] = imaging.decode_rgb(content)
        except imaging.DecodeError:
            pass
    decoded = cards.read_rgb_images(spark, folder).toPandas()
    good = decoded[decoded.error.isna()]
    assert sorted(good.path) == sorted(ok)
    for _, row in good.head(20).iterrows():
        img = ok[row.path]
        assert (row.height, row.width) == img.shape[:2] and row.data == img.tobytes()
    q = cards.image_quarantine(spark, folder).toPandas()
    assert set(q[q.reason == "undecodable"].path) == set(cur.path) - set(ok) - set(cur[cur.length == 0].path)
    shapes = cards.tensor_shape_counts(spark, folder).toPandas()
    assert shapes.n.sum() == len(ok)


def test_feature_store_merge_is_idempotent(spark, odd):
    store_dir = tempfile.mkdtemp(prefix="store-")
    first = features.image_feature_store_upsert(spark, odd, store_dir).toPandas()
    second = features.image_feature_store_upsert(spark, odd, store_dir).toPandas()
    key = lambda df: sorted(zip(df.image_path, df.extracted_at))
    refused = features.feature_quarantine(spark, store_dir).count()
    third = features.image_feature_store_upsert(spark, odd, store_dir).toPandas()
    assert key(first) == key(second) == key(third)
    assert features.feature_quarantine(spark, store_dir).count() == refused > 0
    raw = table(odd, "image_features")
    valid = raw[raw.features.map(lambda a: a is not None and len(a) == 1280 and bool(np.isfinite(a).all()))]
    assert len(first) == valid.image_path.nunique()


def test_streams_equal_their_batch_versions(spark, odd):
    dedup = jobs.districts_stream_dedup(spark, odd).toPandas()
    assert sorted(dedup.block_id) == sorted(table(odd, "districts").block_id.unique())
    counts = jobs.image_stream_class_counts(spark, odd).toPandas()
    assert counts.n.sum() == len(image_rows(odd))
    store = jobs.image_feature_stream_upsert(spark, odd).toPandas()
    batch = features.image_feature_store_upsert(spark, odd).toPandas()
    assert sorted(zip(store.image_path, store.extracted_at)) == sorted(zip(batch.image_path, batch.extracted_at))
    ingested = jobs.card_image_stream_ingest(spark, odd).select("path").toPandas()
    good = cards.decodable_images(spark, odd).select("path").toPandas()
    assert sorted(ingested.path) == sorted(good.path)


def test_streams_read_tables_of_several_files(spark, odd):
    folder, out = tempfile.mkdtemp(prefix="parts-"), tempfile.mkdtemp(prefix="out-")
    for name in ("districts", "image_files", "image_features"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    spark.range(3).write.parquet(os.path.join(folder, "districts_old.parquet"))
    keys = lambda df, c: sorted(r[0] for r in df.select(c).collect())
    assert keys(jobs.districts_stream_dedup(spark, folder, out), "block_id") == keys(jobs.districts_stream_dedup(spark, odd), "block_id")
    assert keys(jobs.card_image_ingest(spark, folder), "path") == keys(jobs.card_image_ingest(spark, odd), "path")
    assert keys(jobs.image_feature_stream_upsert(spark, folder), "image_path") == keys(jobs.image_feature_stream_upsert(spark, odd), "image_path")
    assert sorted(jobs.image_stream_class_counts(spark, folder).collect()) == sorted(jobs.image_stream_class_counts(spark, odd).collect())
    late = spark.read.parquet(os.path.join(odd, "districts.parquet")).limit(1).selectExpr("-1L as block_id", "* except (block_id)")
    late.write.mode("append").parquet(os.path.join(folder, "districts.parquet"))
    assert keys(jobs.districts_stream_dedup(spark, folder, out), "block_id")[0] == -1


def test_stream_restart_adds_nothing(spark, small):
    out = tempfile.mkdtemp(prefix="restart-")
    first = jobs.districts_stream_dedup(spark, small, output_dir=out).count()
    again = jobs.districts_stream_dedup(spark, small, output_dir=out).count()
    assert first == again == table(small, "districts").block_id.nunique()


def test_head_training_history(spark, small):
    hist = features.card_head_training(spark, small).orderBy("epoch").toPandas()
    assert list(hist.epoch) == [1, 2, 3, 4, 5]
    assert np.isfinite(hist.train_loss).all() and (hist.train_loss > 0).all()
    assert hist.train_loss.iloc[-1] < hist.train_loss.iloc[0]


def test_confusion_adds_up(spark, small):
    out = tempfile.mkdtemp(prefix="confusion-")
    got = features.card_test_confusion(spark, small, output_dir=out).toPandas()
    rows = spark.read.parquet(os.path.join(out, "predictions")).toPandas()
    assert rows.image_path.is_unique and (rows.class_name == rows.image_path.str.split("/").str[4]).all()
    counts = rows.groupby(["class_name", "predicted_class"]).size()
    assert got.set_index(["class_name", "predicted_class"]).n.to_dict() == counts.to_dict()
    assert np.allclose(got.groupby("class_name").share.sum(), 1)
    scores = spark.read.parquet(os.path.join(out, "class_scores")).toPandas().set_index("class_name")
    for name, part in rows.groupby("class_name"):
        assert scores.recall[name] == pytest.approx((part.predicted_class == name).mean())


def test_late_older_rows_never_win(spark, small):
    """Stream feature rows in three files where older versions arrive last."""
    raw = table(small, "image_features")
    raw = raw[raw.features.map(lambda a: a is not None and len(a) == 1280 and bool(np.isfinite(a).all()))]
    path = raw.image_path.iloc[0]
    newest = raw[raw.image_path == path].iloc[[0]].copy()
    older = newest.copy()
    older["extracted_at"] = older.extracted_at - pd.Timedelta(days=30)
    older["features"] = [np.zeros(1280, dtype=np.float32)]
    broken = newest.copy()
    broken["extracted_at"] = broken.extracted_at + pd.Timedelta(days=1)
    broken["features"] = [np.full(1280, np.nan, dtype=np.float32)]  # made-up invalid vector
    landing = tempfile.mkdtemp(prefix="landing-")
    os.mkdir(os.path.join(landing, "image_features.parquet"))
    for i, part in enumerate([raw, older, broken]):
        part.to_parquet(os.path.join(landing, "image_features.parquet", f"part-{i}.parquet"), index=False,
                        coerce_timestamps="us", allow_truncated_timestamps=True)
    out = tempfile.mkdtemp(prefix="store-")
    q = jobs.start_image_feature_stream_upsert(spark, landing, out, max_files_per_trigger=1)
    q.awaitTermination()
    store = jobs.publish_feature_store(spark, out).toPandas().set_index("image_path")
    assert pd.Timestamp(store.loc[path, "extracted_at"]).tz_localize(None) == newest.extracted_at.iloc[0].tz_localize(None)
    assert not np.allclose(store.loc[path, "features"], 0.0)
    quarantine = spark.read.parquet(os.path.join(out, "published", "*", "quarantine")).toPandas()
    assert (quarantine.image_path == path).any()


def test_ingest_keeps_newest_version_even_if_undecodable(spark, small):
    """A replaced file whose newest bytes are broken has no decoded row; a late older version does not return."""
    from tests.test_imaging import png_bytes

    files = table(small, "image_files")
    t0 = files.modificationTime.min()
    good = png_bytes(np.full((3, 4, 3), 7, dtype=np.uint8), 2)
    rows = pd.DataFrame({
        "path": ["/data/cards/train/made up/a.png", "/data/cards/train/made up/a.png",
                 "/data/cards/train/made up/b.png", "/data/cards/train/made up/b.png"],
        "modificationTime": [t0 + pd.Timedelta(days=2), t0 + pd.Timedelta(days=1),
                             t0 + pd.Timedelta(days=1), t0 + pd.Timedelta(days=2)],
        "content": [b"broken bytes", good, good, good],  # made-up file contents
    })
    rows["length"] = rows.content.map(len)
    landing = tempfile.mkdtemp(prefix="landing-")
    os.mkdir(os.path.join(landing, "image_files.parquet"))
    for i in range(len(rows)):  # newest first for a.png, so the older version arrives late
        rows.iloc[[i]][["path", "modificationTime", "length", "content"]].to_parquet(
            os.path.join(landing, "image_files.parquet", f"part-{i}.parquet"), index=False,
            coerce_timestamps="us", allow_truncated_timestamps=True)
    out = jobs.card_image_stream_ingest(spark, landing, max_files_per_trigger=1).toPandas()
    assert list(out.path) == ["/data/cards/train/made up/b.png"]


def test_image_tree_on_disk(spark, small):
    """Write one PNG per embeddings row into a fresh tree and read it back with the binary file source."""
    from sparkfit.operators import images
    from sparkfit.sources import image_files as source
    from tests.test_imaging import png_bytes

    emb = table(small, "embeddings").head(60)
    root = tempfile.mkdtemp(prefix="image tree ")
    expected = {}
    for vec_id, emb_vec in zip(emb.vec_id, emb.embedding):
        label = int(np.argmax(emb_vec[:4]))
        split = "train" if vec_id % 10 < 8 else ("valid" if vec_id % 10 == 8 else "test")
        y, x, c = np.meshgrid(np.arange(8), np.arange(12), np.arange(3), indexing="ij")
        img = ((7 * vec_id + 13 * y + 29 * x + 53 * c) % 64 + 19 * label).astype(np.uint8)
        folder = os.path.join(root, split, f"class {label + 5}")
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, f"{vec_id:06d}.png")
        with open(path, "wb") as fh:
            fh.write(png_bytes(img, 2))
        expected[path] = (split, f"class {label + 5}", img)
    files = source.list_image_files(spark, root)
    splits = source.read_image_splits(files, root).toPandas()
    assert sorted(splits.path) == sorted(expected)
    assert all((r.split, r.class_name) == expected[r.path][:2] for r in splits.itertuples())
    decoded = images.decode_images(source.current_versions(source.image_files_in_tree(files, root))
                                   .select("path", "content")).toPandas()
    for r in decoded.itertuples():
        img = expected[r.path][2]
        assert r.error is None and (r.height, r.width) == (8, 12) and r.data == img.tobytes()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_outliers_match_pandas(spark, request, which):
    folder = request.getfixturevalue(which)
    d = table(folder, "districts").drop_duplicates("block_id")
    expected = set()
    for c in NUMERIC:
        v = d[c][np.isfinite(d[c])]
        q1, q3 = np.quantile(v, [0.25, 0.75], method="inverted_cdf")
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        expected |= {(k, c) for k in d.block_id[np.isfinite(d[c]) & ((d[c] < lo) | (d[c] > hi))]}
    got = {(r["block_id"], r["column_name"]) for r in tabular.districts_outliers(spark, folder).collect()}
    assert got == expected


def test_residuals_by_region_match_predictions(spark, odd):
    out = tempfile.mkdtemp(prefix="residuals-")
    got = tabular.house_value_residuals_by_region(spark, odd, output_dir=os.path.join(out, "cells")).toPandas()
    preds = tabular.house_value_regression(spark, odd, output_dir=os.path.join(out, "job")).toPandas()
    d = table(odd, "districts").drop_duplicates("block_id")[["block_id", "Latitude", "Longitude"]]
    p = preds.merge(d, on="block_id")
    p["lat_cell"], p["lon_cell"] = np.floor(p.Latitude), np.floor(p.Longitude)
    exp = p.groupby(["lat_cell", "lon_cell"]).offset.agg(
        n="size", mean_offset="mean", mae=lambda o: o.abs().mean(), rmse=lambda o: np.sqrt((o * o).mean())
    ).reset_index()
    m = exp.merge(got, on=["lat_cell", "lon_cell"], suffixes=("_e", ""))
    assert len(m) == len(exp) == len(got) and got.n.sum() == len(preds)
    assert (m.n_e == m.n).all()
    for c in ("mean_offset", "mae", "rmse"):
        assert np.allclose(m[f"{c}_e"], m[c], rtol=1e-7, atol=1e-9)


def test_feature_drift_counts_and_stored_means(spark, odd):
    f = table(odd, "image_features").sort_values("extracted_at").drop_duplicates("image_path", keep="last")
    ok = f.features.map(lambda v: v is not None and len(v) == 1280 and bool(np.isfinite(np.asarray(v, float)).all()))
    parts = f.image_path.str.slice(len("/data/cards/")).str.split("/")
    f = f[ok & f.image_path.str.startswith("/data/cards/") & (parts.str.len() >= 3)].copy()
    f["class_name"] = f.image_path.str.slice(len("/data/cards/")).str.split("/").str[1]
    n_stored = f.groupby("class_name").size()
    files = image_rows(odd)
    got = cards.image_feature_drift(spark, odd).toPandas().set_index("class_name")
    assert set(got.index) == set(n_stored.index) | set(files.class_name)
    assert (got.n_stored.reindex(n_stored.index) == n_stored).all()
    assert (got.n_stored.drop(n_stored.index) == 0).all()
    assert (got.n_current <= files.groupby("class_name").size().reindex(got.index, fill_value=0)).all()
    both = got[(got.n_stored > 0) & (got.n_current > 0)]
    assert both.distance.notna().all() and ((both.cosine >= -1 - 1e-9) & (both.cosine <= 1 + 1e-9)).all()
