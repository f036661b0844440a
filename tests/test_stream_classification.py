"""Naming the cards on images that arrive as a stream."""

import os

from sparkfit.plans import cards
from sparkfit.streaming import training


def test_late_versions_and_a_restart(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    expected = cards.decodable_images(spark, folder).where("split = 'test'").select("path", "class_name").toPandas()
    files = spark.read.parquet(f"{folder}/image_files.parquet")
    stored = files.orderBy("modificationTime", ascending=False).collect()  # newest first, so all others are late
    source, out = tmp_path / "image_files.parquet", str(tmp_path / "out")
    source.mkdir()
    for i in range(3):
        spark.createDataFrame(stored[len(stored) * i // 3:len(stored) * (i + 1) // 3], files.schema).write.mode("append").parquet(str(source))
        if i == 1:
            training.card_stream_classification(spark, str(tmp_path), out, max_files_per_trigger=2)
    found = training.card_stream_classification(spark, str(tmp_path), out).toPandas()
    assert sorted(zip(found.path, found.class_name)) == sorted(zip(expected.path, expected.class_name))
    classes = spark.read.parquet(f"{out}/classifier").count()
    assert found.probability.between(1 / classes, 1).all()


def test_most_cards_are_named_right(spark, data_root):
    found = training.card_stream_classification(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert len(found) > 400 and (found.predicted_class == found.class_name).mean() > 0.8


def test_no_images(spark, small, tmp_path):
    spark.read.parquet(f"{small}/image_files.parquet").limit(0).write.parquet(str(tmp_path / "image_files.parquet"))
    assert training.card_stream_classification(spark, str(tmp_path)).count() == 0
