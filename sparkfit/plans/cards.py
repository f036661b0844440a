"""Jobs over the card image file listing: listings, labels, decoding, transforms, quarantine.

Every job takes the folder holding the ``image_files`` table (a binary file
listing of the card tree: path, modificationTime, length, content) and the
tree's ``root``.  Jobs that only need paths never read file contents.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfit.operators import features, images, inference, labels, positions
from sparkfit.sources.image_files import (
    DEFAULT_ROOT, SPLITS, class_folder_files, current_versions, has_image_extension, image_files_in_tree,
    with_split_and_class,
)
from sparkfit.sources import image_files as image_source
from sparkfit.sources.tables import load_image_features, load_image_files
from sparkfit.session import new_output_dir, write_table

FILE_COLS = ["path", "modificationTime", "length", "content"]


def _paths(spark, tables_dir):
    return load_image_files(spark, tables_dir).select("path")


def current_image_files(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                        with_content: bool = True) -> DataFrame:
    """Current version of each image file at least two folders below ``root``, with split and class.

    Path predicates run before the per-path shuffle, so non-image files and
    files without a class never travel.
    """
    cols = FILE_COLS if with_content else FILE_COLS[:3]
    files = load_image_files(spark, tables_dir).select(*cols)
    tree = image_files_in_tree(files, root).drop("split", "class_name")
    return with_split_and_class(current_versions(tree), root).drop("_depth")


def training_dictionary(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """(label, class_name): class folders of the training tree holding an image file, in binary order."""
    train_root = root.rstrip("/") + "/train"
    return labels.class_index(class_folder_files(_paths(spark, tables_dir), train_root))


def class_index(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """The class dictionary of the training tree."""
    return training_dictionary(spark, tables_dir, root)


def encode_labels(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """(path, split, class_name, label) for every image file; label NULL for unknown classes."""
    files = image_files_in_tree(_paths(spark, tables_dir).distinct(), root)
    return labels.encode_labels(files.select("path", "split", "class_name"),
                                training_dictionary(spark, tables_dir, root)).select(
        "path", "split", "class_name", "label")


def decode_labels(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                  low: int = -1, high: int = 60) -> DataFrame:
    """(label, class_name) for labels low..high; NULL where the dictionary has no such label."""
    wanted = spark.range(low, high + 1).select(F.col("id").cast("int").alias("label"))
    return labels.decode_labels(wanted, training_dictionary(spark, tables_dir, root)).select("label", "class_name")


def read_image_folder(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT + "/train") -> DataFrame:
    """(path, class_name, length, content) of the current image files of one class-folder tree."""
    return image_source.read_image_folder(load_image_files(spark, tables_dir), root)


def read_image_splits(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                      splits: Sequence[str] = SPLITS) -> DataFrame:
    """(path, split, class_name) of the image files of the train, valid and test trees."""
    return image_source.read_image_splits(load_image_files(spark, tables_dir), root, splits)


def image_split_class_counts(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """(split, class_name, n, share): current image files per class and their share of the split."""
    files = image_files_in_tree(_paths(spark, tables_dir).distinct(), root)
    counts = files.groupBy("split", "class_name").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the (split, class) counts, one row per class and split.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


def image_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, modificationTime, length, n_versions) for every listed path, any extension."""
    files = load_image_files(spark, tables_dir).select("path", "modificationTime", "length")
    latest = F.max_by(F.struct("modificationTime", "length"), F.col("modificationTime"))
    return (files.groupBy("path")
                 .agg(latest.alias("_v"), F.count_distinct("modificationTime").cast("int").alias("n_versions"))
                 .select("path", "_v.modificationTime", "_v.length", "n_versions"))


def read_rgb_images(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every current image file decoded to RGB; undecodable or empty files carry error 'undecodable'."""
    files = current_image_files(spark, tables_dir, root).select("path", "split", "class_name", "content")
    return images.decode_images(files)


def card_folder_ingest(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Load a card tree on disk, ``root/<split>/<class>/...``, JPEG files included, as one labelled RGB table.

    Writes ``quarantine`` (path and reason of image files that are empty or can't be
    decoded) and returns the written ``images``: path, split, class_name, height,
    width and data.

    Spark's image source takes milliseconds for each file, however small.  So it
    gets copies of those files only that the decoder for PNG and BMP can't read.
    """
    out = output_dir or new_output_dir(spark, "card_folder")
    files = image_files_in_tree(image_source.read_image_contents(spark, root), root)
    first = write_table(images.decode_images(files, keep_undecodable=True), os.path.join(out, "decoded"))
    decoded, left = first.where("error is null").drop("content"), first.where("error is not null")
    bad = left.select("path", F.col("error").alias("reason"))
    if not left.isEmpty():
        copies = new_output_dir(spark, "card_folder_left")
        image_source.copy_files(left, root, copies)
        others = image_source.read_image_tree(spark, copies)
        others = others.withColumn("path", F.concat(F.lit(root), F.substring("path", len(copies) + 1, 1 << 30)))
        others = write_table(images.rgb_of_image_source(image_files_in_tree(others, root)), os.path.join(out, "decoded_left"))
        decoded = decoded.unionByName(others.where("error is null"))
        bad = others.where("error is not null").select("path", F.col("error").alias("reason"))
    empty = image_source.empty_image_files(spark, root).withColumn("reason", F.lit("empty"))
    write_table(bad.unionByName(empty), os.path.join(out, "quarantine"))
    return write_table(decoded.select("path", "split", "class_name", "height", "width", "data"),
                       os.path.join(out, "images"))


def decodable_images(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Current, decodable image files as RGB (path, split, class_name, height, width, data)."""
    files = current_image_files(spark, tables_dir, root).select("path", "split", "class_name", "content")
    return images.decode_images(files, only_decodable=True)


def resize_images(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                  size: tuple[int, int] = (128, 128)) -> DataFrame:
    """Every decodable image resized to 128 x 128 RGB with antialiased bilinear filtering."""
    return images.resize_images(decodable_images(spark, tables_dir, root).select("path", "height", "width", "data"),
                                size)


def images_to_tensors(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every decodable image as a channel-first float tensor at its own size."""
    return images.images_to_tensors(decodable_images(spark, tables_dir, root).select("path", "height", "width", "data"))


def transform_images(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                     size: tuple[int, int] = (128, 128)) -> DataFrame:
    """Decode, resize to 128 x 128 and convert to tensors in one stage, keeping split and class."""
    files = current_image_files(spark, tables_dir, root).select("path", "split", "class_name", "content")
    return images.transform_images(files, size)


def extract_features(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                     backbone: inference.BackboneFactory | None = None) -> DataFrame:
    """Backbone features of every decodable card image (the weight-free stand-in by default)."""
    backbone = backbone or inference.projection_backbone()
    return inference.extract_features(transform_images(spark, tables_dir, root), backbone)


def card_feature_extraction(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                            backbone: inference.BackboneFactory | None = None, backbone_name: str = "projection-stand-in",
                            output_dir: str | None = None) -> DataFrame:
    """Write one feature vector per current decodable image as a feature-store table."""
    files = current_image_files(spark, tables_dir, root).select("path", "content")
    feats = images.embed_images(files, backbone or inference.projection_backbone()).select(
        F.col("path").alias("image_path"), F.current_timestamp().alias("extracted_at"),
        F.lit(backbone_name).alias("backbone"), "features")
    return write_table(feats, output_dir or new_output_dir(spark, "card_features"))


def card_network_features(spark: SparkSession, tables_dir: str, model_path: str, root: str = DEFAULT_ROOT,
                          output_dir: str | None = None) -> DataFrame:
    """Run a network kept in an ONNX file over every current, decodable card image; returns the written features.

    The network takes (N, 3, 128, 128) images with values from 0 to 1.  Each image is
    decoded, resized and scored in one stage, so no pixels are stored or shuffled
    after that.
    """
    files = current_image_files(spark, tables_dir, root).select("path", "split", "class_name", "content")
    features_ = images.embed_images(files, inference.onnx_backbone(spark, model_path))
    return write_table(features_, output_dir or new_output_dir(spark, "card_network_features"))


def image_feature_drift(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                        backbone: inference.BackboneFactory | None = None) -> DataFrame:
    """Per class: the mean feature vector of a fresh extraction over the current images against
    the mean of the stored vectors (newest valid one per image).

    A large distance or low cosine for every class means the backbone has
    changed, so stored and fresh vectors must not be mixed in one training set.
    """
    stored = features.latest_usable(load_image_features(spark, tables_dir), root=root)
    files = current_image_files(spark, tables_dir, root).select("path", "class_name", "content")
    fresh = images.embed_images(files, backbone or inference.projection_backbone()).select("class_name", "features")
    return features.mean_vector_drift(stored, fresh)


def tensor_shape_counts(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """(shape, n): decodable images per tensor shape [3, height, width]."""
    files = current_image_files(spark, tables_dir, root).select("path", "content")
    return images.tensor_shape_counts(images.decode_images(files, keep_pixels=False, only_decodable=True))


def class_pixel_means(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per training class: images, pixels and the mean R, G, B byte over all decoded pixels."""
    train_root = root.rstrip("/") + "/train"
    files = load_image_files(spark, tables_dir).select(*FILE_COLS)
    current = current_versions(class_folder_files(files, train_root)).select("class_name", "content")
    sums = images.pixel_sums(current)
    return sums.groupBy("class_name").agg(
        F.count(F.lit(1)).alias("n_images"), F.sum("n_pixels").alias("n_pixels"),
        (F.sum("sum_r") / F.sum("n_pixels")).alias("mean_r"),
        (F.sum("sum_g") / F.sum("n_pixels")).alias("mean_g"),
        (F.sum("sum_b") / F.sum("n_pixels")).alias("mean_b"))


def image_quarantine(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                     output_dir: str | None = None) -> DataFrame:
    """(path, reason) for every current file that cannot serve as a labelled image; written as a table.

    Reasons by first match: not_image, no_class, empty, undecodable.  Only
    files passing the first three checks are decoded.
    """
    files = load_image_files(spark, tables_dir).select(*FILE_COLS)
    current = with_split_and_class(current_versions(files), root)
    reason = (F.when(~has_image_extension(), "not_image")
               .when(F.coalesce(F.col("_depth"), F.lit(0)) < 2, "no_class")
               .when(F.col("length") == 0, "empty"))
    tagged = current.select("path", "content", reason.alias("reason"))
    early = tagged.where(F.col("reason").isNotNull()).select("path", "reason")
    undecodable = (images.decode_images(tagged.where(F.col("reason").isNull()).select("path", "content"),
                                        keep_pixels=False)
                   .where(F.col("error").isNotNull()).select("path", F.lit("undecodable").alias("reason")))
    return write_table(early.unionByName(undecodable), output_dir or new_output_dir(spark, "image_quarantine"))


def image_rows_at_positions(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                            positions_: Sequence[int] = (0, 100, 6000)) -> DataFrame:
    """Training images at positions in (class_name, path) order, with their labels."""
    train_root = root.rstrip("/") + "/train"
    files = class_folder_files(_paths(spark, tables_dir).distinct(), train_root)
    at = positions.rows_at(files, ["class_name", "path"], positions_)
    return labels.encode_labels(at, training_dictionary(spark, tables_dir, root)).select(
        "pos", "path", "class_name", "label")


def feature_coverage(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per (split, class_name): current images, those with a valid stored vector, and those without."""
    from sparkfit.operators.features import is_valid_vector
    from sparkfit.sources.tables import load_image_features

    files = image_files_in_tree(_paths(spark, tables_dir).distinct(), root).select("path", "split", "class_name")
    valid = (load_image_features(spark, tables_dir).where(is_valid_vector())
             .select(F.col("image_path").alias("path")).distinct().withColumn("_has", F.lit(1)))
    joined = files.join(valid, "path", "left")
    return joined.groupBy("split", "class_name").agg(
        F.count(F.lit(1)).alias("n_images"), F.count("_has").alias("n_with_features")).withColumn(
        "n_without", F.col("n_images") - F.col("n_with_features"))


# ---------------------------------------------------------------- whole image jobs

def _labelled_image_features(feats: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train, valid, dictionary) from per-image features tagged with split and class_name."""
    index = labels.class_index(feats.where(F.col("split") == "train"))
    table = labels.encode_labels(feats, index).withColumnRenamed("path", "image_path")
    train = table.where((F.col("split") == "train") & F.col("label").isNotNull())
    valid = table.where((F.col("split") == "valid") & F.col("label").isNotNull())
    return train, valid, index


def card_classifier_training(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                             backbone: inference.BackboneFactory | None = None, dim: int = 1280,
                             output_dir: str | None = None, **kw) -> DataFrame:
    """Whole image job: decode, resize to 128 x 128, backbone features, head trained five
    epochs; returns the loss history.  Features are written once, then the head trains on them."""
    from sparkfit.plans.features import train_head

    out = output_dir or new_output_dir(spark, "card_classifier_training")
    files = current_image_files(spark, tables_dir, root).select("path", "split", "class_name", "content")
    feats = images.embed_images(files, backbone or inference.projection_backbone())
    feats = write_table(feats, os.path.join(out, "features"))
    train, valid, index = _labelled_image_features(feats)
    return train_head(train, valid, index, dim, out, **kw)


def card_pixel_head_training(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                             output_dir: str | None = None, **kw) -> DataFrame:
    """Image-folder job with the pooling stand-in backbone (2 x 2 channel means, 12 features)."""
    from sparkfit.plans.features import train_head

    out = output_dir or new_output_dir(spark, "card_pixel_head_training")
    files = current_image_files(spark, tables_dir, root).select("path", "split", "class_name", "content")
    feats = write_table(images.grid_features(files), os.path.join(out, "features"))
    train, valid, index = _labelled_image_features(feats)
    return train_head(train, valid, index, 12, out, **kw)


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

IMAGE_TREE_CTE = r"""
paths AS (SELECT DISTINCT path FROM image_files),
img AS (
  SELECT path, parts[1] AS split, parts[2] AS class_name
  FROM (SELECT path, string_split(substr(path, 13), '/') AS parts FROM paths
        WHERE starts_with(path, '/data/cards/')
          AND regexp_matches(path, '(?i)\.(png|bmp|jpg|jpeg|ppm|pgm|tif|tiff|webp)$'))
  WHERE len(parts) >= 3
),
dict AS (
  SELECT CAST(row_number() OVER (ORDER BY class_name) - 1 AS INTEGER) AS label, class_name
  FROM (SELECT DISTINCT class_name FROM img WHERE split = 'train')
)"""

CLASS_INDEX_SQL = "WITH" + IMAGE_TREE_CTE + "\nSELECT label, class_name FROM dict"

ENCODE_LABELS_SQL = "WITH" + IMAGE_TREE_CTE + """
SELECT path, split, img.class_name, label FROM img LEFT JOIN dict USING (class_name)
"""

DECODE_LABELS_SQL = "WITH" + IMAGE_TREE_CTE + """
SELECT CAST(r.label AS INTEGER) AS label, dict.class_name
FROM range(-1, 61) r(label) LEFT JOIN dict ON dict.label = r.label
"""

READ_IMAGE_SPLITS_SQL = "WITH" + IMAGE_TREE_CTE + """
SELECT path, split, class_name FROM img WHERE split IN ('train', 'valid', 'test')
"""

IMAGE_SPLIT_CLASS_COUNTS_SQL = "WITH" + IMAGE_TREE_CTE + """
SELECT split, class_name, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM img GROUP BY split, class_name
"""

IMAGE_LATEST_VERSIONS_SQL = """
SELECT path, modificationTime, length, CAST(n_versions AS INTEGER) AS n_versions FROM (
  SELECT path, modificationTime, length,
         row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC) AS r,
         count(DISTINCT modificationTime) OVER (PARTITION BY path) AS n_versions
  FROM image_files
) WHERE r = 1
"""

READ_IMAGE_FOLDER_SQL = r"""
WITH cur AS (
  SELECT path, length, content FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC) AS r FROM image_files
  ) WHERE r = 1
)
SELECT path, parts[1] AS class_name, length, content
FROM (SELECT *, string_split(substr(path, 19), '/') AS parts FROM cur
      WHERE starts_with(path, '/data/cards/train/')
        AND regexp_matches(path, '(?i)\.(png|bmp|jpg|jpeg|ppm|pgm|tif|tiff|webp)$'))
WHERE len(parts) >= 2
"""

IMAGE_ROWS_AT_POSITIONS_SQL = "WITH" + IMAGE_TREE_CTE + """
SELECT pos, path, class_name, label FROM (
  SELECT CAST(row_number() OVER (ORDER BY class_name, path) - 1 AS BIGINT) AS pos, path, class_name
  FROM img WHERE split = 'train'
) LEFT JOIN dict USING (class_name)
WHERE pos IN (0, 100, 6000)
"""

FEATURE_COVERAGE_SQL = "WITH" + IMAGE_TREE_CTE + """,
valid AS (
  SELECT DISTINCT image_path AS path FROM image_features
  WHERE features IS NOT NULL AND len(features) = 1280
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
)
SELECT split, class_name, CAST(count(*) AS BIGINT) AS n_images,
       CAST(count(valid.path) AS BIGINT) AS n_with_features,
       CAST(count(*) - count(valid.path) AS BIGINT) AS n_without
FROM img LEFT JOIN valid USING (path) GROUP BY split, class_name
"""
