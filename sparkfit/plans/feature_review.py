"""Jobs that review stored card features: what is left to extract, doubtful labels and redundant dimensions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions.columns import seeded_hash
from sparkfit.operators import images
from sparkfit.operators.features import FEATURE_DIM, is_valid_vector
from sparkfit.operators.nearest_mean import class_sums, classify
from sparkfit.operators.vector_correlation import vector_correlations
from sparkfit.plans.cards import current_image_files
from sparkfit.plans.features import usable_features
from sparkfit.session import new_output_dir, write_table
from sparkfit.sources.image_files import DEFAULT_ROOT, current_versions
from sparkfit.sources.tables import load_image_features


def image_extraction_backlog(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, output_dir: str | None = None) -> DataFrame:
    """List the current card images that the next feature extraction has to read, and why.

    A reason is 'missing' (no stored row), 'invalid' (no usable vector) or 'stale'
    (all usable vectors are older than the file).  The stored vectors are reduced to
    a date per image first, and only files with a reason are decoded, to leave out
    those that no extraction could read.  Returns the written worklist.
    """
    stored = load_image_features(spark, tables_dir).groupBy(F.col("image_path").alias("path")).agg(
        F.max(F.when(is_valid_vector(), F.col("extracted_at"))).alias("extracted_at"), F.lit(True).alias("stored"))
    reason = (F.when(F.col("stored").isNull(), "missing").when(F.col("extracted_at").isNull(), "invalid")
               .when(F.col("extracted_at") < F.col("modificationTime"), "stale"))
    waiting = current_image_files(spark, tables_dir, root).join(stored, "path", "left").withColumn("reason", reason)
    waiting = waiting.where("reason is not null").select("path", "split", "class_name", "modificationTime", "reason", "content")
    readable = images.decode_images(waiting, keep_pixels=False, only_decodable=True).drop("height", "width")
    return write_table(readable, output_dir or new_output_dir(spark, "image_extraction_backlog"))


def card_label_audit(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, folds: int = 10, seed: int = 42,
                     output_dir: str | None = None) -> DataFrame:
    """Name the card on every stored image by a classifier that never saw it, to find images in the wrong folder.

    Images are dealt into folds by hash, and each fold is judged by the class means
    of all others.  Writes ``audit`` and, as a list for review, ``suspects`` in order
    of the probability of their own class, least first.  Returns the audit: the
    predicted class, the probability of the image's own class, and whether the two
    differ.
    """
    out = output_dir or new_output_dir(spark, "card_label_audit")
    fold = (F.conv(F.substring(seeded_hash(seed, "image_path"), 1, 8), 16, 10).cast("long") % folds).cast("int")
    rows = usable_features(spark, tables_dir, root).where("class_name is not null")
    rows = write_table(rows.select("image_path", "split", "class_name", "features", fold.alias("fold")), os.path.join(out, "images"))
    sums = class_sums(rows, fold_col="fold")
    judged = classify(rows, sums.classes, {f: sums.head(without=f) for f in sums.folds}, "fold", own_col="class_name").drop("fold")
    judged = judged.withColumn("probability", F.coalesce("probability", F.lit(0.0))).withColumn(
        "suspect", ~F.col("predicted_class").eqNullSafe(F.col("class_name")))
    audit = write_table(judged, os.path.join(out, "audit"))
    write_table(audit.where("suspect").orderBy("probability", "image_path"), os.path.join(out, "suspects"))
    return audit


def image_feature_correlation(spark: SparkSession, tables_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """Correlate all stored feature dimensions over the newest vector of each image; redundant ones have |r| near 1."""
    newest = current_versions(load_image_features(spark, tables_dir), key="image_path", version="extracted_at", cols=["features"])
    return vector_correlations(newest, dim)
