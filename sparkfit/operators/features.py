"""Stored feature vectors: validity, latest versions, the feature store merge and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.functions.columns import array_all_finite
from sparkfit.sources.image_files import DEFAULT_ROOT, current_versions, with_split_and_class

FEATURE_DIM = 1280


def is_valid_vector(col: str = "features", dim: int = FEATURE_DIM):
    """Non-NULL, exactly ``dim`` values, all finite."""
    c = F.col(col)
    return c.isNotNull() & (F.size(c) == dim) & array_all_finite(c)


def invalid_reason(col: str = "features", dim: int = FEATURE_DIM):
    """Why a vector is unusable: 'null', 'wrong_length' or 'non_finite'; NULL when valid."""
    c = F.col(col)
    return (F.when(c.isNull(), "null")
             .when(F.size(c) != dim, "wrong_length")
             .when(~array_all_finite(c), "non_finite"))


def latest_usable(features: DataFrame, dim: int = FEATURE_DIM, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per image_path the latest extraction, kept only if its vector is valid; tagged with split
    and class_name (first two folders below ``root``, NULL when missing)."""
    latest = current_versions(features, key="image_path", version="extracted_at")
    usable = latest.where(is_valid_vector("features", dim))
    return with_split_and_class(usable, root, "image_path").drop("_depth")


def merge_store(store: DataFrame | None, updates: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Feature store after merging ``updates``: per image_path the valid row with the latest
    extracted_at.  Invalid rows never replace a valid one; merging the same rows again
    changes nothing, and the result does not depend on row order."""
    cols = ["image_path", "extracted_at", "backbone", "features"]
    rows = updates.select(*cols).where(is_valid_vector("features", dim))
    if store is not None:
        rows = rows.unionByName(store.select(*cols))
    return current_versions(rows, key="image_path", version="extracted_at").select(*cols)


def quarantine_rows(updates: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Invalid feature rows with the reason, identical repeats once."""
    return (updates.select("image_path", "extracted_at", "backbone", invalid_reason("features", dim).alias("reason"))
                   .where(F.col("reason").isNotNull()).dropDuplicates(["image_path", "extracted_at"]))


def per_dimension_stats(rows: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """(dim, n, mean, scale) over rows of equal-length vectors; scale is the population
    deviation, 1 when 0.  Each partition pre-aggregates to one row per dimension."""
    exploded = rows.select(F.posexplode("features").alias("dim", "x"))
    stats = exploded.groupBy("dim").agg(F.count("x").alias("n"), F.avg(F.col("x").cast("double")).alias("mean"),
                                        F.stddev_pop(F.col("x").cast("double")).alias("sd"))
    return stats.select(F.col("dim").cast("int").alias("dim"), "n", "mean",
                        F.when(F.coalesce("sd", F.lit(0.0)) == 0.0, 1.0).otherwise(F.col("sd")).alias("scale"))


def class_mean_vectors(rows: DataFrame, class_col: str = "class_name", col: str = "features") -> DataFrame:
    """(class_col, n, mean): per-class element-wise mean of equal-length vectors.

    MLlib's Summarizer keeps one dense buffer per class and partition and
    merges buffers after the shuffle, so a class holding most rows costs no
    more than any other and no vector list is ever gathered.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    summary = Summarizer.metrics("mean", "count").summary(F.col("_v"))
    return (rows.where(F.col(class_col).isNotNull())
                .select(class_col, array_to_vector(F.col(col)).alias("_v"))
                .groupBy(class_col).agg(summary.alias("_s"))
                .select(class_col, F.col("_s.count").alias("n"), vector_to_array(F.col("_s.mean")).alias("mean")))


def _sum(arr):
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def mean_vector_drift(stored: DataFrame, current: DataFrame, class_col: str = "class_name",
                      col: str = "features") -> DataFrame:
    """Per class: vector counts of both runs, L2 distance and cosine similarity of the two
    mean vectors, and the largest per-dimension shift of the mean.

    A class present in one run only keeps its count and NULL comparisons, as
    do mean vectors of different lengths.  Both sides are one row per class,
    so the comparison join is small whatever the number of images.
    """
    a = class_mean_vectors(stored, class_col, col).select(
        class_col, F.col("n").alias("n_stored"), F.col("mean").alias("_a"))
    b = class_mean_vectors(current, class_col, col).select(
        class_col, F.col("n").alias("n_current"), F.col("mean").alias("_b"))
    j = a.join(b, class_col, "full")
    same = F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.size("_a") == F.size("_b"))
    dist = F.sqrt(_sum(F.zip_with("_a", "_b", lambda x, y: (x - y) * (x - y))))
    shift = F.array_max(F.zip_with("_a", "_b", lambda x, y: F.abs(x - y)))
    dot = _sum(F.zip_with("_a", "_b", lambda x, y: x * y))
    norm_a = F.sqrt(_sum(F.transform("_a", lambda x: x * x)))
    norm_b = F.sqrt(_sum(F.transform("_b", lambda x: x * x)))
    cosine = F.when(same & (norm_a > 0) & (norm_b > 0), dot / (norm_a * norm_b))
    return j.select(class_col, F.coalesce("n_stored", F.lit(0)).alias("n_stored"),
                    F.coalesce("n_current", F.lit(0)).alias("n_current"),
                    F.when(same, dist).alias("distance"), cosine.alias("cosine"),
                    F.when(same, shift).alias("max_shift"))
