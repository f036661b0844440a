"""Jobs over the district table: inspection, scaling, splitting and the regression job.

Every job takes the folder that holds the ``districts`` table; jobs that must
leave tables behind also take ``output_dir`` (a fresh folder under the
checkpoint root when omitted) and return the table they wrote.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.operators import positions, profiling, regression, scaling
from sparkfit.sources.tables import (
    DISTRICT_FEATURES, DISTRICT_KEY, DISTRICT_NUMERIC, DISTRICT_TARGET, load_districts, load_image_files,
)
from sparkfit.session import new_output_dir, write_table

KEY = DISTRICT_KEY
TARGET = DISTRICT_TARGET


def distinct_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per block_id (repeated deliveries are identical rows)."""
    return load_districts(spark, tables_dir).dropDuplicates([KEY])


def usable_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct districts whose nine numeric columns are all finite."""
    return regression.usable_rows(load_districts(spark, tables_dir), KEY, DISTRICT_NUMERIC)


# ---------------------------------------------------------------- inspection

def load_districts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row, after the stored schema has been checked against the declared one."""
    return load_districts(spark, tables_dir)


def first_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` stored rows in block_id order."""
    return profiling.head(load_districts(spark, tables_dir), KEY, n)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the district table and of the image file listing."""
    return profiling.shape(load_districts(spark, tables_dir), "districts").unionByName(
        profiling.shape(load_image_files(spark, tables_dir), "image_files"))


def rows_at_positions(spark: SparkSession, tables_dir: str, positions_: Sequence[int] = (0, 100, 6000)) -> DataFrame:
    """Distinct district rows at zero-based positions in block_id order."""
    df = distinct_districts(spark, tables_dir)
    out = positions.rows_at(df, [KEY], positions_)
    return out.select("pos", *df.columns)


def districts_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, NaN, infinite and finite counts, range, mean and deviation per column."""
    return profiling.profile(load_districts(spark, tables_dir), DISTRICT_NUMERIC)


def districts_approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of each numeric column over distinct rows."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    return profiling.approx_quantiles(distinct_districts(spark, tables_dir), DISTRICT_NUMERIC, probs)


def districts_outliers(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    """Values of distinct districts beyond the quartile fences q1 - 1.5 IQR and q3 + 1.5 IQR.

    One row per (block_id, column) flagged for review, with the fences used.
    The distinct rows are written once, so the quartile pass and the flagging
    pass share one de-duplication shuffle.
    """
    distinct = write_table(distinct_districts(spark, tables_dir), new_output_dir(spark, "distinct_districts"))
    return profiling.iqr_outliers(distinct, KEY, DISTRICT_NUMERIC, k)


def districts_distinct_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored row count and a HyperLogLog estimate of distinct districts."""
    return profiling.distinct_estimate(load_districts(spark, tables_dir), KEY)


def districts_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every NULL, NaN or infinite value, by district and column."""
    return profiling.value_problems(distinct_districts(spark, tables_dir), KEY, DISTRICT_NUMERIC)


def districts_dedup(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one row per district, values unchanged, and return the written table."""
    out = output_dir or new_output_dir(spark, "districts_dedup")
    return write_table(distinct_districts(spark, tables_dir), out)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r for all 81 ordered pairs of numeric columns over distinct rows."""
    return profiling.correlation_matrix(distinct_districts(spark, tables_dir), DISTRICT_NUMERIC)


def feature_target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by the strength of their correlation with the target."""
    return profiling.target_correlation(distinct_districts(spark, tables_dir), DISTRICT_FEATURES, TARGET)


def features_and_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """block_id, the eight features packed in table order, and the target."""
    df = distinct_districts(spark, tables_dir)
    return df.select(KEY, F.array(*DISTRICT_FEATURES).alias("features"), F.col(TARGET).alias("target"))


def to_float32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed features and target narrowed to single precision."""
    return features_and_target(spark, tables_dir).select(
        KEY, F.col("features").cast("array<float>").alias("features"), F.col("target").cast("float").alias("target"))


# ---------------------------------------------------------------- scaling

def fit_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaler state over distinct rows: (column_name, n, mean, scale)."""
    return scaling.fit_scaler(distinct_districts(spark, tables_dir), DISTRICT_NUMERIC)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every numeric column centred and scaled with statistics over distinct rows."""
    df = distinct_districts(spark, tables_dir)
    params = scaling.scaler_params(scaling.fit_scaler(df, DISTRICT_NUMERIC))
    return scaling.standardize(df, params)


def unstandardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised columns mapped back to original units (a round trip of the scaler)."""
    df = distinct_districts(spark, tables_dir)
    params = scaling.scaler_params(scaling.fit_scaler(df, DISTRICT_NUMERIC))
    return scaling.unstandardize(scaling.standardize(df, params), params)


# ---------------------------------------------------------------- split and fit

def train_test_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """(block_id, split) for usable districts; the test size is exactly ceil(0.2 n)."""
    usable = usable_districts(spark, tables_dir).select(KEY)
    return positions.train_test_split(usable, KEY, test_size, seed)


def prepared_districts(spark: SparkSession, tables_dir: str, fit_scaler_on: str = "all",
                       test_size: float = 0.2, seed: int = 42, output_dir: str | None = None,
                       extra_columns: Mapping[str, Column] | None = None):
    """Usable districts tagged train/test and standardised; returns (table, scaler params, stats).

    The tagged rows are written once so the statistics pass, the moments pass
    and the scoring pass all read the same rows without recomputing the split.
    ``extra_columns`` are computed from the raw values and kept unscaled.
    """
    out = output_dir or new_output_dir(spark, "prepared_districts")
    usable = usable_districts(spark, tables_dir)
    for name, expr in (extra_columns or {}).items():
        usable = usable.withColumn(name, expr)
    split = positions.train_test_split(usable, KEY, test_size, seed)
    split = write_table(split, os.path.join(out, "split"))
    basis = split if fit_scaler_on == "all" else split.where(F.col("split") == "train")
    stats = scaling.fit_scaler(basis, DISTRICT_NUMERIC)
    params = scaling.scaler_params(stats)
    return scaling.standardize(split, params), params, stats


def fit_linear(spark: SparkSession, tables_dir: str, solver: str = "adam") -> regression.LinearFit:
    """Linear fit on standardised training districts (Adam by default)."""
    table, _, _ = prepared_districts(spark, tables_dir)
    return regression.fit_linear(table.where(F.col("split") == "train"), DISTRICT_FEATURES, TARGET, solver=solver)


def fit_linear_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(name, value) of the 500-step Adam fit."""
    return regression.parameters_table(spark, fit_linear(spark, tables_dir, "adam"))


def fit_linear_least_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(name, value) of the exact least-squares fit."""
    return regression.parameters_table(spark, fit_linear(spark, tables_dir, "normal"))


def loss_checkpoints(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """Training loss before every hundredth Adam epoch."""
    return regression.loss_checkpoint_table(spark, fit_linear(spark, tables_dir, "adam"), every)


def adam_weight_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameters after each of the 500 Adam steps."""
    return regression.weight_trace_table(spark, fit_linear(spark, tables_dir, "adam"))


# ---------------------------------------------------------------- scoring with a given model

def predict_linear(spark: SparkSession, tables_dir: str, weights: Mapping[str, float], bias: float,
                   params: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Standardised prediction per distinct district; NULL when a feature is not finite."""
    df = scaling.standardize(distinct_districts(spark, tables_dir).select(KEY, *DISTRICT_FEATURES), params)
    pred = regression.linear_prediction([weights[c] for c in DISTRICT_FEATURES], bias, DISTRICT_FEATURES)
    return df.select(KEY, pred.alias("prediction"))


def house_value_scoring(spark: SparkSession, tables_dir: str, weights: Mapping[str, float], bias: float,
                        params: Mapping[str, tuple[float, float]], output_dir: str | None = None) -> DataFrame:
    """Predicted house values in original units per distinct district, written as a table."""
    pred = predict_linear(spark, tables_dir, weights, bias, params)
    mean, scale = params[TARGET]
    scored = pred.select(KEY, (F.col("prediction") * F.lit(scale) + F.lit(mean)).alias("predicted"))
    return write_table(scored, output_dir or new_output_dir(spark, "house_value_scoring"))


def held_out(spark: SparkSession, tables_dir: str, weights: Mapping[str, float], bias: float,
             params: Mapping[str, tuple[float, float]], test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Test districts with standardised target and prediction."""
    usable = usable_districts(spark, tables_dir)
    test = positions.train_test_split(usable, KEY, test_size, seed).where(F.col("split") == "test")
    z = scaling.standardize(test, params)
    pred = regression.linear_prediction([weights[c] for c in DISTRICT_FEATURES], bias, DISTRICT_FEATURES)
    return z.select(KEY, F.col(TARGET).alias("target"), pred.alias("prediction"))


def mean_squared_error(spark: SparkSession, tables_dir: str, weights: Mapping[str, float], bias: float,
                       params: Mapping[str, tuple[float, float]]) -> DataFrame:
    """n test rows and the mean squared error in standardised units."""
    return regression.mean_squared_error(held_out(spark, tables_dir, weights, bias, params))


def actual_vs_predicted(spark: SparkSession, tables_dir: str, weights: Mapping[str, float], bias: float,
                        params: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Held-out actual and predicted values in original units, and their offset."""
    mean, scale = params[TARGET]
    df = held_out(spark, tables_dir, weights, bias, params)
    return _original_units(df, mean, scale)


def _original_units(df: DataFrame, mean: float, scale: float) -> DataFrame:
    actual = F.col("target") * F.lit(scale) + F.lit(mean)
    predicted = F.col("prediction") * F.lit(scale) + F.lit(mean)
    return (df.select(KEY, actual.alias("actual"), predicted.alias("predicted"))
              .withColumn("offset", F.col("predicted") - F.col("actual")))


# ---------------------------------------------------------------- the whole job

def house_value_regression(spark: SparkSession, tables_dir: str, fit_scaler_on: str = "all",
                           output_dir: str | None = None) -> DataFrame:
    """Districts to a standardised Adam linear model and held-out predictions.

    Writes, under ``output_dir``: ``quarantine`` (problem values), ``scaler``
    (column, n, mean, scale), ``model`` (weights, bias), ``test_mse`` (in
    standardised units) and ``predictions`` (block_id, actual, predicted,
    offset in original units), which is returned.  ``fit_scaler_on="train"``
    fits the statistics on training rows only, so test rows do not leak.
    """
    out = output_dir or new_output_dir(spark, "house_value_regression")
    spark_ = spark
    raw = load_districts(spark_, tables_dir)
    # Repeated rows have the same problems, so only the few problems are de-duplicated.
    write_table(profiling.value_problems(raw, KEY, DISTRICT_NUMERIC).distinct(), os.path.join(out, "quarantine"))
    table, params, stats = prepared_districts(spark_, tables_dir, fit_scaler_on, output_dir=os.path.join(out, "prep"))
    write_table(stats, os.path.join(out, "scaler"))
    fit = regression.fit_linear(table.where(F.col("split") == "train"), DISTRICT_FEATURES, TARGET)
    write_table(regression.model_table(spark_, fit), os.path.join(out, "model"))
    pred = regression.linear_prediction(fit.weights, fit.bias, DISTRICT_FEATURES)
    test = table.where(F.col("split") == "test").select(KEY, F.col(TARGET).alias("target"), pred.alias("prediction"))
    write_table(regression.mean_squared_error(test), os.path.join(out, "test_mse"))
    mean, scale = params[TARGET]
    return write_table(_original_units(test, mean, scale), os.path.join(out, "predictions"))


def house_value_regression_train_scaled(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The regression job with scaler statistics fitted on training rows only."""
    return house_value_regression(spark, tables_dir, fit_scaler_on="train", output_dir=output_dir)


def house_value_residuals_by_region(spark: SparkSession, tables_dir: str, cell_degrees: float = 1.0,
                                    output_dir: str | None = None) -> DataFrame:
    """Held-out error of the Adam regression per latitude/longitude grid cell.

    Cells are ``cell_degrees`` wide, named by their south-west corner, and
    computed from raw coordinates before scaling.  Offsets are predicted minus
    actual in original units; n, mean offset, mean absolute and root mean
    squared offset show where the linear model fails.
    """
    out = output_dir or new_output_dir(spark, "house_value_residuals_by_region")
    size = F.lit(float(cell_degrees))
    cells = {"lat_cell": F.floor(F.col("Latitude") / size) * size,
             "lon_cell": F.floor(F.col("Longitude") / size) * size}
    table, params, _ = prepared_districts(spark, tables_dir, output_dir=os.path.join(out, "prep"),
                                          extra_columns=cells)
    fit = regression.fit_linear(table.where(F.col("split") == "train"), DISTRICT_FEATURES, TARGET)
    mean, scale = params[TARGET]
    pred = regression.linear_prediction(fit.weights, fit.bias, DISTRICT_FEATURES) * F.lit(scale) + F.lit(mean)
    actual = F.col(TARGET) * F.lit(scale) + F.lit(mean)
    test = table.where(F.col("split") == "test").select("lat_cell", "lon_cell", (pred - actual).alias("offset"))
    return regression.error_by_group(test, ["lat_cell", "lon_cell"])


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

DISTRICTS_DEDUP_SQL = "SELECT DISTINCT * FROM districts"

LOAD_DISTRICTS_SQL = "SELECT * FROM districts"

FIRST_ROWS_SQL = "SELECT * FROM districts ORDER BY block_id LIMIT 5"

TABLE_SHAPE_SQL = """
SELECT 'districts' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(10 AS INTEGER) AS n_columns FROM districts
UNION ALL
SELECT 'image_files', CAST(count(*) AS BIGINT), CAST(4 AS INTEGER) FROM image_files
"""

ROWS_AT_POSITIONS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY block_id) - 1 AS BIGINT) AS pos, *
  FROM (SELECT DISTINCT * FROM districts)
) WHERE pos IN (0, 100, 6000)
"""

FEATURES_AND_TARGET_SQL = """
SELECT block_id,
       [MedInc, HouseAge, AveRooms, AveBedrms, Population, AveOccup, Latitude, Longitude] AS features,
       MedHouseVal AS target
FROM (SELECT DISTINCT * FROM districts)
"""

USABLE_DISTRICTS_CTE = """
usable AS (
  SELECT DISTINCT * FROM districts
  WHERE isfinite(MedInc) AND isfinite(HouseAge) AND isfinite(AveRooms) AND isfinite(AveBedrms)
    AND isfinite(Population) AND isfinite(AveOccup) AND isfinite(Latitude) AND isfinite(Longitude)
    AND isfinite(MedHouseVal)
)"""

TRAIN_TEST_SPLIT_SQL = "WITH" + USABLE_DISTRICTS_CTE + """,
ranked AS (
  SELECT block_id, row_number() OVER (ORDER BY md5('42:' || CAST(block_id AS VARCHAR)), block_id) AS r,
         count(*) OVER () AS n
  FROM usable
)
SELECT block_id, CASE WHEN r <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM ranked
"""

STANDARDIZE_SQL = """
WITH d AS (SELECT DISTINCT * FROM districts),
s AS (
  SELECT
    avg(MedInc) FILTER (WHERE isfinite(MedInc)) AS m1, stddev_pop(MedInc) FILTER (WHERE isfinite(MedInc)) AS s1,
    avg(HouseAge) FILTER (WHERE isfinite(HouseAge)) AS m2, stddev_pop(HouseAge) FILTER (WHERE isfinite(HouseAge)) AS s2,
    avg(AveRooms) FILTER (WHERE isfinite(AveRooms)) AS m3, stddev_pop(AveRooms) FILTER (WHERE isfinite(AveRooms)) AS s3,
    avg(AveBedrms) FILTER (WHERE isfinite(AveBedrms)) AS m4, stddev_pop(AveBedrms) FILTER (WHERE isfinite(AveBedrms)) AS s4,
    avg(Population) FILTER (WHERE isfinite(Population)) AS m5, stddev_pop(Population) FILTER (WHERE isfinite(Population)) AS s5,
    avg(AveOccup) FILTER (WHERE isfinite(AveOccup)) AS m6, stddev_pop(AveOccup) FILTER (WHERE isfinite(AveOccup)) AS s6,
    avg(Latitude) FILTER (WHERE isfinite(Latitude)) AS m7, stddev_pop(Latitude) FILTER (WHERE isfinite(Latitude)) AS s7,
    avg(Longitude) FILTER (WHERE isfinite(Longitude)) AS m8, stddev_pop(Longitude) FILTER (WHERE isfinite(Longitude)) AS s8,
    avg(MedHouseVal) FILTER (WHERE isfinite(MedHouseVal)) AS m9, stddev_pop(MedHouseVal) FILTER (WHERE isfinite(MedHouseVal)) AS s9
  FROM d
)
SELECT block_id,
  CASE WHEN isfinite(MedInc) THEN (MedInc - m1) / CASE WHEN coalesce(s1, 0) = 0 THEN 1 ELSE s1 END END AS MedInc,
  CASE WHEN isfinite(HouseAge) THEN (HouseAge - m2) / CASE WHEN coalesce(s2, 0) = 0 THEN 1 ELSE s2 END END AS HouseAge,
  CASE WHEN isfinite(AveRooms) THEN (AveRooms - m3) / CASE WHEN coalesce(s3, 0) = 0 THEN 1 ELSE s3 END END AS AveRooms,
  CASE WHEN isfinite(AveBedrms) THEN (AveBedrms - m4) / CASE WHEN coalesce(s4, 0) = 0 THEN 1 ELSE s4 END END AS AveBedrms,
  CASE WHEN isfinite(Population) THEN (Population - m5) / CASE WHEN coalesce(s5, 0) = 0 THEN 1 ELSE s5 END END AS Population,
  CASE WHEN isfinite(AveOccup) THEN (AveOccup - m6) / CASE WHEN coalesce(s6, 0) = 0 THEN 1 ELSE s6 END END AS AveOccup,
  CASE WHEN isfinite(Latitude) THEN (Latitude - m7) / CASE WHEN coalesce(s7, 0) = 0 THEN 1 ELSE s7 END END AS Latitude,
  CASE WHEN isfinite(Longitude) THEN (Longitude - m8) / CASE WHEN coalesce(s8, 0) = 0 THEN 1 ELSE s8 END END AS Longitude,
  CASE WHEN isfinite(MedHouseVal) THEN (MedHouseVal - m9) / CASE WHEN coalesce(s9, 0) = 0 THEN 1 ELSE s9 END END AS MedHouseVal
FROM d, s
"""

UNSTANDARDIZE_SQL = """
SELECT block_id,
  CASE WHEN isfinite(MedInc) THEN MedInc END AS MedInc,
  CASE WHEN isfinite(HouseAge) THEN HouseAge END AS HouseAge,
  CASE WHEN isfinite(AveRooms) THEN AveRooms END AS AveRooms,
  CASE WHEN isfinite(AveBedrms) THEN AveBedrms END AS AveBedrms,
  CASE WHEN isfinite(Population) THEN Population END AS Population,
  CASE WHEN isfinite(AveOccup) THEN AveOccup END AS AveOccup,
  CASE WHEN isfinite(Latitude) THEN Latitude END AS Latitude,
  CASE WHEN isfinite(Longitude) THEN Longitude END AS Longitude,
  CASE WHEN isfinite(MedHouseVal) THEN MedHouseVal END AS MedHouseVal
FROM (SELECT DISTINCT * FROM districts)
"""

TO_FLOAT32_SQL = """
SELECT block_id,
       CAST([MedInc, HouseAge, AveRooms, AveBedrms, Population, AveOccup, Latitude, Longitude] AS FLOAT[]) AS features,
       CAST(MedHouseVal AS FLOAT) AS target
FROM (SELECT DISTINCT * FROM districts)
"""

# Quartiles are the values at rank ceil(q * n) among the finite values of each column
# (the inverted empirical distribution, which the quantile sketch returns exactly below
# 10,000 rows); fences lie 1.5 interquartile ranges beyond them.
DISTRICTS_OUTLIERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM districts),
long AS (
    SELECT block_id, column_name, value
    FROM (UNPIVOT d ON MedInc, HouseAge, AveRooms, AveBedrms, Population, AveOccup, Latitude, Longitude, MedHouseVal
          INTO NAME column_name VALUE value)
    WHERE isfinite(value)
),
ranked AS (
    SELECT column_name, value,
           row_number() OVER (PARTITION BY column_name ORDER BY value) AS rn,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM long
),
q AS (
    SELECT column_name,
           min(value) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1,
           min(value) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3
    FROM ranked GROUP BY column_name
),
f AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT l.block_id, l.column_name, l.value, f.q1, f.q3, f.lower, f.upper
FROM long l JOIN f USING (column_name)
WHERE l.value < f.lower OR l.value > f.upper
"""
