"""Standard scaler: population mean and deviation per column, and its two transforms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.functions.columns import finite_or_null, is_finite


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, n, mean, scale) per column, from one aggregation pass.

    NULL, NaN and infinite values are skipped.  ``scale`` is the population
    standard deviation (divide by n), replaced by 1 when it is 0 or undefined,
    as a standard scaler does for constant columns.
    """
    aggs = []
    for c in cols:
        v = finite_or_null(c)
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__sd")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                 F.when(F.coalesce(F.col(f"{c}__sd"), F.lit(0.0)) == 0.0, F.lit(1.0))
                  .otherwise(F.col(f"{c}__sd")).alias("scale"))
        for c in cols
    ])
    return wide.select(F.inline(rows))


def scaler_params(stats: DataFrame) -> dict[str, tuple[float | None, float]]:
    """Collect the small scaler table as {column: (mean, scale)} (one row per column)."""
    return {r["column_name"]: (r["mean"], r["scale"]) for r in stats.collect()}


def standardize(df: DataFrame, params: Mapping[str, tuple[float | None, float]]) -> DataFrame:
    """Replace each fitted column by (x - mean) / scale; non-finite x gives NULL.

    Statistics enter as literals, so the projection stays inside generated code.
    """
    out = []
    for name in df.columns:
        if name in params:
            mean, scale = params[name]
            if mean is None:
                out.append(F.lit(None).cast("double").alias(name))
            else:
                out.append(F.when(is_finite(name), (F.col(name) - F.lit(mean)) / F.lit(scale)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def unstandardize(df: DataFrame, params: Mapping[str, tuple[float | None, float]],
                  mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Map standardised columns back with z * scale + mean.

    ``mapping`` names, per output column, the column whose statistics apply
    (for example predictions use the target's); by default each column uses its own.
    """
    mapping = dict(mapping or {c: c for c in df.columns if c in params})
    out = []
    for name in df.columns:
        if name in mapping:
            mean, scale = params[mapping[name]]
            if mean is None:
                out.append(F.lit(None).cast("double").alias(name))
            else:
                out.append((F.col(name) * F.lit(scale) + F.lit(mean)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


FIT_SCALER_SQL = """
WITH d AS (SELECT DISTINCT * FROM districts),
u AS (
  UNPIVOT d ON MedInc, HouseAge, AveRooms, AveBedrms, Population, AveOccup, Latitude, Longitude, MedHouseVal
  INTO NAME column_name VALUE v
)
SELECT column_name,
       CAST(count(v) FILTER (WHERE isfinite(v)) AS BIGINT) AS n,
       avg(v) FILTER (WHERE isfinite(v)) AS mean,
       CASE WHEN coalesce(stddev_pop(v) FILTER (WHERE isfinite(v)), 0) = 0 THEN 1.0
            ELSE stddev_pop(v) FILTER (WHERE isfinite(v)) END AS scale
FROM u GROUP BY column_name
"""
