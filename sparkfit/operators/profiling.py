"""Table inspection: head, shape, profiles, quantiles, distinct estimates, problems, correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.functions.columns import finite_or_null, is_finite

INF = float("inf")


def head(df: DataFrame, key: str | Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (a bounded top-n)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*keys).limit(n)


def shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, n_rows (every stored row) and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def _long(df: DataFrame, cols: Sequence[str], name: str = "column_name", value: str = "x") -> DataFrame:
    """One row per (row, column): the generated rows stream straight into the aggregate."""
    return df.select(F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                                        for c in cols])))


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: counts of NULL, NaN, infinite and finite values, and range, mean and
    population deviation over finite values.

    The columns are unpivoted and grouped by name, so one small aggregate
    (partial on every partition) serves any number of columns.
    """
    x = F.col("x")
    v = F.when(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF)), x)
    return _long(df, cols).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(x.isNull()).alias("n_null"),
        F.count_if(F.isnan(x)).alias("n_nan"),
        F.count_if(F.abs(x) == F.lit(INF)).alias("n_inf"),
        F.count(v).alias("n_finite"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        F.avg(v).alias("mean"), F.stddev_pop(v).alias("stddev"))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probabilities: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """(column_name, q, value): Greenwald-Khanna sketches merged across partitions.

    Rank error is at most n / accuracy; finite values only.
    """
    probs = [float(p) for p in probabilities]
    aggs = [F.percentile_approx(finite_or_null(c), probs, accuracy).alias(c) for c in cols]
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"), F.col(c)[i].alias("value"))
        for c in cols for i, q in enumerate(probs)
    ])
    return df.agg(*aggs).select(F.inline(rows))


def quartile_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5,
                    accuracy: int = 10_000) -> dict[str, tuple[float, float, float, float] | None]:
    """{column: (q1, q3, lower, upper)} with fences q1 - k*IQR and q3 + k*IQR.

    One aggregation merges a quantile sketch per column across partitions;
    only two numbers per column reach the driver.  None for a column with no
    finite value.
    """
    aggs = [F.percentile_approx(finite_or_null(c), [0.25, 0.75], accuracy).alias(c) for c in cols]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for c in cols:
        q = row[c]
        if q is None:
            out[c] = None
        else:
            q1, q3 = float(q[0]), float(q[1])
            out[c] = (q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def iqr_outliers(df: DataFrame, key: str, cols: Sequence[str], k: float = 1.5,
                 accuracy: int = 10_000) -> DataFrame:
    """(key, column_name, value, q1, q3, lower, upper): one row per value beyond a fence.

    The fences enter as literals, so flagging is one narrow pass over the
    rows with no join; NULL, NaN and infinite values are never flagged (the
    validation job lists those).
    """
    fences = quartile_fences(df, cols, k, accuracy)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(f[0]).alias("q1"),
                 F.lit(f[1]).alias("q3"), F.lit(f[2]).alias("lower"), F.lit(f[3]).alias("upper"))
        for c, f in fences.items() if f is not None
    ])
    if not any(f is not None for f in fences.values()):
        return df.select(F.col(key), *[F.lit(None).cast(t).alias(n) for n, t in (
            ("column_name", "string"), ("value", "double"), ("q1", "double"), ("q3", "double"),
            ("lower", "double"), ("upper", "double"))]).where(F.lit(False))
    beyond = is_finite("value") & ((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
    return df.select(F.col(key), F.inline(rows)).where(beyond)


def nth_smallest(df: DataFrame, col: str, n: int, buckets: int = 1024, sortable: int = 10_000) -> float:
    """The exact ``n``-th smallest of the finite values of a column, ``n`` from 1 to their number.

    Counts rows in equal ranges of values, and goes on with the range that holds
    the value until it is small enough to sort, so no large set is ever sorted.
    """
    values = df.select(F.col(col).alias("v"))
    low, high, left = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    while left > sortable and low < high:
        bucket = F.floor((F.col("v") - low) / (high - low) * buckets)
        for part in values.groupBy(bucket.alias("b")).agg(F.count("v"), F.min("v"), F.max("v")).orderBy("b").collect():
            _, left, low, high = part
            if n <= left:
                break
            n -= left
        values = values.where(F.col("v").between(low, high))
    return low if low == high else values.orderBy("v").limit(n).collect()[-1]["v"]


def distinct_estimate(df: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct keys, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.approx_count_distinct(key, rsd).cast("long").alias("n_districts_est"))


def value_problems(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """(key, column_name, problem) for every NULL, NaN or infinite value."""
    probs = F.array(*[
        F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("null").alias("problem")))
         .when(F.isnan(c), F.struct(F.lit(c).alias("column_name"), F.lit("nan").alias("problem")))
         .when(F.abs(F.col(c)) == F.lit(INF), F.struct(F.lit(c).alias("column_name"), F.lit("infinite").alias("problem")))
        for c in cols
    ])
    return (df.select(key, F.filter(probs, lambda s: s.isNotNull()).alias("_p"))
              .where(F.size("_p") > 0)
              .select(key, F.inline("_p")))


def _pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]], mirror: bool = False) -> DataFrame:
    """(col_a, col_b, r) per pair over rows where both values are finite.

    Each row emits one (pair, x, y) record per pair; the grouped aggregate
    keeps partial co-moments per partition, so only one row per pair and
    partition is shuffled.  The regr_* aggregates skip records where either
    value is NULL, so every pair keeps its group.  r is NULL under two
    complete rows or for a constant column.  With ``mirror`` the result also
    holds (col_b, col_a) for every off-diagonal pair, from the same aggregate.
    """
    cols = sorted({c for pair in pairs for c in pair})
    clean = df.select(*[finite_or_null(c).alias(c) for c in cols])  # each finiteness test once per row
    recs = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                              F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs])
    long = clean.select(F.inline(recs))
    both = F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.lit(1))
    r = F.try_divide(F.regr_sxy("y", "x"), F.sqrt(F.regr_sxx("y", "x") * F.regr_syy("y", "x")))
    # least/greatest skip NULLs, so clamp rounding overshoot only where r exists.
    clamped = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    found = long.groupBy("col_a", "col_b").agg(F.when(F.count(both) >= 2, clamped).alias("r"))
    if not mirror:
        return found
    out = F.array(F.struct("col_a", "col_b", "r"),
                  F.when(F.col("col_a") != F.col("col_b"),
                         F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")))
    return found.select(F.inline(F.filter(out, lambda e: e.isNotNull())))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair; each unordered pair is computed once."""
    cols = list(cols)
    return _pair_correlations(df, [(a, b) for i, a in enumerate(cols) for b in cols[i:]], mirror=True)


def target_correlation(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """(column_name, r, rank): features ranked by |r| with the target, NULL r last."""
    table = _pair_correlations(df, [(c, target) for c in features]).select(F.col("col_a").alias("column_name"), "r")
    # One row per feature column, so this window runs over a table of known small size.
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("column_name"))
    return table.withColumn("rank", F.row_number().over(w).cast("int"))


DISTRICTS_PROFILE_SQL = """
WITH u AS (
  SELECT * FROM (SELECT row_number() OVER () AS rid, * FROM districts) UNPIVOT INCLUDE NULLS (v FOR column_name IN (MedInc, HouseAge, AveRooms, AveBedrms, Population, AveOccup, Latitude, Longitude, MedHouseVal))
)
SELECT column_name,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE isnan(v)) AS BIGINT) AS n_nan,
       CAST(count(*) FILTER (WHERE isinf(v)) AS BIGINT) AS n_inf,
       CAST(count(*) FILTER (WHERE isfinite(v)) AS BIGINT) AS n_finite,
       min(v) FILTER (WHERE isfinite(v)) AS min,
       max(v) FILTER (WHERE isfinite(v)) AS max,
       avg(v) FILTER (WHERE isfinite(v)) AS mean,
       stddev_pop(v) FILTER (WHERE isfinite(v)) AS stddev
FROM u GROUP BY column_name
"""

DISTRICTS_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM districts),
u AS (
  SELECT * FROM d UNPIVOT INCLUDE NULLS (v FOR column_name IN (MedInc, HouseAge, AveRooms, AveBedrms, Population, AveOccup, Latitude, Longitude, MedHouseVal))
)
SELECT block_id, column_name,
       CASE WHEN v IS NULL THEN 'null' WHEN isnan(v) THEN 'nan' ELSE 'infinite' END AS problem
FROM u WHERE v IS NULL OR NOT isfinite(v)
"""

CORRELATION_MATRIX_SQL = """
WITH d AS (SELECT DISTINCT * FROM districts),
u AS (
  SELECT * FROM d UNPIVOT INCLUDE NULLS (v FOR col IN (MedInc, HouseAge, AveRooms, AveBedrms, Population, AveOccup, Latitude, Longitude, MedHouseVal))
),
p AS (
  SELECT a.col AS col_a, b.col AS col_b,
         CASE WHEN isfinite(a.v) AND isfinite(b.v) THEN a.v END AS x,
         CASE WHEN isfinite(a.v) AND isfinite(b.v) THEN b.v END AS y
  FROM u a JOIN u b USING (block_id)
)
SELECT col_a, col_b,
       CASE WHEN count(x) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, corr(y, x))) END AS r
FROM p GROUP BY col_a, col_b
"""

FEATURE_TARGET_CORRELATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM districts),
u AS (
  SELECT * FROM d UNPIVOT INCLUDE NULLS (v FOR column_name IN (MedInc, HouseAge, AveRooms, AveBedrms, Population, AveOccup, Latitude, Longitude))
),
p AS (
  SELECT column_name,
         CASE WHEN isfinite(v) AND isfinite(MedHouseVal) THEN v END AS x,
         CASE WHEN isfinite(v) AND isfinite(MedHouseVal) THEN MedHouseVal END AS y
  FROM u
),
r AS (
  SELECT column_name,
         CASE WHEN count(x) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
              ELSE greatest(-1.0, least(1.0, corr(y, x))) END AS r
  FROM p GROUP BY column_name
)
SELECT column_name, r,
       CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM r
"""
