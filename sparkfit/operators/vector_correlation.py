"""Pearson correlations between all dimensions of stored vectors, for more dimensions than columns could hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Dimensions whose sums with all others travel as one row.
BAND = 64
#: Vectors multiplied at once.
ROWS = 1024


def add_products(total: np.ndarray, x: np.ndarray) -> None:
    """Add a batch of vectors to the sums over pairs of dimensions (a, b) that both are present: n, a, b, a * a, b * b, a * b."""
    present = np.isfinite(x)
    x = np.where(present, x, 0.0)
    if present.all():
        sums, squares = x.sum(axis=0), (x ** 2).sum(axis=0)
        total[0] += len(x)
        total[1] += sums[:, None]
        total[3] += squares[:, None]
    else:
        m = present.astype(float)
        total[0] += m.T @ m
        total[1] += x.T @ m
        total[3] += (x ** 2).T @ m
    total[5] += x.T @ x


def vector_correlations(rows: DataFrame, dim: int, features_col: str = "features") -> DataFrame:
    """(dim_a, dim_b, n, r) for every pair of dimensions a <= b of vectors of ``dim`` values.

    ``n`` counts the vectors in which both values are present and finite, and ``r`` is
    their correlation over these, null if there are fewer than two or either is
    constant.  Null vectors and those of another length are left out.

    Each task multiplies its vectors with each other and returns sums of a fixed
    size; bands of these are added up by the tasks that turn them into correlations.
    Values are taken from a common origin, one of the vectors, which keeps the sums
    small without changing a correlation.
    """
    rows = rows.where(F.size(features_col) == dim).select(F.col(features_col).cast("array<double>").alias("v"))
    first = rows.first()
    origin = np.zeros(dim) if first is None else np.nan_to_num(np.array(first["v"], float), nan=0.0, posinf=0.0, neginf=0.0)
    bands = range(0, dim, BAND)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((6, dim, dim))
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                x = np.asarray(batch["v"].slice(i, ROWS).flatten().to_numpy(zero_copy_only=False), float)
                add_products(total, x.reshape(-1, dim) - origin)
        total[2], total[4] = total[1].T, total[3].T
        if total[0].any():
            for a in bands:
                yield pa.RecordBatch.from_pydict({"band": pa.array([a], pa.int32()), "sums": [total[:, a:a + BAND].tobytes()]})

    def correlations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for a, sums in zip(batch["band"].to_pylist(), batch["sums"], strict=True):
                part = np.frombuffer(sums.as_buffer()).reshape(6, -1, dim)
                totals[a] = totals[a] + part if a in totals else part
        for start, (n, a, b, aa, bb, ab) in totals.items():
            # What rounding leaves of a constant's variance is no variance.
            va, vb = n * aa - a * a, n * bb - b * b
            varies = (n > 1) & (va > 1e-12 * n * aa) & (vb > 1e-12 * n * bb)
            r = np.clip((n * ab - a * b) / np.sqrt(np.where(varies, va * vb, 1.0)), -1.0, 1.0)
            for i in range(len(n)):
                at = np.arange(start + i, dim)
                yield pa.RecordBatch.from_pydict({
                    "dim_a": np.full(len(at), start + i, np.int32), "dim_b": at.astype(np.int32), "n": n[i, at].astype(np.int64),
                    "r": pa.array(np.where(at == start + i, 1.0, r[i, at]), mask=~varies[i, at])})

    summed = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).mapInArrow(products, "band int, sums binary")
    found = summed.repartition(len(bands), "band").mapInArrow(correlations, "dim_a int, dim_b int, n long, r double")
    if first is not None:
        return found
    pairs = rows.sparkSession.range(dim).select(F.col("id").cast("int").alias("dim_a"))
    return pairs.select("dim_a", F.explode(F.sequence("dim_a", F.lit(dim - 1))).alias("dim_b"), F.lit(0).cast("long").alias("n"),
                        F.lit(None).cast("double").alias("r"))
