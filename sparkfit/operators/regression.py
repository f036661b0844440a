"""Linear regression on standardised columns: moments, Adam, least squares, scoring, error.

Full-batch training needs the data only through its second moments: with
x = (features, 1), the mean squared error is w'Gw - 2w'c + E[y^2] where
G = E[x x'] and c = E[x y].  One distributed aggregation computes G and c;
every one of the 500 Adam steps then runs on a (d+1) x (d+1) matrix, so the
table is scanned once instead of once per step.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sparkfit.functions.columns import all_finite


def usable_rows(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Distinct rows whose listed columns are all non-NULL and finite.

    The row filter runs before the de-duplicating shuffle, so dropped rows
    never cross the network.
    """
    return df.where(all_finite(cols)).dropDuplicates([key])


@dataclass
class Moments:
    """Mean outer products of (features, 1) and the target, over n rows."""

    n: int
    xx: np.ndarray  # (d+1, d+1): E[x x'], the last coordinate is the constant 1
    xy: np.ndarray  # (d+1,): E[x y]
    yy: float       # E[y^2]


def moment_sums(df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., n, sums): the row count and all products of (features, 1, target), summed up per group.

    ``sums`` is the upper triangle of the matrix of products, row by row.  Sums of
    parts add up to the sums of the whole, so they can be stored and merged.
    """
    cols = [F.col(c) for c in features] + [F.lit(1.0), F.col(target)]
    products = [F.coalesce(F.sum(a * b), F.lit(0.0)) for i, a in enumerate(cols) for b in cols[i:]]
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.array(*products).alias("sums"))


def merged_moments(rows: Iterable[Row]) -> Moments | None:
    """The moments of all rows behind some results of ``moment_sums``; None without any."""
    rows = [r for r in rows if r["n"]]
    if not rows:
        return None
    n = sum(r["n"] for r in rows)
    triangle = np.array([math.fsum(values) for values in zip(*[r["sums"] for r in rows], strict=True)]) / n
    size = (math.isqrt(8 * len(triangle) + 1) - 1) // 2
    full = np.zeros((size, size))
    full[np.triu_indices(size)] = triangle
    full += np.triu(full, 1).T
    return Moments(n=n, xx=full[:-1, :-1], xy=full[:-1, -1], yy=float(full[-1, -1]))


def moments(df: DataFrame, features: Sequence[str], target: str) -> Moments:
    """E[x x'], E[x y] and E[y^2] in one aggregation (partial sums on each partition)."""
    found = merged_moments(moment_sums(df, features, target).collect())
    if found is None:
        raise ValueError("no training rows")
    return found


def ridge_on_moments(m: Moments, penalty: float = 0.0) -> np.ndarray:
    """(weights..., bias) in the columns' own units that minimise mean squared error + penalty * |weights|^2.

    The penalty applies to weights between standardised columns (population
    deviation, or 1 for a constant column), and not to the bias.  Without a
    penalty, dependent columns get the smallest of the equally good weights.
    """
    mean, target_mean = m.xx[:-1, -1], m.xy[-1]
    spread = m.xx[:-1, :-1] - np.outer(mean, mean)
    # What rounding leaves of a constant column's variance is no variance.
    varies = np.diag(spread) > 1e-12 * np.maximum(np.diag(m.xx)[:-1], 1e-300)
    scale = np.where(varies, np.sqrt(np.where(varies, np.diag(spread), 1.0)), 1.0)
    spread = np.where(np.outer(varies, varies), spread / np.outer(scale, scale), 0.0)
    shared = np.where(varies, (m.xy[:-1] - mean * target_mean) / scale, 0.0)
    target_scale = math.sqrt(max(m.yy - target_mean ** 2, 0.0)) or 1.0
    weights = np.linalg.lstsq(spread + penalty * np.eye(len(mean)), shared / target_scale, rcond=None)[0] * target_scale / scale
    return np.append(weights, target_mean - weights @ mean)


def mse_from_moments(m: Moments, theta: np.ndarray) -> float:
    """Mean squared error of parameters (weights..., bias) from the moments."""
    return float(theta @ m.xx @ theta - 2.0 * theta @ m.xy + m.yy)


@dataclass
class LinearFit:
    """Result of a linear fit: parameters, and for Adam the per-step history."""

    features: list[str]
    weights: np.ndarray
    bias: float
    trace: list[np.ndarray] = field(default_factory=list)  # parameters after each step
    losses: list[float] = field(default_factory=list)      # loss before each step
    n_train: int = 0


def adam_on_moments(m: Moments, lr: float = 0.01, epochs: int = 500, beta1: float = 0.9,
                    beta2: float = 0.999, eps: float = 1e-8):
    """Full-batch Adam (bias-corrected) from zero parameters on the moment form of MSE."""
    theta = np.zeros(m.xy.shape[0])
    mom = np.zeros_like(theta)
    vel = np.zeros_like(theta)
    trace, losses = [], []
    for t in range(1, epochs + 1):
        losses.append(mse_from_moments(m, theta))
        grad = 2.0 * (m.xx @ theta - m.xy)
        mom = beta1 * mom + (1.0 - beta1) * grad
        vel = beta2 * vel + (1.0 - beta2) * grad * grad
        m_hat = mom / (1.0 - beta1 ** t)
        v_hat = vel / (1.0 - beta2 ** t)
        theta = theta - lr * m_hat / (np.sqrt(v_hat) + eps)
        trace.append(theta.copy())
    return theta, trace, losses


def fit_linear(train: DataFrame, features: Sequence[str], target: str, solver: str = "adam",
               lr: float = 0.01, epochs: int = 500) -> LinearFit:
    """Linear model with intercept minimising mean squared error on ``train``.

    ``solver="adam"`` runs full-batch Adam from zero parameters;
    ``solver="normal"`` solves the normal equations exactly.
    """
    m = moments(train, features, target)
    if solver == "adam":
        theta, trace, losses = adam_on_moments(m, lr=lr, epochs=epochs)
    elif solver == "normal":
        theta = np.linalg.lstsq(m.xx, m.xy, rcond=None)[0]
        trace, losses = [], []
    else:
        raise ValueError(f"unknown solver {solver!r}")
    return LinearFit(list(features), theta[:-1].copy(), float(theta[-1]), trace, losses, m.n)


def parameters_table(spark, fit: LinearFit) -> DataFrame:
    """(name, value): one row per feature weight and one for 'bias'."""
    rows = [(f, float(w)) for f, w in zip(fit.features, fit.weights)] + [("bias", fit.bias)]
    return spark.createDataFrame(rows, "name string, value double")


def model_table(spark, fit: LinearFit) -> DataFrame:
    """One row: feature names, weights and bias."""
    return spark.createDataFrame([(fit.features, [float(w) for w in fit.weights], fit.bias)],
                                 "features array<string>, weights array<double>, bias double")


def weight_trace_table(spark, fit: LinearFit) -> DataFrame:
    """(step, weights, bias) after each Adam step."""
    rows = [(i + 1, [float(v) for v in th[:-1]], float(th[-1])) for i, th in enumerate(fit.trace)]
    return spark.createDataFrame(rows, "step int, weights array<double>, bias double")


def loss_checkpoint_table(spark, fit: LinearFit, every: int = 100) -> DataFrame:
    """(epoch, loss) for every ``every``-th epoch, loss measured before that epoch's update."""
    rows = [(e, float(fit.losses[e - 1])) for e in range(every, len(fit.losses) + 1, every)]
    return spark.createDataFrame(rows, "epoch int, loss double")


def linear_prediction(weights: Sequence[float], bias: float, features: Sequence[str]):
    """bias + sum(w * x) as a column expression (NULL when any input is NULL)."""
    expr = F.lit(float(bias))
    for w, c in zip(weights, features):
        expr = expr + F.lit(float(w)) * F.col(c)
    return expr


def mean_squared_error(df: DataFrame, prediction: str = "prediction", target: str = "target") -> DataFrame:
    """One row: n and the mean of (prediction - target)^2."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.avg(F.pow(F.col(prediction) - F.col(target), 2)).alias("mse"))


def error_by_group(df: DataFrame, keys: Sequence[str], offset: str = "offset") -> DataFrame:
    """(keys..., n, mean_offset, mae, rmse) per group of prediction offsets.

    Count and sums combine map-side before the shuffle, so a group holding
    most rows still costs one partial row per partition.
    """
    o = F.col(offset)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(o).alias("mean_offset"),
                                 F.avg(F.abs(o)).alias("mae"), F.sqrt(F.avg(o * o)).alias("rmse"))
