"""A classifier that needs one pass: each class is a cloud of equal spread around its mean vector.

The most probable class is then the one with the nearest mean, weighted by its
number of rows, and the scores are linear in the features.  Sums per fold and
class give one classifier for each fold, fitted to all rows outside it, without
reading the rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.operators.classification import Head, features_matrix
from sparkfit.operators.features import class_mean_vectors
from sparkfit.operators.images import arrow_map


@dataclass
class ClassSums:
    """Row counts (folds, classes), feature sums (folds, classes, features) and the sums of squared lengths of each fold."""

    classes: list[str]
    folds: list[int]
    counts: np.ndarray
    sums: np.ndarray
    squares: np.ndarray

    def head(self, without: int | None = None) -> Head:
        """Linear scores per class, the logarithms of probabilities up to a constant; ``without`` leaves out a fold.

        A class without rows has a bias of minus infinity.
        """
        used = np.array([f != without for f in self.folds], bool)
        n, total = self.counts[used].sum(axis=0), self.sums[used].sum(axis=0)
        means = total / np.maximum(n, 1)[:, None]
        lengths = (means ** 2).sum(axis=1)
        spread = (self.squares[used].sum() - n @ lengths) / max(1, n.sum() * means.shape[1])
        spread = spread if spread > 1e-12 else 1.0
        with np.errstate(divide="ignore"):
            return Head(means / spread, np.log(n / max(1, n.sum())) - lengths / (2 * spread))


def class_sums(rows: DataFrame, class_col: str = "class_name", features_col: str = "features", fold_col: str | None = None) -> ClassSums:
    """Sum up the feature vectors of each class, and fold; only a vector for each reaches the driver."""
    fold = F.col(fold_col) if fold_col else F.lit(0)
    rows = rows.select(F.struct(fold.alias("fold"), F.col(class_col).alias("name")).alias("group"), F.col(features_col).alias("features"))
    means = class_mean_vectors(rows, "group").collect()
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    squares = dict(rows.groupBy("group.fold").agg(F.sum(length)).collect())
    classes, folds = sorted({r["group"]["name"] for r in means}), sorted(squares)
    dim = len(means[0]["mean"]) if means else 0
    out = ClassSums(classes, folds, np.zeros((len(folds), len(classes))), np.zeros((len(folds), len(classes), dim)),
                    np.array([squares[f] for f in folds]))
    for r in means:
        at = folds.index(r["group"]["fold"]), classes.index(r["group"]["name"])
        out.counts[at], out.sums[at] = r["n"], np.array(r["mean"]) * r["n"]
    return out


def classify(df: DataFrame, classes: list[str], heads: dict[int, Head], fold_col: str | None = None, own_col: str | None = None,
             features_col: str = "features") -> DataFrame:
    """Replace the features by ``predicted_class`` and ``probability``, under the head of the row's fold (0 without folds).

    The probability is that of the predicted class, or of the one in ``own_col``; a
    class the head doesn't know has 0.  Null features, and heads without classes,
    predict null.  Ties go to the first class.
    """
    heads = {f: h for f, h in heads.items() if np.isfinite(h.bias).any()}
    state, places = df.sparkSession.sparkContext.broadcast(heads), {name: i for i, name in enumerate(classes)}

    def compute(part: pa.RecordBatch) -> dict:
        column = lambda name: part.column(part.schema.get_field_index(name))
        features, folds = column(features_col), column(fold_col).to_pylist() if fold_col else [0] * part.num_rows
        names, chances = [None] * part.num_rows, [None] * part.num_rows
        for fold, head in state.value.items():
            rows = [i for i, f in enumerate(folds) if f == fold and features[i].is_valid]
            if not rows:
                continue
            scores = features_matrix(features.take(pa.array(rows)), head.weights.shape[1]) @ head.weights.T + head.bias
            shares = np.exp(scores - scores.max(axis=1, keepdims=True))
            shares /= shares.sum(axis=1, keepdims=True)
            best = scores.argmax(axis=1)
            own = [column(own_col)[i].as_py() for i in rows] if own_col else None
            for j, i in enumerate(rows):
                names[i] = classes[best[j]]
                judged = places.get(own[j]) if own else best[j]
                chances[i] = 0.0 if judged is None else float(shares[j, judged])
        return {"predicted_class": names, "probability": chances}

    fields = [T.StructField("predicted_class", T.StringType()), T.StructField("probability", T.DoubleType())]
    return arrow_map(df, [features_col], fields, compute, slice_rows=1024)
