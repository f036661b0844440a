"""Jobs that judge and extend the house value regression: cross-validation and prediction ranges."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.functions.columns import seeded_hash
from sparkfit.operators import nearby, positions, profiling, regression, scaling
from sparkfit.plans.tabular import usable_districts
from sparkfit.session import new_output_dir, write_table
from sparkfit.sources.tables import DISTRICT_FEATURES, DISTRICT_KEY, DISTRICT_NUMERIC, DISTRICT_TARGET, load_districts


def fit_table(spark: SparkSession, theta: np.ndarray) -> DataFrame:
    """(name, value): a weight per feature in the columns' own units, and 'bias'."""
    return spark.createDataFrame(list(zip([*DISTRICT_FEATURES, "bias"], map(float, theta), strict=True)), "name string, value double")


def house_value_cross_validation(spark: SparkSession, tables_dir: str, penalties: Sequence[float] = (0.001, 0.01, 0.1, 1.0),
                                 folds: int = 5, seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """Choose the penalty of a ridge regression by its error on held-out folds of the districts.

    Folds are dealt by rank in the seeded hash order, so each holds the same number
    of districts, give or take one.  One scan sums up the moments of every fold.
    A model for all other folds needs only their sum, and so does its error on the
    fold left out, so no fit reads the districts again.

    Writes ``fold_errors`` (penalty, fold, n, mse in original units), ``model`` (the
    best penalty's, refitted on all folds) and returns the written ``penalties``:
    penalty, mean and population deviation of its fold errors, and whether it is
    selected (smallest mean, ties to the larger penalty).  Empty folds, and one
    without districts outside it, have no error.
    """
    out = output_dir or new_output_dir(spark, "house_value_cross_validation")
    keyed = usable_districts(spark, tables_dir).withColumn("_h", seeded_hash(seed, DISTRICT_KEY))
    ranked = positions.with_position(keyed, ["_h", DISTRICT_KEY]).withColumn("fold", (F.col("pos") % folds).cast("int"))
    parts = {r["fold"]: r for r in regression.moment_sums(ranked, DISTRICT_FEATURES, DISTRICT_TARGET, by=["fold"]).collect()}

    errors = []
    for fold, held_out in sorted(parts.items()):
        rest = regression.merged_moments(r for f, r in parts.items() if f != fold)
        own = regression.merged_moments([held_out])
        if rest is not None:
            errors += [(float(p), fold, own.n, regression.mse_from_moments(own, regression.ridge_on_moments(rest, p))) for p in penalties]
    write_table(spark.createDataFrame(errors, "penalty double, fold int, n long, mse double"), os.path.join(out, "fold_errors"))

    means = {p: float(np.mean(e)) if (e := [x[3] for x in errors if x[0] == p]) else None for p in map(float, penalties)}
    deviations = {p: float(np.std([x[3] for x in errors if x[0] == p])) if errors else None for p in means}
    best = min(means, key=lambda p: (means[p], -p)) if errors else None
    if best is not None:
        theta = regression.ridge_on_moments(regression.merged_moments(parts.values()), best)
        write_table(fit_table(spark, theta), os.path.join(out, "model"))
    rows = [(p, means[p], deviations[p], p == best) for p in means]
    return write_table(spark.createDataFrame(rows, "penalty double, mean_mse double, std_mse double, selected boolean"),
                       os.path.join(out, "penalties"))


def house_value_intervals(spark: SparkSession, tables_dir: str, share: float = 0.9, calibration: float = 0.25, seed: int = 42,
                          output_dir: str | None = None) -> DataFrame:
    """Predict held-out house values with a range that holds the true one with probability ``share``.

    A linear model is fitted to some of the training districts.  The others, a
    ``calibration`` share, show how far off it is on districts it has not seen: the
    range reaches as far to both sides as the error that ``share`` of them stay
    below (split conformal prediction), whatever the errors' distribution.

    Writes ``quarantine`` (problem values), ``model`` (weights, bias, and ``reach`` of
    the range), ``coverage`` (test districts, and the share inside their range), and
    returns the written ``predictions``: block_id, actual, predicted, lower, upper.
    With a single training district, its value is predicted with no reach; without
    any, the prediction is zero.
    """
    out = output_dir or new_output_dir(spark, "house_value_intervals")
    write_table(profiling.value_problems(load_districts(spark, tables_dir), DISTRICT_KEY, DISTRICT_NUMERIC).distinct(),
                os.path.join(out, "quarantine"))
    usable = write_table(usable_districts(spark, tables_dir), os.path.join(out, "usable"))
    split = positions.train_test_split(usable, DISTRICT_KEY, 0.2, seed)
    # A second hash deals the training rows, so that test rows have no say in it.
    role = F.when(F.col("split") == "test", "test").when(
        F.conv(F.substring(seeded_hash(seed + 1, DISTRICT_KEY), 1, 8), 16, 10).cast("long") < int(calibration * 2 ** 32), "calibrate").otherwise("fit")
    tagged = split.withColumn("role", role)

    parts = {r["role"]: r for r in regression.moment_sums(tagged, DISTRICT_FEATURES, DISTRICT_TARGET, by=["role"]).collect()}
    fitted = regression.merged_moments(parts[r] for r in ("fit", "calibrate") if r in parts and (r == "fit" or "fit" not in parts))
    theta = np.zeros(len(DISTRICT_FEATURES) + 1) if fitted is None else regression.ridge_on_moments(fitted)
    scored = tagged.withColumn("predicted", regression.linear_prediction(theta[:-1], theta[-1], DISTRICT_FEATURES))

    n = parts["calibrate"]["n"] if "calibrate" in parts else 0
    errors = scored.where("role = 'calibrate'").select(F.abs(F.col("predicted") - F.col(DISTRICT_TARGET)).alias("error"))
    reach = profiling.nth_smallest(errors, "error", min(n, math.ceil(share * (n + 1)))) if n else 0.0
    write_table(fit_table(spark, theta).union(spark.createDataFrame([("reach", reach)], "name string, value double")), os.path.join(out, "model"))

    predictions = write_table(scored.where("role = 'test'").select(
        DISTRICT_KEY, F.col(DISTRICT_TARGET).alias("actual"), "predicted",
        (F.col("predicted") - reach).alias("lower"), (F.col("predicted") + reach).alias("upper")), os.path.join(out, "predictions"))
    write_table(predictions.agg(F.count("*").alias("n"), F.avg(F.expr("cast(actual between lower and upper as double)")).alias("covered")),
                os.path.join(out, "coverage"))
    return predictions


def house_value_neighbour_regression(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42,
                                     output_dir: str | None = None) -> DataFrame:
    """The house value regression with the mean value of the ``k`` nearest training districts as a further feature.

    A linear model can't learn from coordinates that a coast or a city is dear;
    the neighbours' values tell it.  A district is never its own neighbour, and test
    districts are nobody's, so no value that is to be predicted leaks into a feature.
    Distances weigh a degree of latitude 5 and one of longitude 4, roughly their
    lengths at the districts' latitude.  A district without neighbours gets the mean
    of all districts.

    Writes ``quarantine`` (problem values), ``scaler``, ``model``, ``test_mse`` (in
    standardised units), and returns the written ``predictions``: block_id, actual,
    neighbour_value and predicted in original units.
    """
    out = output_dir or new_output_dir(spark, "house_value_neighbour_regression")
    write_table(profiling.value_problems(load_districts(spark, tables_dir), DISTRICT_KEY, DISTRICT_NUMERIC).distinct(),
                os.path.join(out, "quarantine"))
    usable = write_table(usable_districts(spark, tables_dir), os.path.join(out, "usable"))
    split = positions.train_test_split(usable, DISTRICT_KEY, 0.2, seed)
    located = nearby.nearby_mean(split, split.where("split = 'train'"), DISTRICT_KEY, DISTRICT_TARGET, "Latitude", "Longitude", k=k,
                                 weights=(5, 4), name="neighbour_value", output_dir=os.path.join(out, "nearby"))
    table = write_table(located, os.path.join(out, "located"))
    stats = write_table(scaling.fit_scaler(table, [*DISTRICT_NUMERIC, "neighbour_value"]), os.path.join(out, "scaler"))
    params = scaling.scaler_params(stats)
    scaled = scaling.standardize(table.withColumn("near", F.col("neighbour_value")), params).fillna(0.0, ["neighbour_value"])

    features = [*DISTRICT_FEATURES, "neighbour_value"]
    fit = regression.fit_linear(scaled.where("split = 'train'"), features, DISTRICT_TARGET)
    write_table(regression.model_table(spark, fit), os.path.join(out, "model"))
    test = scaled.where("split = 'test'").withColumn("prediction", regression.linear_prediction(fit.weights, fit.bias, features))
    write_table(regression.mean_squared_error(test, target=DISTRICT_TARGET), os.path.join(out, "test_mse"))
    (mean, scale), (near_mean, _) = params[DISTRICT_TARGET], params["neighbour_value"]
    return write_table(test.select(
        DISTRICT_KEY, (F.col(DISTRICT_TARGET) * scale + mean).alias("actual"), F.coalesce("near", F.lit(near_mean)).alias("neighbour_value"),
        (F.col("prediction") * scale + mean).alias("predicted")), os.path.join(out, "predictions"))
