"""Models that are kept up to date, or put to use, while their input arrives as a stream."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkfit.functions.columns import all_finite
from sparkfit.operators import classification, images, profiling, regression
from sparkfit.operators.nearest_mean import class_sums, classify
from sparkfit.plans.cards import current_image_files
from sparkfit.session import exists, new_output_dir, run_id, write_table
from sparkfit.sources.image_files import DEFAULT_ROOT, current_versions, image_files_in_tree
from sparkfit.sources.tables import (
    DISTRICT_FEATURES, DISTRICT_KEY, DISTRICT_NUMERIC, DISTRICT_SCHEMA, DISTRICT_TARGET, IMAGE_FILE_SCHEMA,
)
from sparkfit.streaming.jobs import read_stream, run_to_end

VERSIONS = "path string, modificationTime timestamp, class_name string, decoded boolean, predicted_class string, probability double"
MODEL = "version long, name string, value double, n_districts long"


def newest_batches(log: DataFrame, keys: list[str]) -> DataFrame:
    """Drop repeated rows of a log: a batch that is replayed after a stop writes its rows again."""
    return log.dropDuplicates(["version", *keys])


def house_value_model(spark: SparkSession, output_dir: str) -> DataFrame:
    """(name, value, n_districts) of the newest model that the stream has written."""
    models = spark.read.parquet(os.path.join(output_dir, "models"))
    newest = models.agg(F.max("version")).first()[0]
    return newest_batches(models.where(F.col("version") == newest), ["name"]).select("name", "value", "n_districts")


def start_house_value_stream_training(spark: SparkSession, source_dir: str, output_dir: str, table: str = "districts",
                                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Refit the linear house value model after every batch of newly delivered districts.

    A least-squares fit needs the districts only through sums of products.  Each
    batch appends its own sums to ``moments`` and a model fitted to the sums of all
    batches to ``models``, so earlier districts are never read again, and neither
    their order nor the size of the batches matters.  Districts are counted once by
    the stream's de-duplication state.  A batch replayed after a stop repeats its
    version number, by which its sums count once.  Districts with a missing or
    non-finite value go to ``quarantine``.
    """
    at = lambda name: os.path.join(output_dir, name)
    stream = read_stream(spark, source_dir, DISTRICT_SCHEMA, table, max_files_per_trigger).dropDuplicates([DISTRICT_KEY])

    def learn(batch: DataFrame, batch_id: int) -> None:
        version = F.lit(batch_id).cast("long").alias("version")
        batch = batch.persist()
        sums = regression.moment_sums(batch.where(all_finite(DISTRICT_NUMERIC)), DISTRICT_FEATURES, DISTRICT_TARGET)
        all_sums = write_table(sums.select(version, "*"), at("moments"), mode="append")
        write_table(profiling.value_problems(batch, DISTRICT_KEY, DISTRICT_NUMERIC).select(version, "*"), at("quarantine"), mode="append")
        batch.unpersist()
        known = regression.merged_moments(newest_batches(all_sums, []).orderBy("version").toLocalIterator())
        write_table(model_version(spark, known, batch_id), at("models"), mode="append")

    writer = stream.writeStream.foreachBatch(learn).option("checkpointLocation", at("_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def model_version(spark: SparkSession, known: regression.Moments | None, version: int) -> DataFrame:
    """The rows of one version of the model; zeros without districts."""
    theta = np.zeros(len(DISTRICT_FEATURES) + 1) if known is None else regression.ridge_on_moments(known)
    n = 0 if known is None else known.n
    names = [*DISTRICT_FEATURES, "bias"]
    return spark.createDataFrame([(version, name, float(v), n) for name, v in zip(names, theta, strict=True)], MODEL)


def house_value_stream_training(spark: SparkSession, source_dir: str, output_dir: str | None = None, table: str = "districts",
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """The linear house value model after the whole stream: (name, value, n_districts), in the columns' own units."""
    out = output_dir or new_output_dir(spark, "house_value_stream_training")
    write_table(model_version(spark, None, -1), os.path.join(out, "models"), mode="append")  # what an empty stream leaves
    run_to_end(start_house_value_stream_training(spark, source_dir, out, table, max_files_per_trigger=max_files_per_trigger))
    return house_value_model(spark, out)


# ---------------------------------------------------------------- naming cards on arriving images

def card_classifier(spark: SparkSession, tables_dir: str, path: str, root: str = DEFAULT_ROOT) -> tuple[list[str], classification.Head]:
    """The classes and the head stored at ``path``, fitted to the current training images if it isn't there yet."""
    if not exists(spark, path):
        train = current_image_files(spark, tables_dir, root).where("split = 'train'").select("class_name", "content")
        sums = class_sums(images.grid_features(train))
        index = spark.createDataFrame(list(enumerate(sums.classes)), "label int, class_name string")
        write_table(classification.head_table(spark, sums.head(), index), path)
    table = spark.read.parquet(path)
    return [r["class_name"] for r in table.orderBy("label").collect()], classification.head_from_table(table)


def start_card_stream_classification(spark: SparkSession, source_dir: str, output_dir: str, root: str = DEFAULT_ROOT,
                                     table: str = "image_files", available_now: bool = True,
                                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Name the card on every arriving version of a test image, and append it to the log of versions.

    The classifier, the nearest class mean of pooled pixels, is written once.  A
    restarted stream goes on with the same one.
    """
    classes, head = card_classifier(spark, source_dir, os.path.join(output_dir, "classifier"), root)
    stream = read_stream(spark, source_dir, IMAGE_FILE_SCHEMA, table, max_files_per_trigger)
    test = image_files_in_tree(stream, root).where("split = 'test'").select("path", "modificationTime", "class_name", "content")
    pooled = images.grid_features(test, only_decodable=False).withColumn("decoded", F.col("features").isNotNull())
    writer = classify(pooled, classes, {0: head}).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", os.path.join(output_dir, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(os.path.join(output_dir, "versions"))


def card_stream_classification(spark: SparkSession, source_dir: str, output_dir: str | None = None, root: str = DEFAULT_ROOT,
                               table: str = "image_files", max_files_per_trigger: int | None = None) -> DataFrame:
    """The card on each test image after the whole stream, judged on its newest version however late others arrive.

    Writes ``published/<run>/predictions`` (path, class_name, predicted_class,
    probability), which is returned, and ``quarantine`` beside it: the paths whose
    newest version can't be decoded.
    """
    out = output_dir or new_output_dir(spark, "card_stream_classification")
    run_to_end(start_card_stream_classification(spark, source_dir, out, root, table, max_files_per_trigger=max_files_per_trigger))
    snapshot = os.path.join(out, "published", run_id())
    current = current_versions(spark.read.schema(VERSIONS).parquet(os.path.join(out, "versions")))
    write_table(current.where("not decoded").select("path", F.lit(images.UNDECODABLE).alias("reason")), os.path.join(snapshot, "quarantine"))
    named = current.where("predicted_class is not null").select("path", "class_name", "predicted_class", "probability")
    return write_table(named, os.path.join(snapshot, "predictions"))
