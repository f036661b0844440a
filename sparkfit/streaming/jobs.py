"""Structured Streaming jobs: district de-duplication and scoring, image ingest, feature store
upserts and running class counts.

Each job reads the files of a Parquet table as they land and writes through a sink with a checkpoint under
``output_dir``.  The Parquet file sink commits each micro-batch exactly once,
so a restarted job resumes from its checkpoint without losing or repeating
rows.  Upserts are kept as an append-only version log; the current table is
the newest version per key, so late, older rows can never overwrite newer ones
whatever their arrival order.

``start_*`` functions return the running query; the functions without the
prefix process everything available, wait, and return the resulting table.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkfit.operators import images, regression, scaling
from sparkfit.operators.features import FEATURE_DIM, invalid_reason
from sparkfit.sources.image_files import DEFAULT_ROOT, current_versions, image_files_in_tree
from sparkfit.sources.tables import (
    DISTRICT_FEATURES, DISTRICT_KEY, DISTRICT_SCHEMA, DISTRICT_TARGET, IMAGE_FEATURE_SCHEMA, IMAGE_FILE_SCHEMA,
)
from sparkfit.session import is_folder, new_output_dir, run_id, table_path, write_table


def read_stream(spark: SparkSession, source_dir: str, schema, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``table`` of ``source_dir`` and the files added to it later.

    A table is a folder of part files, or one file.  Spark streams folders only,
    so one file is picked from its parent by its exact name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(source_dir, table)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(source_dir)


def _file_sink(df: DataFrame, out: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(out)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query has processed everything available; raise what stopped it otherwise."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- districts

def start_districts_stream_dedup(spark: SparkSession, source_dir: str, output_dir: str,
                                 table: str = "districts", available_now: bool = True,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each district once; the de-duplication state is keyed by block_id."""
    stream = read_stream(spark, source_dir, DISTRICT_SCHEMA, table, max_files_per_trigger)
    return _file_sink(stream.dropDuplicates([DISTRICT_KEY]), os.path.join(output_dir, "districts"),
                      os.path.join(output_dir, "_checkpoint"), available_now)


def districts_stream_dedup(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           table: str = "districts") -> DataFrame:
    """One row per district from a stream of deliveries; returns the output table."""
    out = output_dir or new_output_dir(spark, "districts_stream_dedup")
    run_to_end(start_districts_stream_dedup(spark, source_dir, out, table))
    return spark.read.parquet(os.path.join(out, "districts"))


def start_house_value_stream_scoring(spark: SparkSession, source_dir: str, output_dir: str,
                                     weights: Mapping[str, float], bias: float,
                                     params: Mapping[str, tuple[float, float]],
                                     table: str = "districts", available_now: bool = True,
                                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score each newly delivered district once with a standardised linear model."""
    stream = read_stream(spark, source_dir, DISTRICT_SCHEMA, table, max_files_per_trigger)
    z = scaling.standardize(stream.dropDuplicates([DISTRICT_KEY]).select(DISTRICT_KEY, *DISTRICT_FEATURES), params)
    mean, scale = params[DISTRICT_TARGET]
    pred = regression.linear_prediction([weights[c] for c in DISTRICT_FEATURES], bias, DISTRICT_FEATURES)
    scored = z.select(DISTRICT_KEY, (pred * F.lit(scale) + F.lit(mean)).alias("predicted"))
    return _file_sink(scored, os.path.join(output_dir, "predictions"), os.path.join(output_dir, "_checkpoint"),
                      available_now)


def house_value_stream_scoring(spark: SparkSession, source_dir: str, weights: Mapping[str, float], bias: float,
                               params: Mapping[str, tuple[float, float]], output_dir: str | None = None,
                               table: str = "districts") -> DataFrame:
    """Predictions for every district of the stream, each once; returns the output table."""
    out = output_dir or new_output_dir(spark, "house_value_stream_scoring")
    run_to_end(start_house_value_stream_scoring(spark, source_dir, out, weights, bias, params, table))
    return spark.read.parquet(os.path.join(out, "predictions"))


# ---------------------------------------------------------------- images

def start_card_image_stream_ingest(spark: SparkSession, source_dir: str, output_dir: str, root: str = DEFAULT_ROOT,
                                   table: str = "image_files", available_now: bool = True,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decode every arriving image file version and append it to the version log."""
    stream = read_stream(spark, source_dir, IMAGE_FILE_SCHEMA, table, max_files_per_trigger)
    tree = image_files_in_tree(stream, root).select("path", "modificationTime", "split", "class_name", "content")
    decoded = images.decode_images(tree)
    return _file_sink(decoded, os.path.join(output_dir, "versions"), os.path.join(output_dir, "_checkpoint"),
                      available_now)


def current_images(spark: SparkSession, output_dir: str) -> DataFrame:
    """Newest version per path from the version log (decodable or not)."""
    return current_versions(spark.read.parquet(os.path.join(output_dir, "versions")))


def publish_images(spark: SparkSession, output_dir: str) -> DataFrame:
    """Write a snapshot of the current image table and of the quarantine of undecodable
    current files under ``published/<run>``; earlier snapshots stay untouched."""
    snap = os.path.join(output_dir, "published", run_id())
    current = current_images(spark, output_dir)
    write_table(current.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason")),
                os.path.join(snap, "quarantine"))
    good = current.where(F.col("error").isNull()).select("path", "split", "class_name", "height", "width", "data")
    return write_table(good, os.path.join(snap, "images"))


def card_image_stream_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                             root: str = DEFAULT_ROOT, table: str = "image_files",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ingest of the card tree listing; returns the current decoded image table."""
    out = output_dir or new_output_dir(spark, "card_image_ingest")
    run_to_end(start_card_image_stream_ingest(spark, source_dir, out, root, table,
                                        max_files_per_trigger=max_files_per_trigger))
    return publish_images(spark, out)


def card_image_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      root: str = DEFAULT_ROOT) -> DataFrame:
    """Batch ingest of the card tree: the streaming ingest run until the listing is consumed.

    Rerunning with the same ``output_dir`` decodes only files not yet ingested.
    """
    return card_image_stream_ingest(spark, tables_dir, output_dir, root)


def start_image_stream_class_counts(spark: SparkSession, source_dir: str, output_dir: str, root: str = DEFAULT_ROOT,
                                    table: str = "image_files", available_now: bool = True,
                                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of distinct image paths per (split, class_name); each trigger rewrites the table."""
    stream = read_stream(spark, source_dir, IMAGE_FILE_SCHEMA, table, max_files_per_trigger).select("path")
    counts = (image_files_in_tree(stream, root).dropDuplicates(["path"])
              .groupBy("split", "class_name").agg(F.count(F.lit(1)).alias("n")))
    target = os.path.join(output_dir, "counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: each micro-batch carries the whole table.  Appending it with its
        # batch id keeps earlier output; a replayed batch repeats identical rows.
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(target)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", os.path.join(output_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def image_stream_class_counts(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                              root: str = DEFAULT_ROOT, table: str = "image_files") -> DataFrame:
    """Counts of current image files per split and class after the whole stream."""
    out = output_dir or new_output_dir(spark, "image_stream_class_counts")
    run_to_end(start_image_stream_class_counts(spark, source_dir, out, root, table))
    return latest_counts(spark, out)


def latest_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The counts written by the newest micro-batch."""
    counts = spark.read.parquet(os.path.join(output_dir, "counts"))
    newest = counts.agg(F.max("batch_id").alias("batch_id"))
    return (counts.join(F.broadcast(newest), "batch_id")  # one row
                  .dropDuplicates(["split", "class_name"]).select("split", "class_name", "n"))


# ---------------------------------------------------------------- feature store

def start_image_feature_stream_upsert(spark: SparkSession, source_dir: str, output_dir: str,
                                      table: str = "image_features", dim: int = FEATURE_DIM,
                                      available_now: bool = True,
                                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every arriving feature row, tagged with why it is invalid (NULL when valid)."""
    stream = read_stream(spark, source_dir, IMAGE_FEATURE_SCHEMA, table, max_files_per_trigger)
    tagged = stream.withColumn("reason", invalid_reason("features", dim))
    return _file_sink(tagged, os.path.join(output_dir, "log"), os.path.join(output_dir, "_checkpoint"), available_now)


def publish_feature_store(spark: SparkSession, output_dir: str) -> DataFrame:
    """Write a snapshot of the store (newest valid row per path) and of the quarantine of
    invalid rows under ``published/<run>``; earlier snapshots stay untouched."""
    snap = os.path.join(output_dir, "published", run_id())
    log = spark.read.parquet(os.path.join(output_dir, "log"))
    write_table(log.where(F.col("reason").isNotNull())
                   .select("image_path", "extracted_at", "backbone", "reason")
                   .dropDuplicates(["image_path", "extracted_at"]),
                os.path.join(snap, "quarantine"))
    valid = log.where(F.col("reason").isNull()).select("image_path", "extracted_at", "backbone", "features")
    store = current_versions(valid, key="image_path", version="extracted_at")
    return write_table(store, os.path.join(snap, "store"))


def image_feature_stream_upsert(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                                table: str = "image_features") -> DataFrame:
    """Feature store after the whole stream: newest valid extraction per image path."""
    out = output_dir or new_output_dir(spark, "image_feature_stream_upsert")
    run_to_end(start_image_feature_stream_upsert(spark, source_dir, out, table))
    return publish_feature_store(spark, out)
