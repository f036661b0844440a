"""Loading tabular inputs with a declared schema."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.session import table_path

DISTRICT_KEY = "block_id"
DISTRICT_TARGET = "MedHouseVal"
# Feature columns of the district table in table order; the target comes last.
DISTRICT_FEATURES = [
    "MedInc", "HouseAge", "AveRooms", "AveBedrms", "Population", "AveOccup", "Latitude", "Longitude",
]
DISTRICT_NUMERIC = DISTRICT_FEATURES + [DISTRICT_TARGET]

DISTRICT_SCHEMA = T.StructType(
    [T.StructField(DISTRICT_KEY, T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in DISTRICT_NUMERIC]
)

IMAGE_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

IMAGE_FEATURE_SCHEMA = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("backbone", T.StringType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])


class SchemaMismatch(ValueError):
    """Raised when a stored table does not carry the declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType, where: str) -> None:
    """Fail unless every declared column exists with the declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def different_layouts(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """One of the Parquet files for each set of columns and types that occurs among them.

    Tasks read the footers.  A file in a store that only Spark can open counts as a
    layout of its own.
    """
    def layouts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for uri in batch["file"]:
                try:
                    system, path = fs.FileSystem.from_uri(uri)
                except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):  # no such kind of store
                    found.append(uri)
                else:
                    found.append(pq.read_schema(path, filesystem=system).to_string(show_schema_metadata=False, show_field_metadata=False))
            yield batch.assign(layout=found)

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000))
    found = listed.mapInPandas(layouts, "file string, layout string").groupBy("layout").agg(F.min("file").alias("file"))
    return sorted(r["file"] for r in found.collect())


def load_table(spark: SparkSession, path: str, format: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Load a table; with ``schema``, validate the stored schema before any row is read.

    The check reads only the header (CSV) or the footers of all files (Parquet), so
    one file that lacks a column fails the job before a task scans data, whichever
    file it is.  Only declared columns are kept.
    """
    reader = spark.read.format(format)
    if format == "csv":
        reader = reader.option("header", "true")
        if schema is not None:
            reader = reader.schema(schema).option("enforceSchema", "false")
    df = reader.load(path)
    if schema is not None:
        check_schema(df.schema, schema, path)
        files = df.inputFiles() if format == "parquet" else []
        if len(files) > 1:
            for file in different_layouts(spark, files):
                check_schema(reader.load(file).schema, schema, file)
        df = df.select(*[f.name for f in schema.fields])
    return df


def load_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored district row, with the declared schema enforced."""
    return load_table(spark, table_path(tables_dir, "districts"), schema=DISTRICT_SCHEMA)


def load_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The binary file listing of the card image tree."""
    return load_table(spark, table_path(tables_dir, "image_files"), schema=IMAGE_FILE_SCHEMA)


def load_image_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored backbone feature vectors keyed by image path."""
    return load_table(spark, table_path(tables_dir, "image_features"), schema=IMAGE_FEATURE_SCHEMA)
