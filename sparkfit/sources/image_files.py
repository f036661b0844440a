"""Image folder trees as tables: listing, current versions, splits and classes.

A card tree is laid out as ``<root>/<split>/<class folder>/.../<file>``.  The
listing has one row per file version (path, modificationTime, length,
content), as Spark's ``binaryFile`` source produces.  Class and split come
from the path alone, so counting and labelling never read file contents:
Catalyst prunes the ``content`` column from the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# File extensions that an image folder loader accepts, matched without case.
IMAGE_EXTENSIONS = ("png", "bmp", "jpg", "jpeg", "ppm", "pgm", "tif", "tiff", "webp")
IMAGE_EXTENSION_PATTERN = r"(?i)\.(" + "|".join(IMAGE_EXTENSIONS) + r")$"
DEFAULT_ROOT = "/data/cards"
SPLITS = ("train", "valid", "test")
#: So many of the tasks that Spark plans for small files run as one.
FILE_TASKS_JOINED = 16


def list_image_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` with Spark's binary file source (recursively).

    The source reports local files as ``file:`` URIs; for a plain local
    ``root`` the scheme is dropped so paths compare with ``root`` directly.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    path = F.col("path")
    if "://" not in root and not root.startswith("file:"):
        path = F.regexp_replace(path, "^file:", "")
    return files.select(path.alias("path"), "modificationTime", "length", "content")


def below_root(root: str, path: Column) -> Column:
    """A path that Spark reports for a file under ``root``, beginning with ``root`` as given."""
    local = re.sub("^file:/+", "/", root)  # local paths differ in their number of slashes
    return F.concat(F.lit(root), F.substring(F.regexp_replace(path, "^file:/+", "/"), len(local) + 1, 1 << 30))


def read_image_contents(spark: SparkSession, root: str) -> DataFrame:
    """(path, content) of the image files under ``root``, except empty ones.

    Spark plans a task for every 32 small files, which costs more than reading
    them, so a task takes the files of several.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    files = files.where("length > 0").select(below_root(root, F.col("path")).alias("path"), "content").where(has_image_extension())
    return files.coalesce(max(spark.sparkContext.defaultParallelism, files.rdd.getNumPartitions() // FILE_TASKS_JOINED))


def copy_files(files: DataFrame, root: str, folder: str) -> None:
    """Write the files (path, content) of the tree ``root`` to the same places below ``folder``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist(), strict=True):
                place = base + path[len(root):]
                system.create_dir(place.rpartition("/")[0], recursive=True)
                with system.open_output_stream(place, compression=None) as out:
                    out.write(content)
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    files.select("path", "content").mapInArrow(write, "n long").agg(F.sum("n")).collect()


def read_image_tree(spark: SparkSession, root: str) -> DataFrame:
    """(path, image) of every image file under ``root``, decoded by Spark's image source.

    It reads what the JVM can decode: JPEG, PNG, BMP, GIF and TIFF, whatever a
    file's extension says.  ``image`` has no pixels for the others.  Paths begin with
    ``root`` as given, and are not URL-encoded.  Empty files are missing, as in all
    of Spark's file sources; see ``empty_image_files``.
    """
    files = spark.read.format("image").option("recursiveFileLookup", "true").option("dropInvalid", "false").load(root)
    # Origins are URIs, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("image.origin", F.lit("+"), F.lit("%2B")))
    return files.select(below_root(root, path).alias("path"), "image").where(has_image_extension())


def empty_image_files(spark: SparkSession, root: str) -> DataFrame:
    """(path) of the image files without content in the class folders of ``root``, listed by a task per few folders."""
    system, base = fs.FileSystem.from_uri(root)
    folders = [base]
    for _ in range(2):  # splits, then classes
        folders = [f.path for folder in folders for f in system.get_file_info(fs.FileSelector(folder)) if f.type == fs.FileType.Directory]

    def list_empty(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                files = system.get_file_info(fs.FileSelector(folder, recursive=True))
                empty = [root + f.path[len(base):] for f in files if f.type == fs.FileType.File and not f.size]
                yield pa.RecordBatch.from_arrays([pa.array(empty, pa.string())], ["path"])

    rows = spark.createDataFrame([(f,) for f in folders], "folder string")
    return rows.mapInArrow(list_empty, "path string").where(has_image_extension())


def has_image_extension(path_col: str = "path"):
    return F.col(path_col).rlike(IMAGE_EXTENSION_PATTERN)


def relative_parts(root: str, path_col: str = "path"):
    """Path components below ``root`` (NULL for paths outside it)."""
    prefix = root.rstrip("/") + "/"
    return F.when(F.col(path_col).startswith(prefix),
                  F.split(F.substring(F.col(path_col), len(prefix) + 1, 1 << 30), "/"))


def with_split_and_class(df: DataFrame, root: str = DEFAULT_ROOT, path_col: str = "path") -> DataFrame:
    """Add split (first folder), class_name (second folder) and the folder depth below ``root``."""
    parts = relative_parts(root, path_col)
    return (df.withColumn("_parts", parts)
              .withColumn("_depth", F.size("_parts") - 1)
              .withColumn("split", F.when(F.col("_depth") >= 1, F.col("_parts")[0]))
              .withColumn("class_name", F.when(F.col("_depth") >= 2, F.col("_parts")[1]))
              .drop("_parts"))


def image_files_in_tree(df: DataFrame, root: str = DEFAULT_ROOT, path_col: str = "path") -> DataFrame:
    """Rows of image files at least two folders below ``root``, tagged with split and class_name."""
    tagged = with_split_and_class(df.where(has_image_extension(path_col)), root, path_col)
    return tagged.where(F.col("_depth") >= 2).drop("_depth")


def current_versions(df: DataFrame, key: str = "path", version: str = "modificationTime",
                     cols: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row with the latest ``version`` (identical repeats count once).

    One shuffle by key; the partial aggregate already drops older versions
    and repeats on the map side, so replaced contents are not shipped twice.
    """
    cols = [c for c in (cols or df.columns) if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version))
    return df.groupBy(key).agg(latest.alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def class_folder_files(files: DataFrame, root: str) -> DataFrame:
    """Image files under one class-folder tree; class_name is the first folder below ``root``."""
    parts = relative_parts(root)
    return (files.where(has_image_extension())
                 .withColumn("_parts", parts)
                 .where(F.size("_parts") >= 2)
                 .withColumn("class_name", F.col("_parts")[0])
                 .drop("_parts"))


def read_image_folder(files: DataFrame, root: str) -> DataFrame:
    """(path, class_name, length, content) of the current version of each image file in one tree."""
    current = current_versions(class_folder_files(files.select("path", "modificationTime", "length", "content"), root))
    return current.select("path", "class_name", "length", "content")


def read_image_splits(files: DataFrame, root: str = DEFAULT_ROOT, splits: Sequence[str] = SPLITS) -> DataFrame:
    """(path, split, class_name) for image files of the given split trees.

    Split and class depend only on the path, so the distinct paths suffice and
    file contents are never read.
    """
    paths = files.select("path").distinct()
    tagged = image_files_in_tree(paths, root)
    return tagged.where(F.col("split").isin(list(splits))).select("path", "split", "class_name")
