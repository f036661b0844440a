"""Where jobs keep intermediate and output tables.

Jobs that cut lineage or write result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared storage
visible to every executor, so a lost executor never takes written data with it.
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at shared storage before running this job"
            )
        root = tempfile.mkdtemp(prefix="sparkfit-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_id() -> str:
    """A short unique name for one run's output folder."""
    return uuid.uuid4().hex[:12]


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    path = os.path.join(checkpoint_root(spark), "tables", f"{name}-{run_id()}")
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    By default the path must not exist yet: jobs never replace output that an
    earlier run left behind; each run writes fresh folders or appends.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark can read."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark can read."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)
