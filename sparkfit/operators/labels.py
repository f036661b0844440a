"""Class dictionary: distinct class names numbered in binary string order, and lookups.

The dictionary has one row per class.  Every class also owns a row of model
weights that must fit on the driver, so the dictionary is normally small: the
lookups count it and broadcast it when it is, and shuffle-join it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.operators.lookups import join_small


def class_index(df: DataFrame, col: str = "class_name") -> DataFrame:
    """(label, class_name): distinct names sorted as binary strings, numbered from 0."""
    names = df.select(F.col(col).alias("class_name")).where(F.col("class_name").isNotNull()).distinct()
    # The window runs over the distinct class names only (one row per class).
    w = Window.orderBy("class_name")
    return names.select((F.row_number().over(w) - 1).cast("int").alias("label"), "class_name")


def encode_labels(df: DataFrame, index: DataFrame, col: str = "class_name") -> DataFrame:
    """Add ``label`` by exact match of ``col`` to the dictionary; NULL when the class is unknown."""
    return join_small(df, index.select(F.col("class_name").alias(col), "label"), col, "left")


def decode_labels(df: DataFrame, index: DataFrame, col: str = "label") -> DataFrame:
    """Add ``class_name`` for each label; NULL when the label is not in the dictionary."""
    return join_small(df, index.select(F.col("label").alias(col), "class_name"), col, "left")
