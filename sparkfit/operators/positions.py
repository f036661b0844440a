"""Row positions, splits, shuffles and mini-batches without a single-partition sort.

Spark rows have no position, so every order-dependent operator takes the
columns that define a total order.  Positions come from a distributed sort:
rows are range-partitioned, each partition is numbered locally, and a small
table of per-partition counts (one row per partition and group) gives every
partition its starting offset.  No step moves a whole table into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.functions.columns import seeded_hash
from sparkfit.operators.lookups import join_small
from sparkfit.session import new_output_dir, write_table

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def with_position(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (), name: str = "pos") -> DataFrame:
    """Add a zero-based position by ``order_cols`` (restarting per ``group_cols``).

    ``order_cols`` must make the order total within each group.  The sorted
    rows are written once to the checkpoint folder so that the count pass and
    the numbering pass see the same partitioning.
    """
    spark = df.sparkSession
    sort_cols = list(group_cols) + list(order_cols)
    ordered = df.orderBy(*sort_cols).withColumn("_rid", F.monotonically_increasing_id())
    ordered = write_table(ordered, new_output_dir(spark, "positions"))
    ordered = (ordered
               .withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
               .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    keys = list(group_cols) + ["_part"]
    # One row per (group, partition): the partition count times the group count,
    # so the offsets are broadcast only after counting them.
    counts = ordered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (join_small(ordered, offsets.select(*keys, "_offset", "_first"), keys)
            .withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("long"))
            .drop("_rid", "_part", "_local", "_offset", "_first"))


def _bucket_counts(candidates: DataFrame, hash_col: str, start: int, length: int):
    """Rows per hex-digest prefix (characters start+1 .. length), sorted: at most 16^4 rows."""
    return (candidates.groupBy(F.substring(hash_col, start + 1, length - start).alias("b"))
            .count().orderBy("b").collect())


def _hash_threshold(df: DataFrame, hash_col: str, key: str, k: int, first_counts, max_exact: int = 10_000):
    """The k-th smallest (hash, key) pair, found by narrowing hash prefixes.

    Each round counts rows per prefix of the hex digest (at most 16^4 groups),
    keeps the prefix holding the k-th row and lengthens the prefix, until the
    chosen bucket is small enough to order exactly.
    """
    candidates = df.select(hash_col, key)
    prefix_len = 0
    remaining = k
    counts = first_counts
    for length in (4, 8, 16, 32):
        if counts is None:
            counts = _bucket_counts(candidates, hash_col, prefix_len, length)
        running = 0
        for row in counts:
            if running + row["count"] >= remaining:
                bucket, size = row["b"], row["count"]
                break
            running += row["count"]
        remaining -= running
        candidates = candidates.where(F.substring(hash_col, prefix_len + 1, length - prefix_len) == bucket)
        prefix_len = length
        counts = None
        if size <= max_exact or length == 32:
            break
    # Bounded by max_exact rows (or by equal digests, i.e. md5 collisions).
    exact = candidates.orderBy(hash_col, key).limit(remaining).collect()
    last = exact[-1]
    return last[hash_col], last[key]


def train_test_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Tag each row 'test' or 'train': the ceil(test_size * n) smallest md5('seed:key') are test.

    Ties in the digest are broken by ``key``.  The result depends only on the
    seed and the keys, never on partitioning.  Finding the cut needs only
    small aggregates (the first one also gives n); tagging the rows is a
    projection with no shuffle.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    first = _bucket_counts(hashed, "_h", 0, 4)
    n = sum(r["count"] for r in first)
    k = math.ceil(test_size * n)
    if k == 0:
        return hashed.withColumn(split_col, F.lit("train")).drop("_h")
    h_t, key_t = _hash_threshold(hashed, "_h", key, k, first)
    is_test = (F.col("_h") < F.lit(h_t)) | ((F.col("_h") == F.lit(h_t)) & (F.col(key) <= F.lit(key_t)))
    return hashed.withColumn(split_col, F.when(is_test, "test").otherwise("train")).drop("_h")


def shuffle_epochs(df: DataFrame, key: str, epochs: Sequence[int], seed: int = 42,
                   pos_col: str = "pos") -> DataFrame:
    """One repeatable permutation of the rows per epoch: (epoch, key, pos).

    Each epoch orders rows by md5('seed:epoch:key'), so orders differ between
    epochs and never depend on partitioning.
    """
    keyed = df.select(key, F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("epoch"))
    keyed = keyed.withColumn("_h", seeded_hash(seed, F.col("epoch"), F.col(key)))
    return with_position(keyed, ["_h", key], group_cols=["epoch"], name=pos_col).drop("_h")


def assign_batches(df: DataFrame, pos_col: str = "pos", batch_size: int = 32) -> DataFrame:
    """Consecutive mini-batches in position order: batch_id = pos div size, slot = pos mod size."""
    return (df.withColumn("batch_id", F.floor(F.col(pos_col) / batch_size).cast("long"))
              .withColumn("slot", F.pmod(F.col(pos_col), F.lit(batch_size)).cast("int")))


def collate_batches(df: DataFrame, value_col: str, by: Sequence[str] = ("batch_id",),
                    slot_col: str = "slot", out_col: str = "labels") -> DataFrame:
    """Gather each batch into one row: n and the values in slot order.

    A batch holds at most ``batch_size`` rows, so each collected list is bounded.
    """
    return (df.groupBy(*by)
              .agg(F.count(F.lit(1)).cast("int").alias("n"),
                   F.sort_array(F.collect_list(F.struct(F.col(slot_col), F.col(value_col)))).alias("_items"))
              .withColumn(out_col, F.transform("_items", lambda s: s[value_col]))
              .drop("_items"))


def rows_at(df: DataFrame, order_cols: Sequence[str], positions: Sequence[int], pos_col: str = "pos") -> DataFrame:
    """Rows at the given zero-based positions in ``order_cols`` order."""
    return with_position(df, order_cols, name=pos_col).where(F.col(pos_col).isin([int(p) for p in positions]))
