"""Integer vectors in blocks, for searches that hold every row against a set of queries.

Rows are dealt into blocks of bounded size, one to a task.  The queries are a
written table, and each task streams it in batches, so neither side is ever
held whole by one machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sparkfit.llm.shared_files import open_file

#: Rows in a block at most.  Small tables get smaller blocks, so that every core has one.
BLOCK_ROWS, LEAST_ROWS = 1 << 14, 1 << 10


def to_matrix(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Turn each component x into floor(scale * x); returns (usable rows, matrix of these as doubles).

    A row is usable if neither it nor a component is null or not finite.
    Shorter vectors end in zeros.
    """
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.asarray(pc.list_flatten(vectors).to_numpy(zero_copy_only=False), np.float64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    usable = pc.is_valid(vectors).to_numpy(zero_copy_only=False)
    usable[owner[~np.isfinite(flat)]] = False
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[owner, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(scale * flat)
    return np.flatnonzero(usable), out[usable]


def widened(matrix: np.ndarray, width: int) -> np.ndarray:
    """The matrix with zeros added up to ``width`` columns."""
    return np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))


def in_blocks(df: DataFrame) -> DataFrame:
    """Deal the rows into partitions of at most about ``BLOCK_ROWS``, whatever their keys are."""
    rows = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, math.ceil(rows / BLOCK_ROWS), min(cores, math.ceil(rows / LEAST_ROWS))))


def whole_block(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a partition, or nothing if it has none."""
    batches = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(batches).combine_chunks() if batches else None


def column(table: pa.Table | pa.RecordBatch, name: str) -> pa.Array:
    """A column in one piece."""
    found = table[name]
    return found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found


def read_batches(files: Sequence[str], rows: int) -> Iterator[pa.RecordBatch]:
    """Stream the rows of written Parquet files in batches of at most ``rows``."""
    for uri in files:
        with open_file(uri) as source:
            yield from pq.ParquetFile(source).iter_batches(batch_size=rows)
