"""Exact search for the rows with the highest inner products, from lists sorted by component.

The score of a row is a sum over components, and each component has a list of
the rows in order of their values.  A query reads every list from the end that
adds most to a score, down to where entries begin to take away from it.  What a
row has gathered by then is the most it can still score.  The most promising rows
are read to the end, and their scores are what the best rows reach at least.
All rows that can't reach that are out; the lists are read on for the others
alone.  No row is ever looked up: all values come from reading in the lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.llm.vectors import column, in_blocks, read_batches, to_matrix, whole_block, widened
from sparkfit.session import new_output_dir, write_table

#: One row in so many is read to the end first, for a score that the best rows reach at least.
LEADING = 4
QUERIES_AT_ONCE = 1024


class SortedLists:
    """The rows of a block in ascending order of each component."""

    def __init__(self, vectors: np.ndarray):
        self.size = len(vectors)
        self.rows = np.ascontiguousarray(np.argsort(vectors, axis=0).T)
        self.values = np.take_along_axis(np.ascontiguousarray(vectors.T), self.rows, axis=1)
        self.turns = (self.values < 0).sum(axis=1)  # where the values of each list stop being negative

    def top(self, query: np.ndarray, k: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The allowed rows that can be among the ``k`` best, ties included, and their exact scores."""
        signs = [(i, t, query[i] > 0) for i, t in enumerate(self.turns.tolist()) if query[i]]
        rising = [(i, slice(t, None) if up else slice(0, t)) for i, t, up in signs]
        falling = [(i, slice(0, t) if up else slice(t, None)) for i, t, up in signs]
        most = self.read(query, rising)  # the rest of the lists only takes away
        most[~allowed] = -np.inf
        leaders = max(k, self.size // LEADING)
        alive = allowed if leaders >= self.size else allowed & (most >= np.partition(most, -leaders)[-leaders])
        scores = most + self.read(query, falling, alive)
        least = np.partition(scores[alive], -k)[-k] if np.count_nonzero(alive) >= k else -np.inf
        others = ~alive & allowed & (most >= least)
        if others.any():
            scores = np.where(others, most + self.read(query, falling, others), scores)
        found = np.flatnonzero((alive | others) & (scores >= least))
        return found, scores[found]

    def read(self, query: np.ndarray, parts: list[tuple[int, slice]], wanted: np.ndarray | None = None) -> np.ndarray:
        """What the entries in parts of some lists add to the score of each row, or of the wanted ones only."""
        if not parts:
            return np.zeros(self.size)
        rows = np.concatenate([self.rows[i, part] for i, part in parts])
        values = np.concatenate([self.values[i, part] * query[i] for i, part in parts])
        if wanted is not None:
            keep = np.flatnonzero(wanted[rows])
            rows, values = rows[keep], values[keep]
        return np.bincount(rows, values, self.size)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner products with each query, other than those of its own id.

    Each component x counts as floor(scale * x), so scores are whole numbers and
    exact.  Returns (query_id, rank, vec_id, score): ranks start at 1, ties go to
    the smaller id, and a query has fewer rows if there are fewer.  Rows take no
    part if the id or the vector is null or a component is null or not finite; a
    shorter vector counts as if it ended in zeros.  Ids are whole numbers.  Of
    several queries with one id, one is asked.  Empty tables give no rows.
    """
    take = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).dropna()
    asked = take(queries).groupBy("id").agg(F.max("vector").alias("vector"))
    files = write_table(asked, new_output_dir(vectors.sparkSession, "queries")).inputFiles()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = whole_block(batches)
        if block is None:
            return
        usable, matrix = to_matrix(column(block, "vector"), scale)
        ids = column(block, "id").to_numpy()[usable]
        lists = SortedLists(matrix)
        for batch in read_batches(files, QUERIES_AT_ONCE):
            asking, wanted = to_matrix(column(batch, "vector"), scale)
            out = {"query_id": [], "vec_id": [], "score": []}
            for query_id, query in zip(column(batch, "id").to_numpy()[asking], widened(wanted, matrix.shape[1]), strict=True):
                rows, scores = lists.top(query[:matrix.shape[1]], k, ids != query_id)
                best = np.lexsort((ids[rows], -scores))[:k]
                out["query_id"].append(np.full(len(best), query_id))
                out["vec_id"].append(ids[rows[best]])
                out["score"].append(scores[best].astype(np.int64))
            if out["query_id"]:
                yield pa.RecordBatch.from_pydict({name: np.concatenate(parts) for name, parts in out.items()})

    best = in_blocks(take(vectors)).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
