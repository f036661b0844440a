"""Hard negatives: for each pair of like rows, the rows of other labels that score almost as high.

Scores are inner products.  A threshold join finds all rows above a score
without computing every score in full.  Its index leaves out the last components
of a row as long as they can't lift it over the threshold, by the norms of what
is left out.  Sums over the indexed components are given up as soon as the norms
of the remaining ones can't close the gap.  The threshold starts high and is
lowered only for rows that have not found enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.llm.vectors import column, in_blocks, read_batches, to_matrix, whole_block, widened
from sparkfit.session import new_output_dir, write_table

ANCHORS_AT_ONCE = 256
#: Components that are summed up between two looks at the bounds; pairs left after that are completed if they are fewer than one in FEW.
STEP, FEW = 16, 20
PAIRS_AT_ONCE = 20_000
#: Thresholds for like rows, as shares of the highest score that the norms allow.
LIKE_SHARES = (0.4, 0.25, 0.12)
#: Thresholds for negatives, as shares of the way down from the lowest score of a like row to the lowest that is close to it.
WINDOW_SHARES = (0.15, 0.4, 1.0)


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of what each row has from each component on, a trifle too large rather than too small; the last column is zero."""
    squares = np.cumsum((vectors ** 2)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1)))) * (1 + 1e-12)


class ThresholdIndex:
    """The rows of a block, to be joined with queries above a threshold."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.norms = vectors, suffix_norms(vectors)

    def above(self, queries: np.ndarray, thresholds: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of every allowed pair whose score reaches the query's threshold."""
        width, asked = self.vectors.shape[1], suffix_norms(queries)
        # A component is indexed if it and all later ones could add up to the lowest threshold.
        indexed = self.norms[:, :-1] * asked.max(axis=0)[:-1] >= thresholds.min()
        lists, ends = np.where(indexed, self.vectors, 0.0), indexed.sum(axis=1)
        sums, alive = np.zeros(allowed.shape), allowed
        for begin in range(0, width, STEP):
            end = min(width, begin + STEP)
            sums += queries[:, begin:end] @ lists[:, begin:end].T
            known = np.minimum(end, ends)  # components of each row that its sum covers
            alive = allowed & (sums + asked[:, known] * self.norms[np.arange(len(known)), known] >= thresholds[:, None])
            if np.count_nonzero(alive) * FEW < alive.size:
                break
        query, row = np.nonzero(alive)
        scores = np.empty(len(query))
        for i in range(0, len(query), PAIRS_AT_ONCE):
            part = slice(i, i + PAIRS_AT_ONCE)
            scores[part] = np.einsum("ij,ij->i", queries[query[part]], self.vectors[row[part]])
        found = scores >= thresholds[query]
        return query[found], row[found], scores[found]


def best_of_each(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` entries of each group with the highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, group))
    groups = group[order]
    return order[np.arange(len(order)) - np.searchsorted(groups, groups) < k]


def like_rows(index: ThresholdIndex, queries: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int):
    """(query, row, score) of the ``k`` allowed rows with the highest scores for each query."""
    highest = np.linalg.norm(queries, axis=1) * index.norms[:, 0].max(initial=0)
    open_ones, found = np.arange(len(queries)), []
    for share in (*LIKE_SHARES, None):
        thresholds = np.full(len(open_ones), -np.inf) if share is None else share * highest[open_ones]
        query, row, scores = index.above(queries[open_ones], thresholds, allowed[open_ones])
        full = (np.bincount(query, minlength=len(open_ones)) >= k) | (share is None)
        best = best_of_each(query, scores, ids[row], k)
        best = best[full[query[best]]]
        found.append((open_ones[query[best]], row[best], scores[best]))
        open_ones = open_ones[~full]
        if not len(open_ones):
            break
    return [np.concatenate(parts) for parts in zip(*found, strict=True)]


def close_rows(index: ThresholdIndex, queries: np.ndarray, allowed: np.ndarray, ids: np.ndarray, likes: np.ndarray,
               k: int, closeness: tuple[int, int]):
    """(query, like row, row, score) of the ``k`` best allowed rows in the window below each like row's score.

    ``likes`` has the scores of each query's like rows in descending order, and
    then NaN.  A score is in the window of a like row's score p if it is at most p
    and at least p times the ratio ``closeness``, so negative p have none.
    """
    part, whole = closeness
    likes = np.where(likes >= 0, likes, np.nan)
    lowest = np.where(np.isnan(likes), np.inf, likes).min(axis=1, initial=np.inf)
    open_ones, found = np.flatnonzero(np.isfinite(lowest)), []
    for share in WINDOW_SHARES:
        if not len(open_ones):
            break
        last = share == WINDOW_SHARES[-1]
        thresholds = np.floor(lowest[open_ones] * (1 - share * (1 - part / whole)))
        query, row, scores = index.above(queries[open_ones], thresholds, allowed[open_ones])
        full, windows = np.ones(len(open_ones), bool), []
        for i in range(likes.shape[1]):
            p = likes[open_ones, i]
            inside = np.flatnonzero((scores <= p[query]) & (part * p[query] <= whole * scores))
            full &= (np.bincount(query[inside], minlength=len(p)) >= k) | np.isnan(p) | (whole * thresholds <= part * p)
            windows.append((i, inside[best_of_each(query[inside], scores[inside], ids[row[inside]], k)]))
        for i, best in windows:
            best = best[full[query[best]] | last]
            found.append((open_ones[query[best]], np.full(len(best), i), row[best], scores[best]))
        open_ones = open_ones[~full]
    return [np.concatenate(parts) for parts in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 4


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, closeness: tuple[int, int] = (80, 100),
                   scale: float = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor, its best rows of the same label, and for each of these the best rows of other labels just below it.

    Each component x counts as floor(scale * x), so scores, the inner products
    with the anchor, are whole numbers and exact.  An anchor's positives are the
    ``positives`` other rows of its label with the highest scores.  A negative of a
    positive with score p has another label and a score from p times the ratio
    ``closeness`` up to p; the ``negatives`` highest are returned.  Ties go to the
    smaller id.  Returns (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score), with ranks from 1.

    Rows take no part if the id, label or vector is null or a component is null or
    not finite; a shorter vector counts as if it ended in zeros.  Ids and labels are
    whole numbers.  Of several anchors with one id, one is used.  Empty tables, and
    anchors without a positive or a close negative, give no rows.
    """
    spark = vectors.sparkSession
    take = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                                F.col(vector_column).alias("vector")).dropna()
    asking = take(anchors).groupBy("id").agg(F.max(F.struct("vector", "label")).alias("row")).select("id", "row.label", "row.vector")
    asking = write_table(asking, new_output_dir(spark, "anchors"))

    def join(files: list[str], schema: str, find: Callable) -> DataFrame:
        """Hold every block of rows against all anchors in the files."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = whole_block(batches)
            if block is None:
                return
            usable, matrix = to_matrix(column(block, "vector"), scale)
            ids, labels = column(block, "id").to_numpy()[usable], column(block, "label").to_numpy()[usable]
            index = ThresholdIndex(matrix)
            for batch in read_batches(files, ANCHORS_AT_ONCE):
                known, queries = to_matrix(column(batch, "vector"), scale)
                if len(known) and len(ids):
                    queries = widened(queries, matrix.shape[1])[:, :matrix.shape[1]]
                    yield pa.RecordBatch.from_pydict(find(index, batch.take(pa.array(known)), queries, ids, labels))

        return in_blocks(take(vectors)).mapInArrow(run, schema)

    def find_likes(index, batch, queries, ids, labels) -> dict:
        asked, own = column(batch, "id").to_numpy(), column(batch, "label").to_numpy()
        allowed = (own[:, None] == labels) & (asked[:, None] != ids)
        query, row, scores = like_rows(index, queries, allowed, ids, positives)
        return {"anchor_id": asked[query], "positive_id": ids[row], "positive_score": scores.astype(np.int64)}

    def find_close(index, batch, queries, ids, labels) -> dict:
        asked, own = column(batch, "id").to_numpy(), column(batch, "label").to_numpy()
        likes = to_matrix(column(batch, "scores"), 1)[1]
        likes[np.arange(likes.shape[1]) >= column(batch, "scores").value_lengths().to_numpy()[:, None]] = np.nan
        query, like, row, scores = close_rows(index, queries, own[:, None] != labels, ids, likes, negatives, closeness)
        return {"anchor_id": asked[query], "place": like.astype(np.int64), "negative_id": ids[row], "negative_score": scores.astype(np.int64)}

    def ranked(df: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    likes = join(asking.inputFiles(), "anchor_id long, positive_id long, positive_score long", find_likes)
    likes = write_table(ranked(likes, ["anchor_id"], "positive_score", "positive_id", positives), new_output_dir(spark, "positives"))
    scores = likes.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("scores"))
    asking = write_table(asking.join(scores, "id"), new_output_dir(spark, "anchors"))
    close = join(asking.inputFiles(), "anchor_id long, place long, negative_id long, negative_score long", find_close)
    close = ranked(close, ["anchor_id", "place"], "negative_score", "negative_id", negatives)
    pairs = likes.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), "positive_id", "positive_score")
    return close.join(pairs, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
