"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes never rewrites totals.  It appends one signed row for every
document that enters (+) or leaves (-) the corpus, and a revised document does
both.  Beside these rows it stores their sums by group, and totals add up only
such sums, a few rows per batch.  A batch counts from the moment its name is in
the list of commits, and a name counts once, so a batch that broke off or is sent
again changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm.token_frames import TEXTS_AT_ONCE, library_encoder
from sparkfit.session import exists, run_id, write_table

GROUP = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
CHANGE = "doc_id long, source string, lang string, tokenizer string, n_tokens long, sign int"


def count_tokens(docs: DataFrame, tokenizer_path: str, tokenizer: str) -> DataFrame:
    """Rows (doc_id, source, lang, tokenizer, n_tokens) of every whole text; a null text has no tokens."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = library_encoder(tokenizer_path)
        for batch in batches:
            sizes = []
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                sizes += [len(ids) // 4 for ids in cache.encode([t or "" for t in batch["text"].iloc[i:i + TEXTS_AT_ONCE]])]
            yield batch[["doc_id", "source", "lang"]].assign(tokenizer=tokenizer, n_tokens=sizes)

    return docs.select("doc_id", "source", "lang", "text").mapInPandas(
        count, "doc_id long, source string, lang string, tokenizer string, n_tokens long")


class TokenLedger:
    """The signed changes and commits in one folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def commits(self) -> DataFrame:
        """One row (batch, attempt) per committed batch: of attempts at the same batch, the least counts."""
        folder, columns = os.path.join(self.folder, "commits"), "batch string, attempt string"
        there = exists(self.spark, folder)
        found = self.spark.read.schema(columns).parquet(folder) if there else self.spark.createDataFrame([], columns)
        return found.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def _committed(self, name: str, columns: str) -> DataFrame:
        """The rows that committed batches stored under a name."""
        folders = [os.path.join(self.folder, name, r.attempt) for r in self.commits().collect()]
        return self.spark.read.schema(columns).parquet(*folders) if folders else self.spark.createDataFrame([], columns)

    def _leaving(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Signed rows that take back what is known of some documents; the history of the others isn't shuffled."""
        known = self._committed("changes", CHANGE).join(rows.select(*keys).distinct(), keys, "left_semi")
        return known.groupBy("doc_id", *GROUP, "n_tokens").agg((-F.sum("sign")).alias("sign")).where("sign < 0")

    def apply(self, batch: str, counted: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
        """Commit new and revised documents (from ``count_tokens``) and deleted ``doc_id`` values.

        Returns False, and reads nothing else, if the batch was committed
        before.  A document replaces its earlier state under the same
        tokenizer; deletion removes what was known under any of them.  Of rows that repeat
        a document in one batch, one counts (the largest by its columns).  Rows
        without ``doc_id`` are ignored: nothing could revise or delete them.
        """
        if self.commits().where(F.col("batch") == batch).count():
            return False
        signed = self.spark.createDataFrame([], CHANGE)
        if deleted is not None:
            signed = signed.unionByName(self._leaving(deleted, ["doc_id"]))
        if counted is not None:
            values = F.struct("source", "lang", "n_tokens")
            counted = counted.where("doc_id is not null").groupBy("doc_id", "tokenizer").agg(F.max(values).alias("v"))
            counted = write_table(counted.select("doc_id", "v.*", "tokenizer", F.lit(1).alias("sign")),
                                  os.path.join(self.folder, "counted", run_id()))
            revised = self._leaving(counted, ["doc_id", "tokenizer"])
            if deleted is not None:
                revised = revised.join(deleted.select("doc_id").distinct(), "doc_id", "left_anti")
            signed = signed.unionByName(revised).unionByName(counted)
        attempt = run_id()
        names = [c.split()[0] for c in CHANGE.split(", ")]
        signed = write_table(signed.select(*[F.col(c) if c != "sign" else F.col(c).cast("int") for c in names]),
                             os.path.join(self.folder, "changes", attempt))
        write_table(signed.groupBy(*GROUP).agg(F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens")),
                    os.path.join(self.folder, "sums", attempt))
        write_table(self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1),
                    os.path.join(self.folder, "commits"), mode="append")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer; null sources and languages are groups of their own."""
        sums = self._committed("sums", SUMS).groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return sums.where("n_docs > 0")
