"""Corpus jobs over a folder of tables, each returning one row per document or page.

The operators return texts, ids and files; these jobs run them over a whole
table and reduce their results to counts and checksums, which are small enough
to store and compare between runs.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm import (
    bpe, decontamination, licenses, quality, simhash, substring_dedup, token_counts, token_frames, toxicity, vector_search,
)
from sparkfit.session import new_output_dir, table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A whole table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as framed token files, each document ended by id 0, and checksum what is read back."""
    folder = new_output_dir(spark, "tokens")
    index = token_frames.write_tokens(table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    read = token_frames.read_tokens(token_frames.with_corpus_start(index))
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the corpus with the prefix encoder, decode the ids, and digest both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = bpe.decode_documents(bpe.encode_documents(table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every document with the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), words_per_shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def corpus_token_counts(spark: SparkSession, batches: Iterable[tuple[str, DataFrame | None, DataFrame | None]]) -> DataFrame:
    """Apply (name, new and revised documents, deleted ids) batches to a new token ledger, and report its totals."""
    ledger = token_counts.TokenLedger(spark, new_output_dir(spark, "token-ledger"))
    for name, docs, deleted in batches:
        counted = None if docs is None else token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), "byte_bpe_50k")
        ledger.apply(name, counted, deleted)
    return ledger.totals()


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove boilerplate lines, with the source as the host that they are counted in, judge every document, and digest what is left."""
    judged = quality.judge(table(spark, tables_dir, "documents"))
    return judged.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model fitted on four fifths of the labels."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report per document how much of it, and which benchmark items, overlap."""
    found = decontamination.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.transform("contamination.items", lambda i: i.cast("string")))
    return found.select("doc_id", "contamination.n_words", "contamination.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contamination.contaminated")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages that stand in earlier documents, and digest the words that are left."""
    kept = substring_dedup.remove_repeated_passages(table(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D ]+", " "))
    return kept.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the licence families that each document declares."""
    return licenses.scan(table(spark, tables_dir, "documents"), licenses.train(spark))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth one among all others."""
    vectors = table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)
