"""Prepare a training corpus: drop toxic documents, near duplicates, repeated passages and benchmark leaks, then encode.

Each stage reads what the stage before it wrote, so a run that loses executors,
or is stopped, loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm import bpe, decontamination, simhash, substring_dedup, toxicity
from sparkfit.llm.queries import table, tokenizer_file
from sparkfit.session import new_output_dir, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model trained on the labelled ones scores below one half."""
    model = toxicity.train(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near duplicates, and documents without an id."""
    groups = simhash.near_duplicates(docs, words_per_shingle=3, max_bits=3)
    others = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand in earlier documents; ``n_chars`` follows the shortened text."""
    cut = substring_dedup.remove_repeated_passages(docs)
    changed = F.when(F.col("repeats.n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.withColumn("n_chars", F.coalesce(changed, "n_chars")).drop("repeats")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents of which benchmark passages cover less than a twentieth."""
    found = decontamination.find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return found.where("not contamination.contaminated").drop("contamination")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    ids = bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the encoded corpus."""
    docs = table(spark, sf_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name.replace(' ', '-')}")
    return docs
