"""Near-duplicate documents by SimHash fingerprints, matched around the code words of a covering code.

Two 64-bit fingerprints that differ in few bits differ in at most half as many
in one of their 32-bit halves.  In each half, the code words of a perfect
Hamming code on 31 bits serve as anchor points: each possible value lies within
one bit of exactly one.  A fingerprint is copied to every anchor within that
radius plus the bits that may differ, so a partner must have a copy at the
anchor that covers it, and fingerprints are only compared there.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.components import components
from sparkfit.session import new_output_dir, write_table

BITS, HALF, CODE_BITS, RADIUS = 64, 32, 31, 1
HASH_SEED = 42


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """Fingerprint of one text: a bit is set if over half of the shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    after = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *after[:-words_per_shingle].tolist()]
    ends = (after[words_per_shingle - 1:] - 1).tolist()
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), 1 << 16):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                  for a, b in zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)], strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(text_column: str, words_per_shingle: int) -> Column:
    """SimHash of a text column as a signed 64-bit integer; texts without words, and null, give zero.

    ASCII letters count without case, and ASCII white space separates words.
    """
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = [fingerprint(t or b"", words_per_shingle) for t in texts]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    return of(F.col(text_column).cast("binary"))


def flips(differing: int) -> list[list[int]]:
    """For each syndrome of the code, the bit masks that lead to anchors within the radius plus ``differing``.

    The positions 1 to 31 of the bits to flip must XOR to the syndrome.
    """
    out: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for size in range(RADIUS + differing + 1):
        for positions in combinations(range(1, CODE_BITS + 1), size):
            out[int(np.bitwise_xor.reduce([0, *positions]))].append(sum(1 << (p - 1) for p in positions))
    return out


def half(value: Column, side: Column) -> Column:
    """The 31 code bits of the lower (0) or upper (1) half."""
    return F.when(side == 0, value).otherwise(F.shiftrightunsigned(value, HALF)).bitwiseAND(F.lit((1 << CODE_BITS) - 1))


def syndrome(bits: Column) -> Column:
    """XOR of the positions of all set bits: 0 on a code word, else the one bit to flip to reach it."""
    parts = []
    for power in range(5):
        mask = sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> power & 1)
        parts.append(F.bit_count(bits.bitwiseAND(F.lit(mask).cast("long"))) % 2 * (1 << power))
    return sum(parts[1:], parts[0])


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (low, high) of distinct ``fingerprint`` values that differ in at most ``max_bits`` bits.

    Spark takes the copies for no larger than the fingerprints, and would broadcast
    them through the driver without the hint.
    """
    table = F.array(*[F.array(*[F.lit(m).cast("long") for m in masks]) for masks in flips(max_bits // 2)])
    sides = distinct.select("fingerprint", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    sides = sides.withColumn("bits", half(F.col("fingerprint"), F.col("side"))).withColumn("syndrome", syndrome(F.col("bits")))
    covering = F.when(F.col("syndrome") == 0, F.col("bits")).otherwise(
        F.col("bits").bitwiseXOR(F.expr("shiftleft(1L, syndrome - 1)")))
    covered = sides.select("side", covering.alias("anchor"), F.col("fingerprint").alias("low"))
    copies = sides.select("side", "bits", "fingerprint", F.explode(F.element_at(table, F.col("syndrome").cast("int") + 1)).alias("flip"))
    copies = copies.select("side", F.col("bits").bitwiseXOR(F.col("flip")).alias("anchor"), F.col("fingerprint").alias("high"))
    close = (F.col("low") < F.col("high")) & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits)
    return covered.join(copies.hint("merge"), ["side", "anchor"]).where(close).select("low", "high")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns the id column, ``fingerprint`` (signed 64-bit) and ``component_id``,
    the smallest id reachable.  Documents of equal fingerprints count as one
    until the end, so a text with thousands of copies costs no more than two.
    Documents without words share the fingerprint zero and are linked like any
    other.  Rows with a null id keep their row and take part through their
    fingerprint; a group of only such rows has a null component.
    Repeated rows stay; other columns are not read.
    """
    spark = docs.sparkSession
    marked = docs.select(F.col(id_column), fingerprints(text_column, words_per_shingle).alias("fingerprint"))
    marked = write_table(marked, new_output_dir(spark, "fingerprints"))
    distinct = write_table(marked.groupBy("fingerprint").agg(F.min(id_column).alias("least_id")),
                           new_output_dir(spark, "distinct"))
    links = linked_fingerprints(distinct, max_bits).select(F.col("low").alias("a"), F.col("high").alias("b"))
    groups = distinct.join(components(links).hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("group"))
    groups = write_table(groups, new_output_dir(spark, "groups"))
    least = groups.groupBy("group").agg(F.min("least_id").alias("component_id"))
    labels = write_table(groups.join(least.hint("merge"), "group").select("fingerprint", "component_id"), new_output_dir(spark, "labels"))
    return marked.join(labels.hint("merge"), "fingerprint").select(id_column, "fingerprint", "component_id")
