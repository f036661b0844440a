"""Quality rules: counts within each text, and lines that too many documents of a host share."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.substring_dedup import BlockTable, with_blocks
from sparkfit.llm.words import as_bytes, chunks, covered, mix, split_words, window_hashes, window_starts
from sparkfit.session import new_output_dir, write_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 8
#: Digits count as equal, so that dates, page numbers and counters don't tell boilerplate lines apart.
SAME_DIGITS = bytes.maketrans(b"123456789", b"000000000")

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def line_keys(text: bytes, host: int) -> list[tuple[int, int] | None]:
    """(key, words) of every line of a text, with case, digits and spacing evened out; none for a line without words.

    The host is part of the key, so equal lines of two hosts differ.
    """
    lines = [line.split() for line in text.lower().translate(SAME_DIGITS).split(b"\n")]
    return [(xxhash.xxh3_64_intdigest(b" ".join(words), host) - (1 << 63), len(words)) if words else None for words in lines]


def n_repeated_lines(text: bytes) -> int:
    """How many lines with a word stand earlier in the text, too."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def text_stats(texts: list[bytes]) -> pd.DataFrame:
    """The STATS columns of some texts."""
    words = split_words(texts)
    data, n = np.frombuffer(words.data, np.uint8), len(words.starts)
    inner = np.zeros(len(data) + 1, np.int32)
    inner[words.starts] += 1
    inner[words.ends] -= 1
    characters = np.flatnonzero((np.cumsum(inner[:-1]) > 0) & (data & 0xC0 != 0x80))
    within = lambda positions: np.diff(np.searchsorted(positions, words.text_starts))
    starts = window_starts(words.first, REPEAT_WINDOW)
    keys = window_hashes(words.hashes(), REPEAT_WINDOW)[starts] ^ mix(words.text_of[starts].astype(np.uint64) + np.uint64(1))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(covered(starts[counts[which] > 1], REPEAT_WINDOW, n))
    return pd.DataFrame({
        "n_words": np.diff(words.first), "word_chars": within(characters), "n_symbols": within(np.flatnonzero(SYMBOLS[data])),
        "n_dup_lines": [n_repeated_lines(t) for t in texts], "n_repeat_words": np.diff(np.searchsorted(repeated, words.first))})


def count_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(block, line, n): how many texts of a block have a line.  Rows are (block, host, text)."""
    for batch in batches:
        for block, rows in batch.groupby("block"):
            n = Counter(key for host, text in zip(rows["host"], as_bytes(rows["text"]), strict=True)
                        for key in {line[0] for line in line_keys(text, host) if line})
            yield pd.DataFrame({"block": block, "line": list(n.keys()), "n": list(n.values())})


def without_lines(text: bytes, host: int, boilerplate: set[int]) -> tuple[bytes, int]:
    """A text without its boilerplate lines, and the number of words removed."""
    found = [line[1] if line and line[0] in boilerplate else 0 for line in line_keys(text, host)]
    if not any(found):
        return text, 0
    return b"\n".join(line for line, n in zip(text.split(b"\n"), found, strict=True) if not n), sum(found)


def cleaned(block: Column, host: Column, text: Column, boilerplate_uri: str) -> Column:
    """STATS of a text column, the words in boilerplate lines, and the text without these; null has no words and stays null."""
    @F.pandas_udf(f"{STATS}, n_boilerplate_words long, text binary")
    def clean(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        table, known, lines = BlockTable(boilerplate_uri), None, set()
        for blocks, hosts, texts in batches:
            left = []
            for this, of, text in zip(blocks, hosts, texts, strict=True):
                if this != known:
                    known, lines = this, {r["line"] for r in table.of(this)}
                left.append((None, 0) if text is None else without_lines(text, of, lines))
            stats = pd.concat([text_stats(part) for _, part in chunks(as_bytes(texts))], ignore_index=True)
            yield stats.assign(n_boilerplate_words=[n for _, n in left], text=[t for t, _ in left])

    return clean.asNondeterministic()(block, host, text)  # so that a filter on the result doesn't run it twice


def judge(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, min_line_docs: int = 20,
          min_left_percent: float = 50.0, host: Column | str = "source", id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Remove the lines that a document shares with many others of its host, and judge it by its text and by what is left.

    A text fails the base rules with fewer than ``min_words`` words, or if over
    ``max_repeat_percent`` of them lie in a window of eight words that occurs
    twice.  A line, with case, digits and spacing evened out, is boilerplate if
    more than ``min_line_docs`` documents of the host have it, however many others
    the host has.  Boilerplate lines are removed, and a document is kept if
    ``min_left_percent`` of its words remain.

    Returns the id column, the text column without boilerplate lines, the counts
    of the text as given, ``n_boilerplate_words``, ``base_failed`` and ``kept``, a
    row per input row.  Null texts have no words and stay null.  Rows with a null
    host form one host.  Repeated rows are documents of their own.

    Texts are read twice and never shuffled: each block of documents gets back
    the boilerplate lines that it has.
    """
    spark = docs.sparkSession
    host = F.col(host) if isinstance(host, str) else host
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(host).alias("host"), F.col(text_column).cast("binary").alias("text"))
    rows = with_blocks(rows, "block")

    counted = rows.select("block", "host", "text").mapInPandas(count_lines, "block long, line long, n long")
    counted = write_table(counted, new_output_dir(spark, "line-counts"))
    frequent = counted.groupBy("line").agg(F.sum("n").alias("n")).where(F.col("n") > min_line_docs)
    boilerplate = new_output_dir(spark, "boilerplate")
    found = counted.select("block", "line").join(frequent, "line", "left_semi").distinct()
    found.repartition("block").write.partitionBy("block").parquet(boilerplate)

    judged = rows.select("id", cleaned(F.col("block"), F.col("host"), F.col("text"), boilerplate).alias("found"))
    judged = judged.select(F.col("id").alias(id_column), F.col("found.text").cast("string").alias(text_column),
                           *[f"found.{c.split()[0]}" for c in STATS.split(", ")], "found.n_boilerplate_words")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    left = (F.col("n_words") - F.col("n_boilerplate_words")) * 100 >= F.col("n_words") * min_left_percent
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & left)
