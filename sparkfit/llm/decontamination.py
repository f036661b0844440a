"""Find benchmark passages in a corpus by a prefix-filtered join.

A benchmark item is covered by windows of consecutive words.  A document that
contains a window contains all of its shingles, so it is enough to look for one
of them, and the rarest in the corpus gives the fewest false starts.  Wherever a
document has that shingle, its place in the window fixes where the window would
begin; it must fit between the text's ends, and then the words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.names import free_prefix
from sparkfit.llm.words import NOT_ALPHANUMERIC, Words, as_bytes, chunks, split_words, window_hashes, window_starts

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Benchmark text that one pass over the corpus looks for, in bytes; more takes more passes.
BLOCK_BYTES = 32_000_000


@dataclass
class Windows:
    """The distinct windows of ``size`` words of some items."""

    size: int
    shingle: int
    words: list[bytes]
    hashes: np.ndarray
    items: list[list[int]]
    prefix: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))  # sorted hashes of rarest shingles
    offset: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))  # their places in the window
    window: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))  # the window each belongs to


def item_windows(texts: list[bytes], size: int) -> list[Windows]:
    """All windows of the items, by length: an item shorter than ``size`` words is one window."""
    found: dict[int, dict[bytes, list[int]]] = {}
    for item, text in enumerate(texts):
        words = split_words([text.lower()], NOT_ALPHANUMERIC)
        spans = [words.data[a:b] for a, b in zip(words.starts, words.ends, strict=True)]
        length = min(size, len(spans))
        for i in range(len(spans) - length + 1 if length else 0):
            items = found.setdefault(length, {}).setdefault(b" ".join(spans[i:i + length]), [])
            if not items or items[-1] != item:
                items.append(item)
    out = []
    for length, windows in found.items():
        hashes = window_hashes(split_words([b" ".join(windows)], NOT_ALPHANUMERIC).hashes(), length)[::length]
        out.append(Windows(length, min(SHINGLE_WORDS, length), list(windows), hashes, list(windows.values())))
    return out


def shingles(windows: Windows) -> np.ndarray:
    """Hashes of the shingles of each window, a row per window."""
    words = split_words([b" ".join(windows.words)], NOT_ALPHANUMERIC).hashes()
    every = window_hashes(words, windows.shingle)
    starts = np.arange(len(windows.words))[:, None] * windows.size + np.arange(windows.size - windows.shingle + 1)
    return every[starts]


def shingle_counts(docs: DataFrame, text_column: str, wanted: dict[int, np.ndarray]) -> dict[tuple[int, int], int]:
    """How often each wanted shingle, given by length as sorted hashes, occurs in the corpus."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {length: np.zeros(len(hashes), np.int64) for length, hashes in wanted.items()}
        for batch in batches:
            for _, texts in chunks(as_bytes(batch.iloc[:, 0])):
                words = split_words([t.lower() for t in texts], NOT_ALPHANUMERIC).hashes()
                for length, hashes in wanted.items():
                    seen = window_hashes(words, length)
                    at = np.minimum(np.searchsorted(hashes, seen), len(hashes) - 1)
                    totals[length] += np.bincount(at[hashes[at] == seen], minlength=len(hashes))
        for length, total in totals.items():
            some = np.flatnonzero(total)
            yield pd.DataFrame({"length": length, "shingle": wanted[length][some].view(np.int64), "n": total[some]})

    counted = docs.select(F.col(text_column).cast("binary")).mapInPandas(count, "length int, shingle long, n long")
    return {(r["length"], r["shingle"]): r["n"] for r in counted.groupBy("length", "shingle").agg(F.sum("n").alias("n")).collect()}


def choose_prefixes(groups: list[Windows], docs: DataFrame, text_column: str) -> None:
    """Give every window its rarest shingle."""
    tables = [shingles(g) for g in groups]
    wanted: dict[int, np.ndarray] = {}
    for g, table in zip(groups, tables, strict=True):
        wanted[g.shingle] = np.union1d(wanted.get(g.shingle, np.empty(0, np.uint64)), table)
    counts = shingle_counts(docs, text_column, wanted) if wanted else {}
    for g, table in zip(groups, tables, strict=True):
        rarity = np.array([[counts.get((g.shingle, h), 0) for h in row] for row in table.view(np.int64).tolist()])
        offset = np.argmin(rarity, axis=1)
        prefix = table[np.arange(len(table)), offset]
        order = np.argsort(prefix, kind="stable")
        g.prefix, g.offset, g.window = prefix[order], offset[order], order


def occurrences(words: Words, hashes: np.ndarray, windows: Windows) -> list[tuple[int, int]]:
    """(first word, window) of every occurrence of the windows in the texts."""
    seen = window_hashes(hashes, windows.shingle)
    low, high = np.searchsorted(windows.prefix, seen, "left"), np.searchsorted(windows.prefix, seen, "right")
    at = np.flatnonzero(high > low)
    each = (high - low)[at]
    which = np.repeat(low[at] - np.concatenate([[0], np.cumsum(each)[:-1]]), each) + np.arange(each.sum()) if len(at) else at
    start, window = np.repeat(at, each) - windows.offset[which], windows.window[which]
    fits = np.zeros(len(hashes) + 1, bool)
    fits[window_starts(words.first, windows.size)] = True
    inside = (start >= 0) & fits[np.maximum(start, 0)]
    start, window = start[inside], window[inside]
    if not len(start):
        return []
    whole = window_hashes(hashes, windows.size)
    same = whole[start] == windows.hashes[window]
    return [(i, w) for i, w in zip(start[same].tolist(), window[same].tolist(), strict=True)
            if b" ".join(words.data[a:b] for a, b in zip(words.starts[i:i + windows.size], words.ends[i:i + windows.size],
                                                         strict=True)) == windows.words[w]]


def find_windows(groups: list[Windows], names: list, text: Column, kind: str) -> Column:
    """Number of words, and merged (begin, end, item) spans of words that lie in occurring windows."""
    @F.pandas_udf(f"n_words long, begins array<long>, ends array<long>, items array<{kind}>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for _, part in chunks(as_bytes(texts)):
            words = split_words([t.lower() for t in part], NOT_ALPHANUMERIC)
            hashes, owner = words.hashes(), words.text_of
            spans: list[dict[int, list[list[int]]]] = [{} for _ in part]
            for group in groups:
                for start, window in sorted(occurrences(words, hashes, group)):
                    text_index = int(owner[start])
                    begin = start - int(words.first[text_index])
                    for item in group.items[window]:
                        runs = spans[text_index].setdefault(item, [])
                        if runs and runs[-1][0] <= begin <= runs[-1][1]:
                            runs[-1][1] = max(runs[-1][1], begin + group.size)
                        else:
                            runs.append([begin, begin + group.size])
            for n, found in zip(np.diff(words.first).tolist(), spans, strict=True):
                flat = [(a, b, names[item]) for item, runs in found.items() for a, b in runs]
                rows.append((n, [a for a, _, _ in flat], [b for _, b, _ in flat], [item for _, _, item in flat]))
        return pd.DataFrame(rows, columns=["n_words", "begins", "ends", "items"])

    return find(text.cast("binary"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, min_percent: float = 5.0,
                       text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark the documents that contain benchmark passages.

    ``benchmark`` has item_id and text.  Words are runs of digits, letters and
    characters beyond ASCII, without case in ASCII.  Returns all columns of
    ``docs`` and a struct ``contamination``, which replaces a column of that
    name, of ``n_words``, ``spans`` (begin, end and item of the words hit),
    ``items`` (each once), ``n_hit`` (words in any span) and ``contaminated``:
    whether at least ``min_percent`` of the words are hit, and one at least.

    Null and empty texts have no words and items without words match nothing;
    items of equal text are all reported.  A benchmark larger than
    ``block_bytes`` is looked for in several passes over the texts.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, kind = int(size // block_bytes) + 1, benchmark.schema["item_id"].dataType.simpleString()
    docs, found = docs.drop("contamination"), []
    marked, own = docs, free_prefix(docs, "_overlap")
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        groups = item_windows([(r["text"] or "").encode() for r in rows], window_words)
        choose_prefixes(groups, docs, text_column)
        found.append(f"{own}_in_{block}")
        marked = marked.withColumn(found[-1], find_windows(groups, [r["item_id"] for r in rows], F.col(text_column), kind))
    spans = F.concat(*[F.arrays_zip(F.col(c)["begins"].alias("begin"), F.col(c)["ends"].alias("end"), F.col(c)["items"].alias("item")) for c in found])
    marked = marked.withColumns({f"{own}_n": F.col(found[0])["n_words"], f"{own}_spans": F.array_sort(spans)}).drop(*found)
    hit = F.expr(f"""aggregate({own}_spans, struct(0L as n, 0L as upto), (hit, s) -> struct(
        hit.n + greatest(0L, s.end - greatest(s.begin, hit.upto)) as n, greatest(hit.upto, s.end) as upto)).n""")
    marked = marked.withColumn(f"{own}_hit", hit)
    n_words, spans, n_hit = (F.col(f"{own}_{c}") for c in ("n", "spans", "hit"))
    return marked.withColumn("contamination", F.struct(
        n_words.alias("n_words"), spans.alias("spans"), F.array_distinct(spans["item"]).alias("items"), n_hit.alias("n_hit"),
        ((n_hit > 0) & (n_hit * 100 >= n_words * min_percent)).alias("contaminated"),
    )).drop(f"{own}_n", f"{own}_spans", f"{own}_hit")
