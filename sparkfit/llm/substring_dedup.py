"""Remove passages that already stand in an earlier document.

Nearly all windows of words in a corpus are unique, so sending each to a group
of its own would move more data than the texts hold.  A counting sketch finds
the few that may repeat:

1. Blocks of documents sketch their windows: per segment of the hash space, the
   cells that they fill.  Merging the sketches of a segment gives a count per
   cell that is never below that of any window in it, and each block learns
   which of its cells were filled twice.
2. Blocks send the fingerprints of the windows in these cells, each with the
   least document id.  Grouping them exactly gives the first document of every
   repeated window, which goes back to the blocks that have it.
3. Blocks remove the words under windows that start in an earlier document.

What comes back to a block lies in a Parquet folder of its own in shared
storage.  Texts are read three times and never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.names import free_prefix
from sparkfit.llm.shared_files import locate
from sparkfit.llm.words import Words, as_bytes, chunks, covered, mix, split_words, window_hashes, window_starts
from sparkfit.session import new_output_dir, write_table

WINDOW_WORDS = 13
BLOCK_ROWS = 4096
#: A block is sketched in parts of so many windows at most, to bound a task's memory.
PART_WINDOWS = 8_000_000
#: Text bytes per segment of the hash space, about a million windows, and cells in a segment.
SEGMENT_BYTES, MIN_SEGMENTS, CELL_BITS = 6_000_000, 64, 25
NO_ID = np.iinfo(np.int64).max


def pack(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane: the upper bytes of close values are alike."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The integers that ``pack`` was given."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Compress ascending integers by their differences."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes, kind: type) -> np.ndarray:
    """The integers that ``pack_sorted`` was given."""
    return np.cumsum(unpack(data, kind), dtype=kind)


def with_blocks(docs: DataFrame, name: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add the column ``name``, a block number that is the same for rows that stand together in a file each time the table is read.

    A table that isn't read straight from files is written to shared storage first.
    """
    def numbered(df: DataFrame) -> DataFrame:
        file = df.metadataColumn("_metadata")  # also where the caller has a column of that name
        return df.select("*", F.xxhash64(file["file_path"], F.floor(file["row_index"] / block_rows)).alias(name))

    try:
        return numbered(docs)
    except AnalysisException:
        return numbered(write_table(docs, new_output_dir(docs.sparkSession, "documents")))


class BlockTable:
    """Reads what came back to one block at a time."""

    def __init__(self, uri: str):
        self.uri, self.block, self.rows = uri, None, []

    def of(self, block: int) -> list[dict]:
        """The rows of a block, none if nothing came back."""
        if block != self.block:
            system, path = locate(os.path.join(self.uri, f"block={block}"))
            there = system.get_file_info(path).type != fs.FileType.NotFound
            self.block = block
            self.rows = pq.read_table(path, filesystem=system, partitioning=None).to_pylist() if there else []
        return self.rows


def windows_of(texts: list[bytes]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of some texts, and first word, hash and second hash of every window inside a text."""
    words = split_words(texts)
    hashes = words.hashes()
    starts = window_starts(words.first, WINDOW_WORDS)
    second = window_hashes(mix(hashes + np.uint64(0xA5A5A5A5)), WINDOW_WORDS)[starts] >> np.uint64(32)
    return words, starts, window_hashes(hashes, WINDOW_WORDS)[starts], second.astype(np.uint32)


def by_segment(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts hashes by segment and then value, and the bounds of the segments in it."""
    turned = (hashes << np.uint64(64 - int(segments).bit_length() + 1)) | (hashes >> np.uint64(int(segments).bit_length() - 1))
    order = np.argsort(turned)
    return order, np.searchsorted((hashes & np.uint64(segments - 1))[order], np.arange(segments + 1, dtype=np.uint64))


def cells_of(hashes: np.ndarray) -> np.ndarray:
    """Cell of each hash within its segment."""
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, list[bytes]]]:
    """(block, ids, texts) runs of the rows (block, id, text)."""
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        ids = batch.column(1).fill_null(NO_ID).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b > a:
                for begin, texts in chunks(as_bytes(batch.column(2).slice(a, b - a).to_pylist())):
                    yield int(blocks[a]), ids[a + begin:a + begin + len(texts)], texts


def _gather(batches: Iterator[pa.RecordBatch], select: Callable, send: Callable) -> Iterator[pa.RecordBatch]:
    """Collect ``select``'s arrays over each block, or part of a large one, and ``send`` them."""
    block, parts, size = None, [], 0
    for this, ids, texts in _blocks_of(batches):
        if parts and (this != block or size > PART_WINDOWS):
            yield from send(block, [np.concatenate(x) for x in zip(*parts, strict=True)])
            parts, size = [], 0
        block = this
        parts.append(select(block, ids, texts))
        size += len(parts[-1][0])
    if parts:
        yield from send(block, [np.concatenate(x) for x in zip(*parts, strict=True)])


def sketch(segments: int) -> Callable:
    """First pass: rows (segment, block, cells) of the cells that a block's windows fill, twice if twice or more."""
    def select(block, ids, texts):
        return (windows_of(texts)[2],)

    def send(block, arrays):
        order, bounds = by_segment(arrays[0], segments)
        cells = cells_of(arrays[0])[order]
        packed = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            each, counts = np.unique(cells[a:b], return_counts=True)
            packed.append(pack_sorted(np.repeat(each, np.minimum(counts, 2))) if b > a else None)
        filled = [i for i, p in enumerate(packed) if p]
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array([block] * len(filled), pa.int64()),
                                          pa.array([packed[i] for i in filled], pa.binary())], ["segment", "block", "cells"])

    return lambda batches: _gather(batches, select, send)


def merge_sketches(rows: pd.DataFrame) -> pd.DataFrame:
    """Tell each block which of its cells in this segment are filled twice or more over all blocks."""
    cells = [unpack_sorted(c, np.uint32) for c in rows["cells"]]
    each, counts = np.unique(np.concatenate(cells), return_counts=True)
    twice = each[counts > 1]
    common = [np.unique(c[among(c, twice) >= 0]) for c in cells]
    out = pd.DataFrame({"block": rows["block"], "segment": rows["segment"], "cells": [pack_sorted(c) if len(c) else None for c in common]})
    return out[out["cells"].notna()]


def candidates(segments: int, repeated_uri: str) -> Callable:
    """Second pass: fingerprints of windows in cells filled twice, with the least id in the block."""
    table, known = BlockTable(repeated_uri), {}

    def cells_in(block):
        if block not in known:
            known.clear()
            keys = [(np.uint64(r["segment"]) << np.uint64(CELL_BITS)) | unpack_sorted(r["cells"], np.uint32).astype(np.uint64)
                    for r in table.of(block)]
            known[block] = np.unique(np.concatenate([np.empty(0, np.uint64), *keys]))
        return known[block]

    def select(block, ids, texts):
        words, starts, hashes, second = windows_of(texts)
        keys = ((hashes & np.uint64(segments - 1)) << np.uint64(CELL_BITS)) | cells_of(hashes)
        on = among(keys, cells_in(block)) >= 0
        return hashes[on], second[on], ids[words.text_of[starts[on]]]

    def send(block, arrays):
        hashes, second, ids = arrays
        order = np.lexsort((ids, second, hashes))
        hashes, second, ids = hashes[order], second[order], ids[order]
        first = np.flatnonzero(new_keys(hashes, second))
        several = np.maximum.reduceat(ids, first) > ids[first] if len(first) else np.empty(0, bool)
        hashes, second, ids = hashes[first], second[first], ids[first]
        order, bounds = by_segment(hashes, segments)
        rows = [(i, order[a:b]) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in rows], pa.int64()), pa.array([block] * len(rows), pa.int64()),
             *[pa.array([pack(x[o]) for _, o in rows], pa.binary()) for x in (hashes, second, ids, several)]],
            ["segment", "block", "hashes", "second", "ids", "several"])

    return lambda batches: _gather(batches, select, send)


def new_keys(hashes: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Where a new (hash, second hash) pair begins in sorted rows."""
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (second[1:] != second[:-1])
    return new


def among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Position of each value in ``ascending``, or -1."""
    if not len(ascending):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return np.where(ascending[at] == values, at, -1)


def first_documents(rows: pd.DataFrame) -> pd.DataFrame:
    """Group a segment's fingerprints exactly, and tell blocks the first document of those in several."""
    parts = [[unpack(v, kind) for v in rows[c]] for c, kind in
             (("hashes", np.uint64), ("second", np.uint32), ("ids", np.int64), ("several", np.bool_))]
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in parts[0]])
    hashes, second, ids, several = map(np.concatenate, parts)
    order = np.lexsort((ids, second, hashes))
    hashes, second, ids, several, owner = (x[order] for x in (hashes, second, ids, several, owner))
    key = np.cumsum(new_keys(hashes, second)) - 1
    first = np.flatnonzero(new_keys(hashes, second))
    repeated = (np.maximum.reduceat(ids, first) > ids[first]) | np.logical_or.reduceat(several, first)
    on = np.flatnonzero(repeated[key])
    on = on[np.argsort(owner[on], kind="stable")]
    bounds = np.searchsorted(owner[on], np.arange(len(rows) + 1))
    back = [on[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    out = pd.DataFrame({"block": rows["block"].array,
                        "hashes": [pack_sorted(hashes[o]) if len(o) else None for o in back],
                        "ids": [pack(ids[first[key[o]]]) if len(o) else None for o in back]})
    return out[out["hashes"].notna()]


def keep_words(words: Words, text: int, removed: np.ndarray) -> bytes:
    """A text without its removed words and the white space after them."""
    a, b = int(words.first[text]), int(words.first[text + 1])
    change = np.flatnonzero(np.diff(removed[a:b], prepend=True, append=True))
    starts = np.append(words.starts[a:b], words.text_starts[text + 1] - 1)
    return b"".join(words.data[starts[i]:starts[j]] for i, j in zip(change[0::2], change[1::2], strict=True))


def remove_repeats(first_uri: str, text_at: int, own: str) -> Callable:
    """Third pass: rewrite texts; adds the numbers of words and of removed words.  Rows are (block, id, text, ...)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known, found = BlockTable(first_uri), None, (np.empty(0, np.uint64), np.empty(0, np.int64))
        for batch in batches:
            texts, counts, removals = [], [], []
            for block, ids, part in _blocks_of([batch]):
                if block != known:
                    known, rows = block, table.of(block)
                    hashes = np.concatenate([np.empty(0, np.uint64), *[unpack_sorted(r["hashes"], np.uint64) for r in rows]])
                    order = np.argsort(hashes)
                    found = hashes[order], np.concatenate([np.empty(0, np.int64), *[unpack(r["ids"], np.int64) for r in rows]])[order]
                words, starts, hashes, _ = windows_of(part)
                at = among(hashes, found[0])
                hit = np.flatnonzero(at >= 0)
                hit = hit[found[1][at[hit]] < ids[words.text_of[starts[hit]]]]
                removed = covered(starts[hit], WINDOW_WORDS, len(words.starts))
                gone = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
                texts += [keep_words(words, i, removed) if n else t for i, (t, n) in enumerate(zip(part, gone, strict=True))]
                counts.append(np.diff(words.first))
                removals.append(gone)
            null = np.asarray(batch.column(2).is_null())
            columns = batch.columns[3:]
            columns[text_at] = pa.array(texts, pa.binary(), mask=null)
            yield pa.RecordBatch.from_arrays(
                [*columns, *[pa.array(np.concatenate([np.empty(0, np.int64), *x]), pa.int64()) for x in (counts, removals)]],
                [*batch.schema.names[3:], f"{own}_n_words", f"{own}_n_removed"])

    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut from every text the words of 13-word windows that also start in a document of a smaller id.

    Words are separated by ASCII white space and compared unchanged.  Windows
    are judged on the texts as given, so a passage stays in the first document
    that has it.  Returns the columns of ``docs`` with the shortened texts, and
    a struct ``repeats`` of ``n_words`` and ``n_removed``, in place of a column of
    that name.  A text that repeats entirely becomes empty; a null text stays
    null and has no words.  Rows of equal ids never count as earlier than one
    another.  Rows without an id (which must be an integer) come after all others.
    """
    spark, docs = docs.sparkSession, docs.drop("repeats")
    names, own = docs.columns, free_prefix(docs, "_cut")
    docs = with_blocks(docs, f"{own}_block")
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    segments = max(MIN_SEGMENTS, 1 << int(size // SEGMENT_BYTES).bit_length())
    keys = [f"{own}_block", F.col(id_column).cast("long").alias(f"{own}_id"), F.col(text_column).cast("binary").alias(f"{own}_text")]
    rows = docs.select(*keys)

    def back_to_blocks(df: DataFrame, name: str) -> str:
        folder = new_output_dir(spark, name)
        df.repartition("block").write.partitionBy("block").parquet(folder)
        return folder

    sketches = rows.mapInArrow(sketch(segments), "segment long, block long, cells binary")
    repeated = back_to_blocks(sketches.groupBy("segment").applyInPandas(
        merge_sketches, "block long, segment long, cells binary"), "repeated-cells")
    prints = rows.mapInArrow(candidates(segments, repeated),
                             "segment long, block long, hashes binary, second binary, ids binary, several binary")
    first = back_to_blocks(prints.groupBy("segment").applyInPandas(
        first_documents, "block long, hashes binary, ids binary"), "first-documents")

    wide = docs.select(*keys, *[F.lit(None).cast("binary").alias(c) if c == text_column else F.col(c) for c in names])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wide.schema[3:])
    out = wide.mapInArrow(remove_repeats(first, names.index(text_column), own), f"{columns}, {own}_n_words long, {own}_n_removed long")
    return out.select(*[F.col(c).cast("string").alias(c) if c == text_column else c for c in names],
                      F.struct(F.col(f"{own}_n_words").alias("n_words"), F.col(f"{own}_n_removed").alias("n_removed")).alias("repeats"))
