"""Token ids of a corpus in files of independent Zstandard frames that end in a seek table.

A file holds the ids of many documents, as little-endian unsigned 32-bit
integers.  Each frame decompresses alone and carries a checksum.  A skippable
frame at the end lists the sizes and checksums of all frames (the public
"seekable" layout of Zstandard), so a reader decompresses only the frames that
hold the documents it wants, while any Zstandard tool can still unpack the whole.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.llm.chunk_cache import ChunkCache
from sparkfit.llm.shared_files import new_file, open_file
from sparkfit.session import write_table

FRAME_BYTES = 1 << 20
TEXTS_AT_ONCE = 256
JOINED_STRETCHES = 300
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")


class FrameWriter:
    """Writes bytes as frames of up to ``frame_bytes``, then the seek table."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.compressor = zstandard.ZstdCompressor(write_checksum=True, write_content_size=True)
        self.waiting, self.size, self.entries = [], 0, []

    def write(self, data: bytes) -> None:
        """Add a document.  It starts a new frame if the current one is full, and spans several if it must."""
        if self.size and self.size + len(data) > self.frame_bytes:
            self._end_frame()
        for i in range(0, len(data), self.frame_bytes):
            if self.size >= self.frame_bytes:
                self._end_frame()
            part = data[i:i + self.frame_bytes]
            self.waiting.append(part)
            self.size += len(part)

    def _end_frame(self) -> None:
        data = b"".join(self.waiting)
        frame = self.compressor.compress(data)
        self.stream.write(frame)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        """Write what is left and the seek table, and close the file."""
        if self.size:
            self._end_frame()
        table = b"".join(ENTRY.pack(*e) for e in self.entries)
        table += FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()


class FrameReader:
    """Reads byte ranges of a file by decompressing only the frames they touch."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        count, flags, magic = FOOTER.unpack(source.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("no seek table with checksums at the file's end")
        rows = source.read_at(count * ENTRY.size, end - FOOTER.size - count * ENTRY.size)
        entries = np.frombuffer(rows, "<u4").reshape(-1, 3).astype(np.int64)
        self.checksums = entries[:, 2]
        self.packed_at = np.concatenate([[0], np.cumsum(entries[:, 0])])
        self.starts = np.concatenate([[0], np.cumsum(entries[:, 1])])
        self.frames_read = 0
        self.current: tuple[int, bytes] = (-1, b"")

    def _frame(self, i: int) -> bytes:
        if self.current[0] != i:
            size = int(self.starts[i + 1] - self.starts[i])
            packed = self.source.read_at(int(self.packed_at[i + 1] - self.packed_at[i]), int(self.packed_at[i]))
            data = zstandard.ZstdDecompressor().decompress(packed, max_output_size=size)
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.checksums[i]:
                raise ValueError(f"frame {i} doesn't match its checksum")
            self.frames_read += 1
            self.current = (i, data)
        return self.current[1]

    def read(self, start: int, size: int) -> bytes:
        """The ``size`` bytes from ``start`` of the uncompressed content."""
        out, end = [], start + size
        i = int(np.searchsorted(self.starts, start, "right")) - 1
        while start < end:
            offset = start - int(self.starts[i])
            out.append(self._frame(i)[offset:offset + end - start])
            start += len(out[-1])
            i += 1
        return b"".join(out)


def joinable(stretch: str) -> bool:
    """Whether a stretch keeps its ids between others like it: it starts with an ASCII non-letter and ends in a Latin letter."""
    first, last = stretch[0], stretch[-1]
    return first < "\x80" and not first.isalpha() and last < "\u0240" and last.isalpha()


@functools.lru_cache(maxsize=2)
def library_encoder(tokenizer_path: str) -> ChunkCache:
    """Encodes with the tokenizers library and a byte-level vocabulary; strings of special tokens in a text are ordinary text.

    The library takes longer to start on a text than to encode a word, so
    stretches go to it joined, and the ids are told apart by their tokens' sizes.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        token_bytes[i] = len(token)  # byte-level vocabularies write each byte as one character

    def encode_many(stretches: Sequence[str]) -> list[bytes]:
        fit, groups = [], []
        for i, stretch in enumerate(stretches):
            if joinable(stretch):
                fit.append(i)
            else:
                groups.append([i])
        groups += [fit[i:i + JOINED_STRETCHES] for i in range(0, len(fit), JOINED_STRETCHES)]
        encoded = tokenizer.encode_batch_fast(["".join([stretches[i] for i in g]) for g in groups], add_special_tokens=False)
        out = [b""] * len(stretches)
        for group, found in zip(groups, encoded, strict=True):
            ids = np.array(found.ids, "<u4")
            ends = np.cumsum([len(stretches[i].encode()) for i in group])
            after = 4 * np.searchsorted(np.cumsum(token_bytes[ids]), ends, "right")
            data, begin = ids.tobytes(), 0
            for i, end in zip(group, after.tolist(), strict=True):
                out[i], begin = data[begin:end], end
        return out

    return ChunkCache(encode_many)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None,
                 frame_bytes: int = FRAME_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and write the ids in ascending order of the id column.

    Returns the index, also stored at ``folder/index``: a row per document with
    its id, ``file``, ``file_order`` (files in order of ids), ``offset`` and
    ``n_tokens`` (ids before it in the file, and its own).  ``end_id`` is
    appended to each document.  A null text counts as empty.  Null ids come
    first; rows of equal ids stay side by side in any order.  Other columns are
    not read.  An empty table gives an empty index and no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        cache, writer, offset = library_encoder(tokenizer_path), None, 0
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                if writer is None:
                    uri, stream = new_file(os.path.join(folder, "files"), ".zst")
                    writer = FrameWriter(stream, frame_bytes)
                counts = np.zeros(part.num_rows, np.int64)
                for j, ids in enumerate(cache.encode([t or "" for t in part[1].to_pylist()])):
                    writer.write(ids + end)
                    counts[j] = len(ids + end) // 4
                yield pa.RecordBatch.from_pydict({
                    id_column: part[0], "file": [uri] * len(counts), "file_order": np.full(len(counts), TaskContext.get().partitionId(), np.int32),
                    "offset": offset + np.cumsum(counts) - counts, "n_tokens": counts})
                offset += int(counts.sum())
        if writer is not None:
            writer.close()

    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    kind = ordered.schema[0].dataType.simpleString()
    index = ordered.mapInArrow(
        write, f"`{id_column}` {kind}, file string, file_order int, offset long, n_tokens long")
    return write_table(index, os.path.join(folder, "index"))


def read_tokens(index: DataFrame) -> DataFrame:
    """Read the documents of index rows back: the index and ``ids``, 32-bit little-endian.

    Filter the index to read a few documents; only their frames are decompressed.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uri, reader = None, None
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part, ids = batch.iloc[i:i + TEXTS_AT_ONCE], []
                for file, offset, count in zip(part["file"], part["offset"], part["n_tokens"], strict=True):
                    if file != uri:
                        uri, reader = file, FrameReader(open_file(file))
                    ids.append(reader.read(4 * offset, 4 * count))
                yield part.assign(ids=ids)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInPandas(read, f"{columns}, ids binary")


def with_corpus_start(index: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids of all documents before each one in the whole corpus.

    Sums up each file first: only a row per file, not per document, is put in order.
    """
    files = index.groupBy("file_order").agg(F.sum("n_tokens").alias("_in_file"))
    before = files.select("file_order", F.expr(
        "sum(_in_file) over (order by file_order rows between unbounded preceding and current row) - _in_file"
    ).alias("_before"))
    return index.join(before, "file_order").withColumn("start", F.col("_before") + F.col("offset")).drop("_before")


def load_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a token store that was written before."""
    return spark.read.parquet(os.path.join(folder, "index"))
