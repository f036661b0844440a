"""Byte-level BPE by prefix dynamic programming, with exact appends and local re-encoding.

For every prefix of a piece there is exactly one token that can end its
encoding.  Knowing that token for each shorter prefix, the next one is the
vocabulary entry that ends there and that merging would leave separate from the
token before it.  Appending to a text continues from the stored prefixes, and an
edit re-encodes only the pieces around it.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from sparkfit.llm.chunk_cache import ChunkCache

#: How texts are cut into pieces before merging; merges never cross a piece's end.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

NEVER = 1 << 62
REMEMBERED_PAIRS = 2_000_000
TEXTS_AT_ONCE = 1000


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes byte strings by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.token_of = {}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: (len(item[0]) > 1, item[1])):
            halves = None if len(token) == 1 else self._last_merge(token, rank)
            if len(token) == 1 or halves:  # others can't come out of merging
                self.token_of[token], self.halves[rank] = rank, halves

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge yields ``token``."""
        for i in range(1, len(token)):
            left, right = self.token_of.get(token[:i]), self.token_of.get(token[i:])
            if left is not None and right is not None and self._stay_apart(left, right, rank):
                return left, right
        return None

    def _stay_apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether merging in order of rank never joins anything across the border of two tokens.

        Undoes the merges of both tokens from the last to the first.  At each
        stage the two parts that touch the border would join if their union
        ranks before the merges that take them elsewhere; of equal ranks the
        leftmost merges first.
        """
        left_leaves = right_leaves = until
        while True:
            union = self.token_of.get(self.bytes_of[left] + self.bytes_of[right])
            if union is not None and union < left_leaves and union <= right_leaves:
                return False
            left_halves, right_halves = self.halves[left], self.halves[right]
            if left_halves and (not right_halves or left > right):
                left_leaves, left = left, left_halves[1]
            elif right_halves:
                right_leaves, right = right, right_halves[0]
            else:
                return True

    def can_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` can come directly after ``left`` in an encoding."""
        answer = self.pairs.get((left, right))
        if answer is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            answer = self.pairs[left, right] = self._stay_apart(left, right)
        return answer

    def extend(self, last: list[int], piece: bytes) -> list[int]:
        """Continue ``last``, the last token of each prefix, to all prefixes of ``piece``."""
        token_of, pairs = self.token_of, self.pairs
        for end in range(len(last) + 1, len(piece) + 1):
            for begin in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = token_of.get(piece[begin:end])
                if token is None:
                    continue
                if begin and not pairs.get((last[begin - 1], token), False):
                    if (last[begin - 1], token) in pairs or not self.can_follow(last[begin - 1], token):
                        continue
                last.append(token)
                break
        return last

    def tokens(self, last: list[int]) -> list[int]:
        """Walk back through the last tokens of prefixes to the whole encoding."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.bytes_of[out[-1]])
        return out[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        whole = self.token_of.get(piece)
        return [whole] if whole is not None else self.tokens(self.extend([], piece))

    def encode_many(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of many short texts, as little-endian 32-bit integers.

        Takes the distinct pieces in order, so that each one continues from the
        prefix it shares with the one before.
        """
        split = [PIECES.findall(t) for t in texts]
        encoded, last, before = {}, [], b""
        for piece in sorted(set().union(*split)):
            data = piece.encode()
            whole = self.token_of.get(data)
            if whole is None:
                same = 0
                for a, b in zip(before, data, strict=False):
                    if a != b:
                        break
                    same += 1
                del last[same:]
                before = data
                encoded[piece] = array("I", self.tokens(self.extend(last, data))).tobytes()
            else:
                encoded[piece] = array("I", [whole]).tobytes()
        return [b"".join(map(encoded.__getitem__, pieces)) for pieces in split]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without special tokens."""
        return [token for piece in PIECES.findall(text) for token in self.encode_piece(piece.encode())]

    def decode(self, ids) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


class EncodedText:
    """A text with its prefix tokens per piece, for appends and edits without encoding it anew."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self.prefixes: list[list[int]] = []
        self.replace(0, 0, text)

    def append(self, more: str) -> None:
        """Add to the end."""
        self.replace(len(self.text), len(self.text), more)

    def replace(self, begin: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``begin`` to ``end``.

        A piece depends on its own characters and on the two after it, so
        pieces that end that far before the edit stay.  Behind it, splitting the text
        anew stops where it meets an old piece's start.
        """
        text = self.text[:begin] + new + self.text[end:]
        shift = len(text) - len(self.text)
        keep = 0
        bounds = self.starts + [len(self.text)]
        while keep < len(self.starts) and bounds[keep + 1] + 1 < begin:
            keep += 1
        old_starts = {start + shift: i for i, start in enumerate(self.starts) if start >= end}
        starts, prefixes = self.starts[:keep], self.prefixes[:keep]
        position, tail = bounds[keep], len(self.starts)
        reusable = self.prefixes[keep] if keep < len(self.prefixes) else []
        reusable_piece = self.text[bounds[keep]:bounds[keep + 1]].encode() if reusable else b""
        while position < len(text):
            if position >= begin + len(new) and position in old_starts:
                tail = old_starts[position]
                break
            match = PIECES.match(text, position)
            piece = match.group().encode()
            same = len(os.path.commonprefix([piece, reusable_piece]))
            starts.append(position)
            prefixes.append(self.encoder.extend(reusable[:same], piece))
            reusable, reusable_piece, position = [], b"", match.end()
        else:
            tail = len(self.starts)
        self.starts = starts + [start + shift for start in self.starts[tail:]]
        self.prefixes = prefixes + self.prefixes[tail:]
        self.text = text

    def ids(self) -> list[int]:
        """Ids of the whole text."""
        return [token for last in self.prefixes for token in self.encoder.tokens(last)]


@functools.lru_cache(maxsize=2)
def encoder_for(path: str) -> tuple[PrefixEncoder, ChunkCache]:
    """The encoder of a vocabulary file and its cache, built once per Python worker."""
    encoder = PrefixEncoder(load_ranks(path))
    return encoder, ChunkCache(encoder.encode_many)


def encode_documents(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text; returns the id column and ``ids``, little-endian unsigned 32-bit integers.

    A null text counts as empty and gives no ids.  Rows are encoded one by one:
    repeated rows give repeated results, and other columns are not read.
    ``ranks_path`` must be readable on every executor.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, cache = encoder_for(ranks_path)
        for batch in batches:
            texts = [t or "" for t in batch.iloc[:, 1]]
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                yield pd.DataFrame({id_column: batch.iloc[i:i + TEXTS_AT_ONCE, 0],
                                    "ids": cache.encode(texts[i:i + TEXTS_AT_ONCE])})

    source = docs.select(id_column, text_column)
    return source.mapInPandas(encode, f"`{id_column}` {source.schema[0].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for; null ids decode to nothing."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, _ = encoder_for(ranks_path)
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[i:i + TEXTS_AT_ONCE]
                yield part.assign(decoded=[encoder.decode(np.frombuffer(x or b"", "<u4").tolist()) for x in part["ids"]])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.drop("decoded").schema)
    return encoded.drop("decoded").mapInPandas(decode, f"{columns}, decoded binary")
