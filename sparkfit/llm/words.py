"""Words, word windows and their hashes for whole batches of texts, in NumPy.

Texts are handled as UTF-8 bytes.  Splitting at ASCII bytes never cuts a
character, because every byte of a longer UTF-8 sequence is 0x80 or above.
All texts of a chunk share one buffer, so the work per word is a few array
operations instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and lower-case letters; use it on lower-cased text.
NOT_ALPHANUMERIC = np.array([b < 128 and not (chr(b).isdigit() or chr(b).islower()) for b in range(256)])

CHUNK_BYTES = 4 << 20
LANE_LIMIT = 64


@dataclass
class Words:
    """The words of several texts: byte spans in ``data``, a hash each, and the first word of each text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # len(texts) + 1 offsets into starts
    text_starts: np.ndarray  # len(texts) + 1 byte offsets

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return word_hashes(self.data, self.starts, self.ends)


def chunks(texts: Sequence[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of whole texts of about ``limit`` bytes; yields (index of the first, texts)."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield begin, list(texts[begin:i])
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, list(texts[begin:])


def split_words(texts: Sequence[bytes], separators: np.ndarray = WHITESPACE) -> Words:
    """Find the words of every text: maximal runs of bytes that are not separators."""
    data = b"\n".join([b"", *texts, b""])
    separator = separators[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(separator[1:] != separator[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    text_starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    return Words(data, starts, ends, np.searchsorted(starts, text_starts), text_starts)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words eight bytes at a time; the few very long ones go through xxHash one by one."""
    lengths = (ends - starts).astype(np.int64)
    h = mix(lengths.astype(np.uint64))
    padded = data + b"\0" * 8
    lanes = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    longest = min(int(lengths.max(initial=0)), LANE_LIMIT)
    for offset in range(0, longest, 8):
        on = slice(None) if offset == 0 else np.flatnonzero((lengths > offset) & (lengths <= LANE_LIMIT))
        left = np.clip(lengths[on] - offset, 1, 8).astype(np.uint64)
        lane = lanes[starts[on] + offset] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8)))
        h[on] = mix(h[on] ^ lane)
    for i in np.flatnonzero(lengths > LANE_LIMIT):
        h[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]])
    return h


def window_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, in order; windows may run over a text's end."""
    n = len(h) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[j:j + n]
    return mix(out)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Index of the first word of every window of ``size`` words that lies inside one text."""
    counts = np.diff(first)
    inside = np.ones(int(first[-1]), bool)
    for begin, end in zip(first[:-1][counts > 0], first[1:][counts > 0], strict=True):
        inside[max(begin, end - size + 1):end] = False
    return np.flatnonzero(inside)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words beginning at one of ``starts``."""
    step = np.zeros(n + 1, np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, np.minimum(starts + size, n), -1)
    return np.cumsum(step[:n]) > 0


def as_bytes(texts) -> list[bytes]:
    """The texts of a binary column, with null as the empty text."""
    return [t or b"" for t in texts]
