"""Encode texts stretch by stretch through a cache, with exactly the ids of whole-text encoding.

Byte-level BPE vocabularies first cut a text into pieces by a pattern in which
letters always end a piece before an ASCII character that is none.  So a text
may be cut there, and a stretch that was seen lately needs no encoding again.
Stretches are found and looked up with array operations for many texts at once;
Python strings are made only of those that the cache lacks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from sparkfit.llm.words import chunks, mix

BYTES = np.arange(256)
ASCII_LETTER = np.isin(BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
ASCII_OTHER = (BYTES < 128) & ~ASCII_LETTER
#: First bytes of U+00C0 to U+023F: all letters but the signs for times (C3 97) and division (C3 B7).
LATIN_LEAD = (BYTES >= 0xC3) & (BYTES <= 0xC8)
LATIN_SIGNS = (0x97C3, 0xB7C3)

SLOTS = 1 << 20
#: Longest stretch that is cached, in bytes, and most ids it may have.
CACHED_BYTES, CACHED_IDS = 16, 8
#: Text handled at once, in bytes; the arrays for it take some tens of times as much memory.
BATCH_BYTES = 1 << 20


def stretch_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where stretches start in joined UTF-8 texts: at each text, and at ASCII non-letters behind letters."""
    after_letter = np.zeros(len(data), bool)
    after_letter[1:] = ASCII_LETTER[data[:-1]]
    latin = np.flatnonzero(LATIN_LEAD[data[:-2]])
    pairs = data[latin] | (data[latin + 1].astype(np.uint16) << 8)
    after_letter[latin[~np.isin(pairs, LATIN_SIGNS)] + 2] = True
    cut = after_letter & ASCII_OTHER[data]
    cut[text_starts] = True
    return np.flatnonzero(cut)


def first_bytes(lanes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start as one number; no bytes give zero."""
    unused = np.uint64(8) * (np.uint64(8) - np.clip(lengths, 1, 8).astype(np.uint64))
    return np.where(lengths > 0, lanes[starts] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> unused), np.uint64(0))


class ChunkCache:
    """Encodes texts to little-endian 32-bit ids, asking ``encode_many`` only for stretches not in the cache.

    Each stretch has one slot, which the next one to fall there takes over, so
    memory is fixed.  Slots hold the stretch's own bytes: no two are confused.
    """

    def __init__(self, encode_many: Callable[[Sequence[str]], list[bytes]]):
        self.encode_many = encode_many
        self.head, self.tail = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.uint64)
        self.counts, self.ids = np.zeros(SLOTS, np.int64), np.zeros((SLOTS, CACHED_IDS), "<u4")

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of every text."""
        return [ids for _, part in chunks([t.encode() for t in texts], BATCH_BYTES) for ids in self._encode(part)]

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        joined = b"".join(texts)
        if not joined:
            return [b""] * len(texts)
        padded = joined + bytes(CACHED_BYTES + 8)
        lanes = np.ndarray((len(joined) + CACHED_BYTES,), "<u8", padded, strides=(1,))
        bounds = np.cumsum([0] + [len(t) for t in texts])
        starts = stretch_starts(np.frombuffer(padded, np.uint8), bounds)
        starts = starts[starts < len(joined)]
        ends = np.append(starts[1:], len(joined))
        lengths = ends - starts
        head, tail = first_bytes(lanes, starts, lengths), first_bytes(lanes, starts + 8, lengths - 8)
        slot = (mix(head + mix(tail)) % np.uint64(SLOTS)).astype(np.int64)
        # A last byte of zero could not be told from padding.
        fits = (lengths <= CACHED_BYTES) & (np.frombuffer(joined, np.uint8)[ends - 1] != 0)
        known = fits & (self.head[slot] == head) & (self.tail[slot] == tail)

        new = np.flatnonzero(~known)
        stretches = [joined[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        places = {s: i for i, s in enumerate(dict.fromkeys(stretches))}
        encoded = self.encode_many([s.decode() for s in places]) if places else []
        which = np.array([places[s] for s in stretches], np.int64)
        fresh, sizes = np.frombuffer(b"".join(encoded), "<u4"), np.array([len(e) // 4 for e in encoded], np.int64)

        counts, source = self.counts[slot], slot * CACHED_IDS
        if len(new):
            counts[new], source[new] = sizes[which], (np.cumsum(sizes) - sizes)[which]
        upto = np.cumsum(counts)
        at = np.repeat(source - upto + counts, counts) + np.arange(upto[-1])
        cached = np.repeat(known, counts)
        out = np.empty(len(at), "<u4")
        out[cached], out[~cached] = self.ids.reshape(-1)[at[cached]], fresh[at[~cached]]

        keep = new[fits[new] & (counts[new] <= CACHED_IDS)]
        slots, one = np.unique(slot[keep], return_index=True)
        keep = keep[one]
        self.head[slots], self.tail[slots], self.counts[slots] = head[keep], tail[keep], counts[keep]
        if len(keep):
            self.ids[slots] = fresh[np.minimum(source[keep][:, None] + np.arange(CACHED_IDS), len(fresh) - 1)]
        data, ends_at = out.tobytes(), 4 * np.append(0, upto)[np.searchsorted(starts, bounds)]
        return [data[a:b] for a, b in zip(ends_at[:-1].tolist(), ends_at[1:].tolist(), strict=True)]
