"""Word boundaries and 64-bit hashes over the UTF-8 bytes of whole Arrow batches.

Words, word n-grams and byte windows are hashed with prefix sums of a
polynomial modulo 2**64, so a batch costs a few array passes and no string
objects. Equal bytes give equal hashes in every task and session.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 19  # bytes hashed at once: bounds the temporary arrays
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_SPACE = ~SPACE
#: Lower-case ASCII letters, digits and every byte of a non-ASCII character.
ALNUM = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x41, 0x5B), *range(0x80, 0x100)])


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base and its inverse to the powers 0 .. n."""
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, b & _MASK, np.uint64)]) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


@cache
def _letters(fold: bool, seed: int) -> np.ndarray:
    """A fixed random value for each byte; with fold, A-Z share those of a-z."""
    t = np.random.Generator(np.random.PCG64(seed)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if fold:
        t[65:91] = t[97:123]
    return t


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def prefix_hashes(data: np.ndarray, fold: bool = False, seed: int = 7) -> np.ndarray:
    """Prefix sums from which span_hashes takes the hash of any span of data; another seed gives other hashes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters(fold, seed)[data] * _powers(_room(len(data)))[0][: len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _powers(_room(len(sums)))[1][starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(sums: np.ndarray, n: int) -> np.ndarray:
    """span_hashes of every span of n bytes."""
    return mix((sums[n:] - sums[:-n]) * _powers(_room(len(sums)))[1][: len(sums) - n] + np.uint64(n))


def _room(n: int) -> int:
    """Few distinct sizes, so that the power tables are made once."""
    return max(2 * PIECE, 1 << int(n).bit_length())


def column(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row in them; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None else np.zeros(0, np.uint8)
    return (data[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(texts) else (data[:0], np.zeros(1, np.int64))


def row_groups(offsets: np.ndarray, size: int = PIECE) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold about `size` bytes; a longer row stands alone."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + size, "right")) - 1)
        yield a, b
        a = b


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each maximal run of `inside` bytes, and the first word of each row.

    Words never cross rows. The last array has one entry more than there are rows.
    """
    parts, a = [], 0
    while a < len(data):  # pieces end between words, whatever the length of a text
        b = min(a + PIECE, len(data))
        while b < len(data) and inside[data[b - 1]]:
            more = np.flatnonzero(~inside[data[b : b + PIECE]])
            b = b + int(more[0]) + 1 if len(more) else min(b + PIECE, len(data))
        piece = data[a:b]
        w = inside[piece]
        cuts = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a
        first, last = w.copy(), w.copy()
        first[1:] &= ~w[:-1]
        first[cuts] = w[cuts]
        last[:-1] &= ~w[1:]
        cuts = cuts[cuts > 0] - 1
        last[cuts] = w[cuts]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        parts.append((s + a, e + a, span_hashes(prefix_hashes(piece, fold), s, e)))
        a = b
    s, e, h = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return s, e, h, np.searchsorted(s, offsets)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each n consecutive words, wherever they lie; empty if there are fewer."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(m, n, np.uint64)
    for i in range(n):
        out *= np.uint64(_BASE & _MASK)
        out += hashes[i : i + m]
    return mix(out)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes start .. start + length - 1, one span after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class HashIndex:
    """An open-addressed table that numbers 64-bit keys, probed a whole array at a time."""

    def __init__(self, bits: int = 16):
        self._resize(bits)
        self.size = 0

    def _resize(self, bits: int) -> None:
        self.bits, self.keys, self.rows = bits, np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        slot = self._slots(keys)
        out = self.rows[slot]
        left = np.flatnonzero((self.keys[slot] != keys) & (out >= 0))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & ((1 << self.bits) - 1)
            row = self.rows[slot]
            out[left] = row
            more = (self.keys[slot] != keys[left]) & (row >= 0)
            left, slot = left[more], slot[more]
        return out

    def add(self, keys: np.ndarray) -> None:
        """Number distinct new keys in their order."""
        old = None
        if 2 * (self.size + len(keys)) > len(self.keys):
            used = self.rows >= 0
            old = self.keys[used], self.rows[used]
            self._resize(int(2 * (self.size + len(keys))).bit_length() + 1)
        for k, r in ([old] if old else []) + [(keys, np.arange(self.size, self.size + len(keys), dtype=np.int32))]:
            slot = self._slots(k)
            while len(k):
                free = np.flatnonzero(self.rows[slot] < 0)
                self.rows[slot[free]] = r[free]  # of keys that meet in a slot, the last stays
                placed = self.rows[slot] == r
                self.keys[slot[placed]] = k[placed]
                k, r, slot = k[~placed], r[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)
        self.size += len(keys)
