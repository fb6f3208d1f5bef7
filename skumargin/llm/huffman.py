"""Canonical Huffman codes of bounded length over arrays of ids, packed and unpacked without a loop per id."""

from __future__ import annotations

import numpy as np

MAX_BITS = 16
STEP = 64  # ids between two checkpoints


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits for each symbol, for the least total with none over max_bits (package-merge). All counts are over 0."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols do not fit codes of {max_bits} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = np.asarray(counts, np.float64)[order]
    level, leaf_flags = weights, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.r_[weights, pairs]
        by = np.argsort(both, kind="stable")
        level = both[by]
        leaf_flags.append(by < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for flags in reversed(leaf_flags):
        leaves = int(flags[:taken].sum())
        lengths[:leaves] += 1
        taken = 2 * (taken - leaves)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Codes for symbols 0 .. len(lengths) - 1, in canonical order; length 0 marks a symbol that never occurs."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.int64)
        order = np.lexsort((np.arange(len(lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        spans = np.int64(1) << (MAX_BITS - self.lengths[order])  # entries of the decoding table under each code
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (MAX_BITS - self.lengths[order])
        self.symbol_at = np.zeros(1 << MAX_BITS, np.uint32)
        self.symbol_at[: spans.sum()] = np.repeat(order, spans)
        self.bits_at = np.ones(1 << MAX_BITS, np.int32)
        self.bits_at[: spans.sum()] = np.repeat(self.lengths[order], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of all ids, and how many bits each STEP of them takes."""
        if not len(ids):
            return b"", np.zeros(0, np.uint16)
        n = self.lengths[ids]
        ends = np.cumsum(n)
        at = ends - n
        word, shift = at >> 6, 64 - (at & 63) - n
        code = self.codes[ids]
        here = np.where(shift >= 0, code << np.maximum(shift, 0).astype(np.uint64), code >> np.maximum(-shift, 0).astype(np.uint64))
        out = np.zeros((int(ends[-1]) + 63 >> 6) + 1, np.uint64)
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        out[word[first]] = np.bitwise_or.reduceat(here, first)
        over = np.flatnonzero(shift < 0)
        out[word[over] + 1] |= code[over] << (64 + shift[over]).astype(np.uint64)
        bits = np.diff(np.append(at[::STEP], ends[-1]))
        return out[:-1].astype(">u8").tobytes()[: int(ends[-1]) + 7 >> 3], bits.astype(np.uint16)

    def decode(self, packed: bytes, bits: np.ndarray, n: int) -> np.ndarray:
        """The n ids of a block; the stretches between checkpoints are read side by side."""
        b = np.frombuffer(packed + b"\0" * 256, np.uint8).astype(np.uint32)
        ahead = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]
        at = np.cumsum(bits, dtype=np.int64) - bits
        out = np.empty((STEP, len(bits)), np.uint32)
        last = 8 * (len(ahead) - 1)
        for row in out:
            code = (ahead[at >> 3] >> (16 - (at & 7)).astype(np.uint32)) & 0xFFFF
            row[:] = self.symbol_at[code]
            at = np.minimum(at + self.bits_at[code], last)  # past its end the last stretch reads padding
        return out.T.reshape(-1)[:n]
