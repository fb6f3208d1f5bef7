"""Token ids of whole texts, with each distinct word given to the tokenizer once.

The split patterns of these tokenizers never join a word with the white space
after it, so a text's ids are those of its words in order. A worker keeps the
ids of the words it has seen, up to KEPT_WORDS.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from skumargin.llm.textbytes import PIECE, SPACE, HashIndex, column, prefix_hashes, ragged, row_groups, span_hashes

KEPT_WORDS = 2_500_000
_LETTER = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])


class WordTokenizer:
    """A tokenizers file, and the ids of the distinct pieces of text it has encoded."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        same = self.tokenizer.encode_batch_fast(["AZ", "az"], add_special_tokens=False)
        self.folds = same[0].ids == same[1].ids  # upper and lower case have the same ids, but for the added tokens
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.index = HashIndex()
        self.starts, self.lengths, self.ids, self.used = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int32), np.zeros(1 << 18, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32), 0

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces start: at each run of white space, and at a full stop or comma after a letter or digit.

        No split pattern of these tokenizers has a match across such a place.
        """
        space = SPACE[data]
        first = space.copy()
        first[1:] &= ~space[:-1]
        # white space outside ASCII before a blank belongs to the same run
        wide = np.flatnonzero(first[1:] & (data[:-1] >= 0x80)) + 1
        first[wide] = (data[wide - 2] != 0xC2) & ~np.isin(data[wide - 3], (0xE1, 0xE2, 0xE3))
        stops = np.flatnonzero((data == 0x2E) | (data == 0x2C))
        before = data[stops - 1]
        first[stops[_LETTER[before] | ((data[stops - 2] == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7))]] = True
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(first)

    def _rows(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The cache's row of each piece, after the new ones are encoded. Once the cache is full, new ones serve this call only."""
        raw = data.tobytes()
        fold = self.folds and not any(t in raw.lower() for t in self.added)
        hashes = span_hashes(prefix_hashes(data, fold), starts, ends)
        rows = self.index.find(hashes)
        new = np.flatnonzero(rows < 0)
        if not len(new):
            return rows
        distinct, at, back = np.unique(hashes[new], return_index=True, return_inverse=True)
        found = self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in zip(starts[new[at]].tolist(), ends[new[at]].tolist())], add_special_tokens=False)
        ids = [x.ids for x in found]
        lengths = np.fromiter(map(len, ids), np.int32, len(ids))
        size, total = self.index.size, int(lengths.sum())
        while size + len(ids) > len(self.starts):
            self.starts, self.lengths = np.resize(self.starts, 2 * len(self.starts)), np.resize(self.lengths, 2 * len(self.lengths))
        while self.used + total > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.ids[self.used : self.used + total] = np.fromiter((i for x in ids for i in x), self.ids.dtype, total)
        self.starts[size : size + len(ids)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[size : size + len(ids)] = lengths
        rows[new] = size + back
        if size + len(ids) <= KEPT_WORDS:
            self.used += total
            self.index.add(distinct)
        return rows

    def batches(self, texts: pa.Array, ids: bool = True):
        """For runs of rows: the first row, the tokens of each row and, unless ids is false, all their ids in order."""
        data, offsets = column(texts)
        for a, b in row_groups(offsets, PIECE):
            part, cuts = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            if not len(part):
                yield a, np.zeros(b - a, np.int64), self.ids[:0]
                continue
            starts = self._cut(part, cuts)
            rows = self._rows(part, starts, np.append(starts[1:], len(part)))
            lengths = self.lengths[rows]
            counts = np.diff(np.r_[0, np.cumsum(lengths)][np.searchsorted(starts, cuts)])
            yield a, counts, self.ids[ragged(self.starts[rows], lengths)] if ids else None


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer and cache for each worker process and file."""
    return WordTokenizer(path)
