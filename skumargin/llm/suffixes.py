"""Finds passages of a test set in training texts with word-level suffix arrays, and the documents they contaminate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.llm.shared import with_id
from skumargin.llm.textbytes import ALNUM, column, ragged, row_groups, words

MAX_TEST_BYTES = 64 << 20  # of test text, which every task holds


def _bisect(keys: np.ndarray, low: np.ndarray, high: np.ndarray, target: np.ndarray, after: bool) -> np.ndarray:
    """For each target, its place in keys[low:high], which is sorted there."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        seen = keys[np.minimum(middle, len(keys) - 1)]
        right = open_ & ((seen <= target) if after else (seen < target))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


class SuffixArray:
    """The suffixes of a word sequence, sorted by their first `depth` words.

    Words are compared by the upper half of their hashes, two at a time;
    matches are confirmed on whole hashes.
    """

    def __init__(self, hashes: np.ndarray, depth: int):
        n, self.hashes = len(hashes), hashes
        top = np.append(hashes >> np.uint64(32), np.zeros(depth + 2, np.uint64))
        pairs = top[:-1] << np.uint64(32) | top[1:]
        self.columns = [pairs[i : i + n] for i in range(0, depth, 2)]
        self.order = np.argsort(self.columns[0])
        group = np.r_[0, np.cumsum(self.columns[0][self.order[1:]] != self.columns[0][self.order[:-1]])] if n else np.zeros(0, np.int64)
        for keys in self.columns[1:]:  # only suffixes that are still equal are sorted further
            same = group[1:] == group[:-1]
            tied = np.flatnonzero(np.r_[same, False] | np.r_[False, same])
            if not len(tied):
                break
            rows = self.order[tied]
            rows = rows[np.lexsort((keys[rows], group[tied]))]
            self.order[tied] = rows
            new = np.zeros(n, np.int64)
            new[tied[1:]] = (group[tied[1:]] == group[tied[:-1]]) & (keys[rows[1:]] != keys[rows[:-1]])
            group += np.cumsum(new)

    def find(self, tests: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(test, position) wherever the first lengths[i] words of row i of `tests` stand."""
        which, low, high = np.arange(len(tests)), np.zeros(len(tests), np.int64), np.full(len(tests), len(self.order))
        top = tests >> np.uint64(32)
        for i, keys in enumerate(self.columns):
            ordered = keys[self.order]
            left = lengths[which] - 2 * i  # words still to compare
            first = np.where(left > 0, top[which, 2 * i] << np.uint64(32), np.uint64(0))
            second = top[which, 2 * i + 1] if 2 * i + 1 < tests.shape[1] else np.zeros(len(which), np.uint64)
            at_least = np.where(left > 1, first | second, first)
            at_most = np.where(left > 1, first | second, np.where(left > 0, first | np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFFFFFFFFFF)))
            low, high = _bisect(ordered, low, high, at_least, False), _bisect(ordered, low, high, at_most, True)
            kept = low < high
            which, low, high = which[kept], low[kept], high[kept]
        test, position = np.repeat(which, high - low), self.order[ragged(low, high - low)]
        padded = np.append(self.hashes, np.zeros(tests.shape[1], np.uint64))
        right = np.ones(len(test), bool)
        for j in range(tests.shape[1]):
            right &= (padded[position + j] == tests[test, j]) | (j >= lengths[test])
        return test[right], position[right]


class TestSuffixes:
    """Every suffix of every test item that has a whole window, with the words of its window."""

    __test__ = False

    def __init__(self, items: pd.DataFrame, window: int):
        data, offsets = column(pa.array(items["text"], pa.string()))
        _, _, self.hashes, first = words(data, offsets, ALNUM)
        n = np.diff(first)
        suffixes = np.where(n > 0, np.maximum(n - window, 0) + 1, 0)
        self.item = np.repeat(np.arange(len(items)), suffixes)
        self.start = ragged(first[:-1], suffixes)
        self.end = first[self.item + 1]
        self.length = np.minimum(n[self.item], window)
        padded = np.append(self.hashes, np.zeros(window, np.uint64))
        self.windows = padded[self.start[:, None] + np.arange(window)]
        self.names = items["id"].to_numpy()


def contamination(docs: DataFrame, tests: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", test_id_col: str = "item_id", test_text_col: str = "text") -> DataFrame:
    """One row per document with what it shares with the test items, word for word.

    Words are runs of letters and digits, lower-cased in ASCII. A test item
    occurs where `window` of its consecutive words stand in the document, or all
    of them if it has fewer. Columns: id, n_words, n_hit (words inside such
    places), items (distinct test ids as sorted strings; a null id is left
    out), and the longest match: longest_words, longest_start (its byte in the
    text; -1 without a match). A null or empty text has no words; repeated rows
    each get a row; with no test items every document is clean.

    Every task holds the test set, so it may have MAX_TEST_BYTES at most; more
    is refused, and is to be run in parts.
    """
    spark = docs.sparkSession
    size = tests.agg(F.sum(F.octet_length(test_text_col))).first()[0] or 0
    if size > MAX_TEST_BYTES:
        raise ValueError(f"the test items have {size} bytes of text; run parts of {MAX_TEST_BYTES} at most")
    items = tests.select(F.col(test_id_col).cast("string").alias("id"), F.col(test_text_col).alias("text")).toArrow().to_pandas()
    shared = spark.sparkContext.broadcast(TestSuffixes(items, window))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = shared.value
        for b in batches:
            data, offsets = column(b.column("text"))
            for a, z in row_groups(offsets):
                cuts = offsets[a : z + 1] - offsets[a]
                starts, _, hashes, first = words(data[offsets[a] : offsets[z]], cuts, ALNUM)
                which, at = SuffixArray(hashes, window).find(test.windows, test.length)
                doc = np.searchsorted(first, at, "right") - 1
                inside = at + test.length[which] <= first[doc + 1]
                which, at, doc = which[inside], at[inside], doc[inside]
                edge = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + test.length[which], -1)
                hit = np.r_[0, np.cumsum(np.cumsum(edge[:-1]) > 0)]
                length, more = test.length[which].copy(), np.arange(len(which))
                while len(more):  # extend each match word by word
                    i, j = test.start[which[more]] + length[more], at[more] + length[more]
                    more = more[(i < test.end[which[more]]) & (j < first[doc[more] + 1])]
                    i, j = test.start[which[more]] + length[more], at[more] + length[more]
                    more = more[test.hashes[i] == hashes[j]]
                    length[more] += 1
                longest, place = np.zeros(z - a, np.int64), np.full(z - a, -1)
                best = np.lexsort((-at, length))  # of equal ones the first in the text stays
                longest[doc[best]] = length[best]
                place[doc[best]] = starts[at[best]] - cuts[doc[best]]
                found: list[set] = [set() for _ in range(z - a)]
                for d, i in set(zip(doc.tolist(), test.item[which].tolist())):
                    if test.names[i] is not None:
                        found[d].add(test.names[i])
                yield pa.record_batch([b.column("id").slice(a, z - a), pa.array(np.diff(first)), pa.array(hit[first[1:]] - hit[first[:-1]]), pa.array([sorted(x) for x in found], pa.list_(pa.string())), pa.array(longest), pa.array(place)], ["id", "n_words", "n_hit", "items", "longest_words", "longest_start"])

    out = rows.mapInArrow(search, with_id(rows, "n_words long, n_hit long, items array<string>, longest_words long, longest_start long"))
    return out.withColumnRenamed("id", id_col)
