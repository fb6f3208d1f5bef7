"""Packs tokenized documents into training sequences of a fixed length, best fit first."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.llm.shared import stored, with_id
from skumargin.llm.wordtokens import word_tokenizer

PIECES = "piece int, start long, length long, ids_crc32 long"
GROUP = 20_000  # pieces packed together by one task


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of several documents, each followed by end_id, and where each document ends."""
    ends = np.cumsum(counts + 1)
    out = np.empty(len(ids) + len(counts), np.uint32)
    inner = np.ones(len(out), bool)
    inner[ends - 1] = False
    out[inner] = ids
    out[ends - 1] = end_id
    return out, ends


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each document's ids (with end_id) every `capacity` tokens; a null text is its end token alone."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for b in batches:
            for first, counts, ids in tokenizer.batches(b.column("text")):
                ids, ends = with_end(ids, counts, end_id)
                counts = counts + 1
                n = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                start = piece * capacity
                length = np.minimum(capacity, counts[row] - start)
                at, raw = (ends - counts)[row] + start, memoryview(ids.astype("<u4").view(np.uint8))
                crc = [zlib.crc32(raw[4 * a : 4 * (a + k)]) for a, k in zip(at.tolist(), length.tolist())]
                yield pa.record_batch([b.column("id").take(pa.array(first + row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())], ["id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(cut, with_id(rows, PIECES))


class OpenBins:
    """Open bins by remaining capacity, under a segment tree that finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int, used: bool) -> None:
        tree, i = self.used, room + self.leaves
        tree[i] = used
        while i > 1:
            i >>= 1
            now = tree[2 * i] or tree[2 * i + 1]
            if tree[i] == now:
                break
            tree[i] = now

    def put(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        if len(self.bins[room]) == 1:
            self._mark(room, True)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) with the least room that holds `length`; None if no bin does."""
        tree, i = self.used, length + self.leaves
        while not tree[i]:
            while i & 1:  # a right child: nothing larger below this parent
                i >>= 1
            if i == 0:
                return None
            i += 1
        while i < self.leaves:
            i = 2 * i if tree[2 * i] else 2 * i + 1
        room = i - self.leaves
        number = self.bins[room].pop()
        if not self.bins[room]:
            self._mark(room, False)
        return room, number


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, taking the longest first and the tightest open bin for each."""
    number, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    bins = OpenBins(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = bins.take(length)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        room, number[i] = found
        offset[i] = capacity - room
        if room > length:
            bins.put(room - length, found[1])
    return number, offset


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    Pieces are dealt by a hash into groups of about GROUP, each packed by
    best-fit decreasing; a group leaves at most one sequence less than half
    full, so splitting costs well under a thousandth of all sequences. Equal lengths go by
    document id and piece. Rows with the same id are packed like any others;
    an empty table gives no rows; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), "pieces")
    groups = pieces.count() // GROUP + 1
    key = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)).alias("group")

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "piece", "ids_crc32"], ignore_index=True)
        number, group["offset"] = best_fit(group["length"].to_numpy(), capacity)
        group["sequence_id"] = group["group"] * (1 << 32) + number
        return group.drop(columns="group")

    schema = with_id(pieces, PIECES + ", offset long, sequence_id long")
    packed = pieces.select(key, "*").groupBy("group").applyInPandas(place, schema)
    return packed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
