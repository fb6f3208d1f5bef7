"""Drops lines that other documents hold too, such as menus, notices and footers.

Line hashes are range-partitioned and sorted by document, so that one pass over
each range finds the first document of every line. What comes back is not text
but a compressed bitmap of kept lines for each document that loses some.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.llm.shared import stored, with_id
from skumargin.llm.textbytes import NOT_SPACE, column, mix, prefix_hashes, row_groups, span_hashes

LINE = ["high", "low"]  # 128 bits name a line


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents as (id, text, digest); rows that share id and text share their bitmap."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("digest"))


def line_keys(docs: DataFrame, shortest: int) -> DataFrame:
    """(id, digest, line, high, low) for each line of `shortest` code points or more, stripped of white space, A-Z in lower case."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            whole, offsets = column(b.column("text"))
            for a, z in row_groups(offsets):
                data, cuts = whole[offsets[a] : offsets[z]], offsets[a : z + 1] - offsets[a]
                feeds = np.flatnonzero(data == 10)
                starts, ends = np.sort(np.r_[cuts[:-1], feeds + 1]), np.sort(np.r_[feeds, cuts[1:]])
                row = np.repeat(np.arange(z - a), 1 + np.diff(np.searchsorted(feeds, cuts)))
                line = np.arange(len(row)) - np.searchsorted(row, row)
                ink = np.flatnonzero(NOT_SPACE[data])
                first, last = np.searchsorted(ink, starts), np.searchsorted(ink, ends)
                full = np.flatnonzero(last > first)
                s, e = ink[first[full]], ink[last[full] - 1] + 1
                points = np.r_[0, np.cumsum(data & 0xC0 != 0x80)]
                long = points[e] - points[s] >= shortest
                full, s, e = full[long], s[long], e[long]
                # Two sums with other letter values; equal only for equal lines but for a chance of 2**-128.
                high = span_hashes(prefix_hashes(data, fold=True), s, e)
                low = span_hashes(prefix_hashes(data, fold=True, seed=8), s, e)
                source = pa.array(row[full] + a)
                yield pa.record_batch([b.column("id").take(source), b.column("digest").take(source), pa.array(line[full].astype(np.int32)), pa.array(mix(high).view(np.int64)), pa.array(low.view(np.int64))], ["id", "digest", "line", *LINE])

    return docs.mapInArrow(hashes, with_id(docs, "digest long, line int, high long, low long"))


def _changes(values: pa.Array, before: pa.Array | None) -> np.ndarray:
    """Whether each value differs from the one before it; null equals null."""
    whole = pa.concat_arrays([values[:1] if before is None else before, values])
    a, b = whole[:-1], whole[1:]
    unequal = pc.fill_null(pc.not_equal(a, b), False).to_numpy(zero_copy_only=False)
    return unequal | (a.is_null().to_numpy(zero_copy_only=False) != b.is_null().to_numpy(zero_copy_only=False))


def _later_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lines in the order of (line, document), those that are not in their first document.

    A line that many documents share may begin in an earlier partition. So the
    first document of the first and of the last line is passed on as `edge`.
    """
    before = None  # last row of the previous batch
    moved, runs, head = False, 0, None
    for b in batches:
        if not len(b):
            continue
        last = [before.column(c) if before else None for c in ("high", "low", "id")]
        new = _changes(b.column("high"), last[0]) | _changes(b.column("low"), last[1])
        new[0] |= before is None
        other = _changes(b.column("id"), last[2]) & ~new
        start = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        count = np.cumsum(other)
        later = (count > np.where(start >= 0, count[start], -int(moved)))
        edge = (runs + np.cumsum(new) == 1) & ~later
        yield b.filter(pa.array(later | edge)).append_column("edge", pa.array(edge[later | edge]))
        if start[-1] >= 0:
            head = b.slice(int(start[-1]), 1)
        before, moved, runs = b.slice(len(b) - 1), bool(later[-1]), runs + int(new.sum())
    if runs > 1:
        head = head.set_column(head.schema.get_field_index("line"), "line", pa.nulls(1, pa.int32()))
        yield head.append_column("edge", pa.array([True]))


def keep_bitmaps(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """(id, digest, keep) for each document (id, text, digest) that loses lines; bit i of the unpacked bitmap is line i."""
    keys = stored(line_keys(docs, shortest), "lines")  # read twice: to find the ranges and to deal the lines out
    ordered = keys.repartitionByRange(*LINE, "id").sortWithinPartitions(*LINE, "id")
    marked = stored(ordered.mapInArrow(_later_documents, with_id(docs, "digest long, line int, high long, low long, edge boolean")), "later-lines")
    edges = marked.where("edge")  # one line or two of each partition
    least = edges.groupBy(*LINE).agg(F.min(F.struct("id")).alias("first"))
    beyond = edges.where("line is not null").join(least, LINE).where(~F.col("id").eqNullSafe(F.col("first.id")))
    lost = marked.where("not edge").select("id", "digest", "line").union(beyond.select("id", "digest", "line"))
    grouped = lost.groupBy("id", "digest").agg(F.collect_set("line").alias("lines"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            maps = []
            for lines in b.column("lines"):
                keep = np.ones(max(lines.as_py()) // 8 * 8 + 8, bool)  # whole bytes; lines beyond it are kept
                keep[lines.as_py()] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.record_batch([b.column("id"), b.column("digest"), pa.array(maps, pa.binary())], ["id", "digest", "keep"])

    return grouped.mapInArrow(pack, with_id(docs, "digest long, keep binary"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 10) -> DataFrame:
    """One row per row of `docs`: the id, n_lines, n_dropped and kept_text.

    A line of at least `shortest` code points that several documents hold stays
    in the one with the least id (null is less than any) and goes from all
    others. White space around a line and the case of A-Z do not matter. A null
    or empty text is one empty line. Rows with one id count as one document.
    An empty table gives no rows; other columns are ignored.
    """
    rows = _rows(docs, id_col, text_col)
    maps = keep_bitmaps(rows, shortest).withColumnsRenamed({"id": "map_id", "digest": "map_digest"})
    joined = rows.join(maps, F.col("id").eqNullSafe(F.col("map_id")) & (F.col("digest") == F.col("map_digest")), "left").select("id", "text", "keep")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column("text")
            counts = np.array([t.count("\n") + 1 for t in texts.to_pylist()], np.int64)
            dropped, kept = np.zeros(len(b), np.int64), texts.to_pylist()
            for i in np.flatnonzero(b.column("keep").is_valid().to_numpy(zero_copy_only=False)):
                keep = np.unpackbits(np.frombuffer(zlib.decompress(b.column("keep")[int(i)].as_py()), np.uint8))
                lines = kept[i].split("\n")
                kept[i] = "\n".join(line for n, line in enumerate(lines) if n >= len(keep) or keep[n])
                dropped[i] = np.count_nonzero(keep == 0)
            yield pa.record_batch([b.column("id"), pa.array(counts), pa.array(dropped), pa.array(kept, pa.string())], ["id", "n_lines", "n_dropped", "kept_text"])

    return joined.mapInArrow(apply, with_id(rows, "n_lines long, n_dropped long, kept_text string")).withColumnRenamed("id", id_col)
