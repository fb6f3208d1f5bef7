"""Removes passages that occur more than once in a corpus, whatever documents they lie in.

All places where a passage of `length` bytes starts are sorted into buckets of
equal text by bucket refinement. A place's first bucket is the smallest hash of
the short byte strings inside its passage: equal passages share it, and so do
nearly all neighbouring places, which then travel as one row. A row whose whole
context occurs twice is settled. Where a bucket holds different contexts, their
places are bucketed again by longer strings, and at last by whole passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.llm.shared import likely_members, stored, with_id
from skumargin.llm.textbytes import PIECE, column, prefix_hashes, ragged, rolling_hashes, row_groups, span_hashes

RUNS = "row long, start int, places int, bucket long, context long"
SPANS = "array<struct<start: int, places: int>>"


def _cover(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which of `size` places the spans cover."""
    edge = np.zeros(size + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    return np.cumsum(edge[:-1]) > 0


def bucket_runs(data: np.ndarray, wanted: np.ndarray, gram: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of places, bucket and context hash of each run of wanted places with one bucket.

    No two places of a run start equal passages: a run ends where the string
    that names its bucket stands first.
    """
    width, places = length - gram + 1, len(data) - length + 1
    sums = prefix_hashes(data)
    hashes = rolling_hashes(sums, gram)
    blocks = np.append(hashes, np.full(-len(hashes) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    left = np.minimum.accumulate(blocks, 1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    bucket = np.minimum(right[:places], left[width - 1 : width - 1 + places])  # the least hash of `width` strings
    wanted = wanted[:places]
    cut = np.r_[True, (bucket[1:] != bucket[:-1]) | (hashes[: places - 1] == bucket[:-1]) | (wanted[1:] != wanted[:-1])]
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], places)
    kept = wanted[starts]
    starts, ends = starts[kept], ends[kept]
    return starts, ends - starts, bucket[starts], span_hashes(sums, starts, ends - 1 + length)


def _runs(texts: DataFrame, gram: int, length: int) -> DataFrame:
    """Runs of the places in `spans` of each text, or of all places if there is no such column."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, offsets = column(b.column("text"))
            rows = b.column("row").to_numpy()
            if "spans" in b.schema.names:
                spans = b.column("spans")
                inner = spans.flatten()
                doc = np.repeat(np.arange(len(b)), np.diff(spans.offsets.to_numpy()))
                at, n = inner.field("start").to_numpy() + offsets[doc], inner.field("places").to_numpy()
            else:
                at, n = offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
                doc = np.arange(len(b))
            for a, z in row_groups(offsets):
                inside = slice(*np.searchsorted(doc, [a, z]))
                wanted = _cover(int(offsets[z] - offsets[a]), at[inside] - offsets[a], n[inside])
                part = data[offsets[a] : offsets[z]]
                for p in range(0, max(len(part) - length + 1, 0), PIECE):  # only a long text has more than one piece
                    start, places, bucket, context = bucket_runs(part[p : p + PIECE + length - 1], wanted[p : p + PIECE], gram, length)
                    owner = np.searchsorted(offsets, start + p + offsets[a], "right") - 1
                    yield pa.record_batch([pa.array(rows[owner]), pa.array(start + p + offsets[a] - offsets[owner], pa.int32()), pa.array(places, pa.int32()), pa.array(bucket.view(np.int64)), pa.array(context.view(np.int64))], ["row", "start", "places", "bucket", "context"])

    return texts.mapInArrow(find, RUNS)


def _refine(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs whose context occurs again, and those whose places need a finer look.

    Of equal contexts in a bucket with others, one run stands for all in that look.
    """
    contexts = runs.groupBy("context").agg(F.count("*").alias("copies"), F.first("bucket").alias("bucket"))
    mixed = contexts.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket", F.lit(True).alias("mixed"))
    known = contexts.join(mixed, "bucket", "left").where("copies > 1 or mixed").select("context", (F.col("copies") > 1).alias("repeated"), F.coalesce("mixed", F.lit(False)).alias("mixed"))
    marked = stored(runs.drop("bucket").join(known, "context"), "runs")
    settled = marked.where("repeated").select("row", "start", "places")
    one = marked.where("repeated and mixed").groupBy("context").agg(F.min(F.struct("row", "start", "places")).alias("r")).select("r.*")
    return settled, marked.where("mixed and not repeated").select("row", "start", "places").union(one)


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """(row, spans) for texts (row, text): every place where a passage of `length` bytes starts that also starts elsewhere."""
    found = []
    runs = stored(_runs(texts, length // 4, length), "runs")
    for gram in (3 * length // 4, length):
        settled, unsettled = _refine(runs)
        found.append(settled)
        spans = unsettled.groupBy("row").agg(F.collect_list(F.struct("start", "places")).alias("spans"))
        runs = stored(_runs(likely_members(texts, unsettled, "row").join(spans, "row"), gram, length), "runs")
    again = runs.groupBy("context").agg(F.count("*").alias("n")).where("n > 1").select("context")
    found.append(runs.join(again, "context").select("row", "start", "places"))
    return stored(reduce(DataFrame.union, found).groupBy("row").agg(F.collect_list(F.struct("start", "places")).alias("spans")), "spans")


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of `docs` without the bytes of passages of `length` bytes that start at two places or more.

    Returns the id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 (of the remaining bytes) and kept_text; where a cut splits a
    character, its remaining bytes are left out of kept_text. All copies of a
    passage go, also the first; repeated rows are copies of each other. Null
    and empty texts and those shorter than `length` bytes stay whole. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.xxhash64(F.col(id_col), text).alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    texts = rows.select("row", "text")
    spans = repeated_spans(texts, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, offsets = column(b.column("text"))
            listed = b.column("spans").fill_null([]) if b.column("spans").null_count else b.column("spans")
            inner, doc = listed.flatten(), np.repeat(np.arange(len(b)), np.diff(listed.offsets.to_numpy()))
            at, n = inner.field("start").to_numpy() + offsets[doc], inner.field("places").to_numpy() + length - 1
            for a, z in row_groups(offsets):
                inside = slice(*np.searchsorted(doc, [a, z]))
                part, cuts = data[offsets[a] : offsets[z]], offsets[a : z + 1] - offsets[a]
                gone = _cover(len(part), at[inside] - offsets[a], n[inside])
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                heads = cuts[:-1][np.diff(cuts) > 0]
                first[heads] = gone[heads]
                removed, runs = (np.diff(np.r_[0, np.cumsum(x)][cuts]) for x in (gone, first))
                left = part[~gone].tobytes()
                ends = np.cumsum(np.diff(cuts) - removed)
                kept = [left[e - k : e] for e, k in zip(ends.tolist(), (np.diff(cuts) - removed).tolist())]
                yield pa.record_batch([b.column("id").slice(a, z - a), pa.array(np.diff(cuts)), pa.array(removed), pa.array(runs), pa.array([hashlib.sha256(x).hexdigest() for x in kept]), pa.array([x.decode(errors="ignore") for x in kept], pa.string())], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    touched = likely_members(rows, spans, "row").join(spans, "row", "left")
    whole = likely_members(rows, spans, "row", members=False).select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"), F.col("text").alias("kept_text"))
    out = touched.select("id", "text", "spans").mapInArrow(cut, with_id(rows, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")).union(whole)
    return out.withColumnRenamed("id", id_col)
