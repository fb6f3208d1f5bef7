"""Exact Jaccard similarity join of documents by their word n-grams, down to the groups that links form.

Prefix filtering with a rare-first order: two sets can only reach the
threshold if they share one of their first few members in an order common to
all sets. Candidates must also pass the length, positional and suffix filters;
what is left is verified once per pair on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.llm.components import components
from skumargin.llm.shared import likely_members, most_frequent, stored, with_id
from skumargin.llm.textbytes import NOT_SPACE, column, mix, ngrams, row_groups, words

FREQUENT = 1 << 20  # n-grams whose frequency orders the sets; all others count as rare
HUBS = 8
PARTS = 64  # ranges of hash values that the suffix filter counts


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct n-grams of each row, sorted; a row with fewer words has all of them as one."""
    _, _, hashes, first = words(data, offsets, NOT_SPACE)
    size = np.diff(first)
    row = np.repeat(np.arange(len(size)), size)
    grams = ngrams(hashes, n)
    whole = np.arange(len(grams)) + n <= first[row[: len(grams)] + 1]
    parts = [(row[: len(grams)][whole], grams[whole])]
    for k in range(1, n):
        short = np.flatnonzero(size == k)
        if len(short):
            parts.append((short, ngrams(hashes, k)[first[short]]))
    row, grams = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((grams, row))
    row, grams = row[order], grams[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return row[new], grams[new]


def _frequent(texts: DataFrame, n: int) -> np.ndarray:
    """Hashes of frequent n-grams, the most frequent first. Only the order of set members depends on it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def often(held: list) -> pa.RecordBatch:
            gram, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(gram[times > 1].view(np.int64)), pa.array(times[times > 1])], ["gram", "n"])

        held, total = [np.zeros(0, np.uint64)], 0
        for b in batches:
            data, offsets = column(b.column("text"))
            for a, z in row_groups(offsets):
                held.append(ngram_sets(data[offsets[a] : offsets[z]], offsets[a : z + 1] - offsets[a], n)[1])
                total += len(held[-1])
                if total > 3_000_000:
                    yield often(held)
                    held, total = [np.zeros(0, np.uint64)], 0
        yield often(held)

    counts = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return most_frequent(stored(counts, "frequent"), FREQUENT)["gram"].to_numpy(np.int64).view(np.uint64)


def _summaries(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Per text: the size of its set, a hash of the set, its first members in the common order, and counts by hash range.

    `odd` counts the members that are not frequent. Of a group of near copies,
    the text that the others were made from has the fewest of them.
    """
    ranked = _frequent(texts, n)
    order = np.argsort(ranked)
    shared = texts.sparkSession.sparkContext.broadcast((ranked[order], (len(ranked) - order).astype(np.int32)))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weight = shared.value
        for b in batches:
            data, offsets = column(b.column("text"))
            for a, z in row_groups(offsets):
                row, gram = ngram_sets(data[offsets[a] : offsets[z]], offsets[a : z + 1] - offsets[a], n)
                size = np.bincount(row, minlength=z - a)
                ends = np.cumsum(size)
                sums = np.r_[np.uint64(0), np.cumsum(mix(gram ^ np.uint64(0x5851F42D4C957F2D)))]
                whole = mix(sums[ends] - sums[ends - size] + size.astype(np.uint64))
                parts = np.bincount(row * PARTS + (gram >> np.uint64(58)).astype(np.int64), minlength=(z - a) * PARTS).astype("<i4")
                common = np.zeros(len(gram), np.int32)
                if len(known):
                    at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
                    common = np.where(known[at] == gram, weight[at], 0)
                odd = np.bincount(row[common == 0], minlength=z - a)
                order = np.lexsort((gram, common, row))
                place = np.arange(len(gram)) - np.repeat(ends - size, size)
                head = place < np.repeat(size - -(-size * percent // 100) + 1, size)
                first = np.r_[0, np.cumsum(np.bincount(row[head], minlength=z - a))].astype(np.int32)
                yield pa.record_batch(
                    [b.column("id").slice(a, z - a), b.column("row").slice(a, z - a), pa.array(size), pa.array(odd), pa.array(whole.view(np.int64), mask=size == 0), pa.ListArray.from_arrays(pa.array(first), pa.array(gram[order][head].view(np.int64))), pa.array([x.tobytes() for x in parts.reshape(-1, PARTS)], pa.binary())],
                    ["id", "row", "size", "odd", "set", "first", "parts"],
                )

    return stored(texts.mapInArrow(summarize, with_id(texts, "row long, size long, odd long, set long, first array<long>, parts binary")), "sets")


def _verified(pairs: DataFrame, texts: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set hashes that reach the threshold: first by counts over hash ranges, then on whole sets."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            left, right = (np.frombuffer(b"".join(b.column(c).to_pylist()), "<i4").reshape(-1, PARTS) for c in ("parts_a", "parts_b"))
            both = np.minimum(left, right).sum(1, dtype=np.int64)  # the intersection is at most this large
            yield b.select(["a", "b"]).filter(pa.array(100 * both >= percent * (left.sum(1, dtype=np.int64) + right.sum(1, dtype=np.int64) - both)))

    parts = sets.groupBy("set").agg(F.min(F.struct("row", "parts")).alias("one")).select("set", "one.*")
    sides = pairs.join(parts.select(F.col("set").alias("a"), F.col("parts").alias("parts_a")), "a").join(parts.select(F.col("set").alias("b"), F.col("parts").alias("parts_b")), "b")
    left = stored(sides.select("a", "b", "parts_a", "parts_b").mapInArrow(close, "a long, b long"), "candidates")

    def sets_of(texts: pa.Array) -> Iterator[np.ndarray]:
        data, offsets = column(texts)
        for a, z in row_groups(offsets):
            row, gram = ngram_sets(data[offsets[a] : offsets[z]], offsets[a : z + 1] - offsets[a], n)
            yield from np.split(gram, np.searchsorted(row, np.arange(1, z - a)))

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = []
            for x, y in zip(sets_of(b.column("text_a")), sets_of(b.column("text_b"))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # one text stands for each set; texts take less room on the way than their n-grams would
    needed = left.select("a").union(left.select("b")).distinct().withColumnRenamed("a", "set").join(parts.select("set", "row"), "set")
    found = likely_members(texts.select("row", "text"), needed, "row").join(needed, "row").dropDuplicates(["row"])
    found = stored(found.select("set", "text"), "texts")
    sides = left.join(found.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a").join(found.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(sides.select("a", "b", "text_a", "text_b").mapInArrow(overlap, "a long, b long"), "links")


def _groups(docs: DataFrame, n: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(id, row, size, least) per row of `docs`: its hash, the size of its set, and the id and hash of its group's first document.

    Sets that share an early member are first compared with up to HUBS of them,
    those with the fewest odd members. This joins large groups of near copies
    without all their pairs. Then every pair that is not yet connected is compared.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(F.col(id_col), text).alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    sets = _summaries(texts, n, percent)
    entries = sets.where("set is not null").select("set", "size", "odd", F.posexplode("first").alias("place", "gram"))
    shared = entries.groupBy("gram").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high").select("gram")
    shared = stored(shared, "shared")
    entries = stored(likely_members(entries, shared, "gram").join(shared, "gram").distinct(), "entries")

    # the length filter, and the positional one: a pair that shares enough members has the first of them this early in both
    needed = F.ceil((F.col("size") + F.col("size_b")) * percent / (100 + percent) - 1e-6)
    alike = (F.least("size", "size_b") * 100 >= F.greatest("size", "size_b") * percent) & (F.col("place") + needed <= F.col("size")) & (F.col("place_b") + needed <= F.col("size_b"))
    pair = F.least("set", "set_b").alias("a"), F.greatest("set", "set_b").alias("b")

    some = entries.groupBy("gram", F.pmod("set", F.lit(HUBS))).agg(F.min(F.struct("odd", "set", "size", "place")).alias("hub"))
    some = some.select("gram", *(F.col(f"hub.{c}").alias(f"{c}_b") for c in ("set", "size", "place")))
    links = _verified(entries.join(some, "gram").where(F.col("set") != F.col("set_b")).where(alike).select(*pair).distinct(), texts, sets, n, percent)

    groups = components(links).withColumnRenamed("id", "set")
    placed = stored(entries.join(groups, "set", "left").select(*entries.columns, F.coalesce("component", "set").alias("group")), "placed")
    apart = placed.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("gram")
    left = placed.join(apart, "gram")
    right = left.select("gram", *(F.col(c).alias(f"{c}_b") for c in ("set", "size", "place", "group")))
    met = left.join(right, "gram").where("set < set_b and group <> group_b").where(alike)
    rest = F.min(F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b")))  # members from the last common early one on
    pairs = met.groupBy(*pair).agg((F.count("*") + rest - 1).alias("most"), F.first(F.col("size") + F.col("size_b")).alias("total"))
    pairs = pairs.where(F.col("most") * (100 + percent) >= F.col("total") * percent)
    groups = components(links.union(_verified(pairs.select("a", "b"), texts, sets, n, percent)))

    rooted = sets.join(groups.withColumnRenamed("id", "set"), "set", "left").select("id", "row", "size", F.coalesce("component", "set").alias("root"))
    rooted = stored(rooted, "rooted")
    least = rooted.where("root is not null").groupBy("root").agg(F.min(F.struct("id", "row")).alias("least"))
    return rooted.join(least, "root", "left").select("id", "row", "size", F.coalesce("least", F.struct("id", "row")).alias("least"))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: the id, n_shingles (size of its set) and component_id.

    Words are runs without ASCII white space, lower-cased in ASCII; a set holds
    the distinct n-grams, or all words as one if there are fewer than n. Two
    documents link when 100 * intersection >= percent * union, and component_id
    is the smallest id that links lead to. Null texts and texts without words
    link with nothing. Equal sets count as one document until the end, so
    copies are never paired; repeated rows are copies. Other columns are ignored.
    """
    found = _groups(docs, n, percent, id_col, text_col)
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.col("least.id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each group that similar_documents finds: the one with the smallest id. Of repeated rows one stays."""
    first = _groups(docs, n, percent, id_col, text_col).select("least.row").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).alias("row"))
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
