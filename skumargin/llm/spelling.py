"""Groups the spellings of a word that are one typing slip apart.

Words that may differ by one edit share their first or their second half. Within
such a bucket, tiles of words are compared as matrices of code points, all pairs
of a tile at once: two words are one edit apart exactly if their common start
and common end reach the longer length less one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.llm.shared import stored

#: Latin letters up to U+00FF: one byte holds a code point.
WORD = r"[A-Za-zÀ-ÿ]+"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
HELD = 200_000  # distinct words that a task counts before it passes them on
TILE = 2048  # words on a side of a tile


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all whole texts, A-Z in lower case. Null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def part() -> pa.RecordBatch:
            words = [word.translate(FOLD) for word in seen]  # once per spelling, not per text
            return pa.record_batch([pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        find, seen = re.compile(WORD).findall, Counter()
        for b in batches:
            for text in b.column("text").drop_null().to_pylist():
                seen.update(find(text))
                if len(seen) > HELD:
                    yield part()
                    seen.clear()
        yield part()

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _matrix(words: list[str], width: int) -> np.ndarray:
    """Code points of each word in a row, from the left, padded with 0."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(-1, width).astype(np.uint8)


def _run(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For all pairs of rows, how many columns are equal from the first on."""
    alive, out = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for i in range(a.shape[1]):
        alive &= a[:, i, None] == b[None, :, i]
        if not alive.any():
            break
        out += alive
    return out


def single_edits(short: list[str], others: list[str], starts_alike: bool, half: int) -> np.ndarray:
    """Which pairs of a word of `short` (all of one length) and one of `others` (that length or one more) are one edit apart.

    A pair may share both halves: it counts where the first halves are alike.
    """
    m, longer = len(short[0]), len(others[0])
    a, b = _matrix(short, m), _matrix(others, longer)
    start = _run(a, b[:, :m])
    alike = start >= half
    near = start + _run(a[:, ::-1], b[:, ::-1][:, :m]) >= longer - 1
    return near & (alike if starts_alike else ~alike) & ((start < m) | (longer > m))


def _pairs(tile: list[tuple], starts_alike: bool, m: int) -> dict[str, list]:
    """Per word of a tile: [near words, most frequent near word's n, that word]."""
    found: dict[str, list] = {}

    def add(rows: list[tuple], columns: list[tuple], near: np.ndarray) -> None:
        # Words come by falling n, then in code-point order, so the first near word is the form.
        for i in np.flatnonzero(near.any(1)):
            word, best, n = rows[i][0], columns[int(near[i].argmax())], int(near[i].sum())
            old = found.setdefault(word, [0, 0, ""])
            old[0] += n
            if (-best[1], best[0]) < (-old[1], old[2]):
                old[1:] = best[1], best[0]

    sides: dict[tuple, list] = {}
    for word, n, side in sorted(tile, key=lambda r: (-r[1], r[0])):
        sides.setdefault((len(word), side), []).append((word, n))
    for (length, side), rows in sides.items():
        for (other, there), columns in sides.items():
            # Two words of length m + 1 meet in their own bucket; two of one side of a split tile in that side's own.
            if length != m or (len({s for _, s in sides}) > 1 and side == there):
                continue
            near = single_edits([w for w, _ in rows], [w for w, _ in columns], starts_alike, m // 2)
            add(rows, columns, near)
            if other > m:
                add(columns, rows, near.T)
    return found


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for each of the distinct `words` (word, n) with others one edit away; `near` is the most frequent."""
    # A word meets those of its own length and those one longer, so it has a bucket as the shorter and one as the longer.
    half = "CAST(m / 2 AS INT)"
    keyed = words.selectExpr("word", "n", "explode(array(length(word), length(word) - 1)) AS m").selectExpr(
        "word", "n", "m", f"inline(array(struct(true AS start, left(word, {half}) AS part), struct(false AS start, right(word, m - {half}) AS part)))"
    )
    bucket = ["m", "start", "part"]
    large = keyed.groupBy(*bucket).count().where(F.col("count") > TILE).selectExpr(*bucket, "CAST(ceil(count / {}) AS INT) AS blocks".format(TILE))
    dealt = keyed.join(large, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", F.expr("pmod(xxhash64(word), blocks)"))
    # Large buckets are split into blocks, and every pair of blocks is a tile of its own.
    tiles = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        *bucket, F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "word", "n"
    )
    tile = [*bucket, "a", "b"]
    ordered = tiles.repartition(*tile).sortWithinPartitions(*tile)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def part() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 4
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "n_near", "near_n", "near"])

        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in [*tile, "word", "n", "own"])))
        out: list[tuple] = []
        for key, members in groupby(rows, key=lambda r: r[:5]):
            found = _pairs([r[5:] for r in members], key[1], key[0])
            out += [(word, *values) for word, values in found.items()]
            if len(out) > HELD:
                yield part()
                out = []
        yield part()

    found = ordered.mapInArrow(compare, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).selectExpr("word", "n_near", "best.near AS near", "-best.less AS near_n")


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of `shortest` letters or more that occurs `least` times or more.

    Near words differ by one inserted, deleted or replaced letter; n_near counts
    them. form is the most frequent near word (of equals the first in code-point
    order) if it occurs at least `ratio` times as often, else null. root is
    where the chain of forms ends. Repeated documents count each time. Texts
    without such words, or an empty table, give no rows; other columns are ignored.
    """
    words = stored(word_counts(docs, text_col).where((F.length("word") >= shortest) & (F.col("n") >= least)), "words")
    joined = words.join(near_words(words), "word", "left")
    form = F.col("near_n") >= ratio * F.col("n")
    found = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form, F.col("near")).alias("form"), F.when(form, F.col("near_n")).alias("form_n")), "forms")
    # Each round doubles the steps taken; n grows by `ratio` a step, so there are few.
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not links.where("moved").take(1):
            break
        links = links.drop("moved")
    return found.join(links.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
