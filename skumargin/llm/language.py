"""Scores whole texts with a language model of the corpus: word counts over all of it, and a log-bilinear model of word classes."""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.llm.bilinear import BATCH, ORDER, LogBilinear
from skumargin.llm.shared import most_frequent, stored, with_id
from skumargin.llm.textbytes import ALNUM, NOT_SPACE, HashIndex, column, prefix_hashes, row_groups, span_hashes, words

END = np.uint64(0x1F3D5B79A2C4E6F8)  # stands for the end of a text among word hashes
FREQUENT = 1 << 18  # words whose counts every task holds; the others are looked up by a join
OWN_UNITS, ENDINGS = 192, 63  # words with a unit of their own, and units for the others by how they end
UNSEEN = OWN_UNITS + ENDINGS
ROUNDS, STEPS = 8, 125  # rounds of learning, and the least steps of a task in each
HELD = 500_000  # tokens that a task learns from at once


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and ending units of all rows, each row closed by END, and where each row ends."""
    starts, ends, hashes, first = words(data, offsets, NOT_SPACE)
    n = np.diff(first)
    stops = np.cumsum(n + 1)
    inner = np.ones(len(hashes) + len(n), bool)
    inner[stops - 1] = False
    out, unit = np.full(len(inner), END), np.full(len(inner), OWN_UNITS)
    out[inner] = hashes
    last = ends - ((ends - starts > 1) & ~ALNUM[data[ends - 1]])  # a mark after the word is no part of its ending
    unit[inner] = OWN_UNITS + (span_hashes(prefix_hashes(data, True), np.maximum(last - 2, starts), last) % np.uint64(ENDINGS)).astype(np.int64)
    return out, unit, stops


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts, END included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(held: list) -> pa.RecordBatch:
            word, unit = (np.concatenate(x) for x in zip(*held))
            word, at, n = np.unique(word, return_index=True, return_counts=True)
            return pa.record_batch([pa.array(word.view(np.int64)), pa.array(unit[at], pa.int32()), pa.array(n)], ["word", "ending", "n"])

        held, total = [], 0
        for b in batches:
            data, offsets = column(b.column("text"))
            for a, z in row_groups(offsets):
                word, unit, _ = tokens(data[offsets[a] : offsets[z]], offsets[a : z + 1] - offsets[a])
                held.append((word, unit.astype(np.int32)))
                total += len(word)
                if total > 3_000_000:
                    yield summed(held)
                    held, total = [], 0
        if held:
            yield summed(held)

    return stored(texts.select("text").mapInArrow(count, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "words")


def _before(units: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The units before each token, the nearest first; before a text stands the last row of the context table."""
    place = np.arange(len(units)) - np.repeat(np.r_[0, stops[:-1]], np.diff(np.r_[0, stops])) if len(stops) else np.zeros(0, np.int64)
    padded = np.r_[np.zeros(ORDER, units.dtype), units]
    return np.stack([np.where(place > j, padded[ORDER - 1 - j : len(units) + ORDER - 1 - j], UNSEEN + 1) for j in range(ORDER)], 1)


def fit_units(model: LogBilinear, coded: DataFrame, total: int) -> None:
    """Fit the model on all texts of `coded` (units: one byte per token), `total` tokens in all.

    Each text is learned from in one of the rounds. In each round every task
    starts from the same weights. A weight's new value is the tasks' mean, each counted by how much
    its texts had to say about that weight, so what only few texts show is kept.
    """
    for r in range(ROUNDS):
        start = coded.sparkSession.sparkContext.broadcast(model)
        rate = 0.1 / (1 + 2 * r / ROUNDS)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = TaskContext.get().partitionId()
            own, rng = copy.deepcopy(start.value), np.random.default_rng([r, part])
            before, held, size, row, steps = own.state(), [], 0, 0, 0

            def step() -> int:
                units = np.frombuffer(b"".join(held), np.uint8).astype(np.int64)
                past = _before(units, np.cumsum([len(x) for x in held]))
                passes = 1 if steps else max(1, -(-STEPS * BATCH // max(len(units), BATCH)))
                for _ in range(passes):
                    own.fit(past, units, rate, total, rng)
                return steps + passes

            for b in batches:
                for text in b.column("units").to_pylist():
                    row += 1
                    if row % ROUNDS == r:
                        held.append(text)
                        size += len(text)
                        if size >= HELD:
                            steps = step()
                            held, size = [], 0
            if held:
                steps = step()
            if steps:
                after = own.state()
                told = after[1] - before[1]
                yield pa.record_batch([pa.array([part % 32]), pa.array([np.concatenate([told * after[0], told, told**2]).tolist()])], ["part", "sums"])

        def add(f: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"sums": [np.sum(f["sums"].tolist(), 0)]})

        sums = coded.mapInArrow(learn, "part long, sums array<double>").groupBy("part").applyInPandas(add, "sums array<double>").toArrow().to_pandas()["sums"]
        if len(sums):
            weighted, told, squared = np.sum(sums.tolist(), 0).reshape(3, -1)
            old, some = model.state(), np.maximum(told, 1e-300)
            model.restore(np.stack([np.where(told > 0, weighted / some, old[0]), old[1] + squared / some]))


def language_scores(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: the id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are runs without ASCII white space, lower-cased in ASCII, and one end.
    base_score adds log10((c + 0.5) / (N + 0.5 (V + 1))) for counts c of the N
    tokens and V distinct ones of all `training` texts. score is the model's
    log10 probability; as in the base, all unseen words are one event. It is the
    probability of a word's unit, given the words before it, times the word's
    share of its unit. Shares and the mass of the unseen come from all training
    texts by absolute discounting, and the unit model is fitted on all of them.

    A null or empty text is its end alone. Repeated rows each get a row. With
    no training text everything is unseen and both scores are 0.
    """
    spark = docs.sparkSession
    rows, train = (x.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) for x in (docs, training))
    counts = word_counts(train)
    total, distinct, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    kept = most_frequent(counts, FREQUENT)
    known, n, ending = kept["word"].to_numpy(np.int64).view(np.uint64), kept["n"].to_numpy(np.float64), kept["ending"].to_numpy(np.int64)
    own = min(OWN_UNITS, len(known))
    discount = once / (once + 2 * twice) if once else 0.0
    discount = min(max(discount, 0.1), 0.9)
    mass = np.zeros(UNSEEN + 1)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        mass[r["ending"]] = r["n"] - discount * r["v"]
    np.subtract.at(mass, ending[:own], n[:own] - discount)
    mass[:own], mass[UNSEEN] = n[:own] - discount, discount * distinct
    unit = np.append(np.arange(own), ending[own:])

    model = LogBilinear(np.maximum(mass, 0) / max(total, 1))
    index = HashIndex()
    index.add(known)
    if total:
        rest = (distinct - len(n)) / max(total - n.sum(), 1)  # distinct words per token beyond the frequent ones
        words_known = spark.sparkContext.broadcast((index, n, unit))

        def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, n, unit = words_known.value
            rng = np.random.default_rng([3, TaskContext.get().partitionId()])
            for b in batches:
                data, offsets = column(b.column("text"))
                for a, z in row_groups(offsets):
                    word, units, stops = tokens(data[offsets[a] : offsets[z]], offsets[a : z + 1] - offsets[a])
                    at = index.find(word)
                    units = np.where(at >= 0, unit[at], units)
                    chance = rng.random(len(word)) < discount * np.where(at >= 0, 1 / n[at], rest)  # what the unseen get of a word's mass
                    units = np.where(chance, UNSEEN, units).astype(np.uint8).tobytes()
                    yield pa.record_batch([pa.array([units[i:j] for i, j in zip([0, *stops[:-1].tolist()], stops.tolist())], pa.binary())], ["units"])

        fit_units(model, stored(train.select("text").mapInArrow(code, "units binary"), "units"), total)
    log_share = np.log(np.maximum(n - discount, 1e-9)) - np.log(np.maximum(mass[unit], 1e-9))
    shared = spark.sparkContext.broadcast((model, index, n, unit, log_share, np.log(np.maximum(mass, 1e-9))))
    size = total + 0.5 * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, index, n, unit, log_share, log_mass = shared.value
        key = TaskContext.get().partitionId() << 40
        for b in batches:
            data, offsets = column(b.column("text"))
            for a, z in row_groups(offsets):
                word, units, stops = tokens(data[offsets[a] : offsets[z]], offsets[a : z + 1] - offsets[a])
                at = index.find(word) if len(n) else np.full(len(word), -1)
                seen = at >= 0
                units = np.where(seen, unit[at] if len(n) else 0, units)
                logs = model.log_probabilities(_before(units, stops), np.stack([units, np.full(len(units), UNSEEN)], 1)).astype(np.float64)
                base = np.where(seen, np.log10((n[at] + 0.5) / size) if len(n) else 0.0, 0.0)
                full = np.where(seen, logs[:, 0] + (log_share[at] if len(n) else 0.0), 0.0)
                per_row = [np.diff(np.r_[0, np.cumsum(x)][np.r_[0, stops]]) for x in (seen, base, full)]
                rest = np.flatnonzero(~seen)
                lists = np.searchsorted(rest, np.r_[0, stops]).astype(np.int32)
                items = pa.StructArray.from_arrays([pa.array(word[rest].view(np.int64)), pa.array((logs[rest, 0] - log_mass[units[rest]]).astype(np.float32)), pa.array(logs[rest, 1].astype(np.float32))], ["word", "known", "unseen"])
                yield pa.record_batch([b.column("id").slice(a, z - a), pa.array(key + np.arange(z - a)), pa.array(np.diff(np.r_[0, stops])), *map(pa.array, per_row), pa.ListArray.from_arrays(pa.array(lists), items)], ["id", "key", "n_tokens", "n_known", "base", "full", "rest"])
                key += z - a

    scored = stored(rows.mapInArrow(score, with_id(rows, "key long, n_tokens long, n_known long, base double, full double, rest array<struct<word: long, known: float, unseen: float>>")), "scored")
    rest = scored.select("key", F.inline("rest")).join(counts.select("word", "n"), "word", "left")
    log = F.when(F.col("n").isNull(), F.col("unseen")).otherwise(F.col("known") + F.log(F.col("n") - discount))
    rest = rest.groupBy("key").agg(F.count("n").alias("more"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / size)).alias("more_base"), F.sum(log.cast("double")).alias("more_full"))
    added = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    result = scored.drop("rest").join(rest, "key", "left")
    full = added("full", "more_full") / float(np.log(10)) if total else F.lit(0.0)
    return result.select(F.col("id").alias(id_col), "n_tokens", added("n_known", "more").alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"), added("base", "more_base").alias("base_score"), full.alias("score"))
