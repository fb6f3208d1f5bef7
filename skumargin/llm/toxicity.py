"""Tags toxic words with a linear-chain conditional random field and scores whole documents from its marginals.

Labels exist for documents only. Words are labelled from them: a word is toxic
if it stands in a toxic document and its spelling, or the start or end of it,
occurs in toxic documents more often than chance allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.llm.shared import with_id
from skumargin.llm.textbytes import ALNUM, column, mix, prefix_hashes, row_groups, span_hashes, words

WEIGHTS = 18  # bits of a feature's place in the weight table
BLOCK = 64
EPOCHS = 30


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each word's spelling, its first 4, 5 and 6 bytes and its last 4."""
    sums = prefix_hashes(data, fold=True)
    spans = [(starts, ends), *((starts, np.minimum(starts + k, ends)) for k in (4, 5, 6)), (np.maximum(ends - 4, starts), ends)]
    return np.stack([span_hashes(sums, a, b) * np.uint64(2 * i + 1) for i, (a, b) in enumerate(spans)])


@dataclass
class Chain:
    """Two states, clean and toxic. `weights` are log potentials of features for toxic, `moves` of the state pairs."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def marginals(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability that each word is toxic, given its whole document (forward-backward)."""
        return self.ratios(self.potentials(features), first)[0]

    def potentials(self, features: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(self.weights[(features >> np.uint64(64 - WEIGHTS)).astype(np.int32)].sum(0, dtype=np.float64) + self.bias, -30, 30))

    def ratios(self, phi: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Marginals, and the forward and backward messages as toxic : clean.

        Blocks of words run side by side, again and again until the messages
        between blocks no longer change; they soon forget where they started.
        """
        n = len(phi)
        if not n:
            return phi, phi, phi
        (a, b), (c, d) = np.exp(self.moves)
        heads, pad = np.zeros(n + 1, bool), -n % BLOCK
        heads[first] = True
        starts = np.append(heads[:n], np.ones(pad, bool)).reshape(-1, BLOCK)
        ends = np.append(heads[1:], np.ones(pad, bool)).reshape(-1, BLOCK)
        phi = np.append(phi, np.ones(pad)).reshape(-1, BLOCK)
        forward, backward = np.empty_like(phi), np.empty_like(phi)
        into, back = np.ones(len(phi)), np.ones(len(phi))
        while True:
            r = into
            for j in range(BLOCK):
                r = phi[:, j] * np.where(starts[:, j], 1.0, (b + r * d) / (a + r * c))
                forward[:, j] = r
            new = np.append(1.0, r[:-1])
            if np.allclose(new, into, rtol=1e-9, atol=0):
                break
            into = new
        while True:
            s = back  # phi times message of the word after the block
            for j in range(BLOCK - 1, -1, -1):
                m = np.where(ends[:, j], 1.0, (c + d * s) / (a + b * s))
                backward[:, j] = m
                s = phi[:, j] * m
            new = np.append(s[1:], 1.0)
            if np.allclose(new, back, rtol=1e-9, atol=0):
                break
            back = new
        forward, backward = forward.ravel()[:n], backward.ravel()[:n]
        both = forward * backward
        return both / (1 + both), forward, backward


def label_words(features: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of toxic documents have a feature that is toxic beyond chance.

    A likelihood ratio decides, corrected for the number of features. A feature
    counts once with each word before it, so copies of a document add nothing.
    """
    bad, out = toxic[doc], np.zeros(len(doc), bool)
    before = np.append(np.uint64(0), features[0, :-1])
    for row in features:
        pair, at = np.unique(mix(row) ^ before, return_index=True)
        clean = np.isin(pair, (mix(row) ^ before)[~bad])
        distinct, which = np.unique(row[at], return_inverse=True)
        n, k = np.bincount(which), np.bincount(which, weights=~clean)
        share, rate = 1 - clean.mean(), k / n
        gain = k * np.log(np.maximum(rate, 1e-9) / share) + (n - k) * np.log(np.maximum(1 - rate, 1e-9) / (1 - share))
        out |= np.isin(row, distinct[(rate > (1 + share) / 2) & (gain > np.log(len(distinct)) + 2)])
    return out & bad


def batches_of(first: np.ndarray, words: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Runs of whole documents that hold about `words` words; `first` is each document's first word."""
    a = 0
    while a < len(first) - 1:
        b = max(a + 1, int(np.searchsorted(first, first[a] + words, "right")) - 1)
        yield a, b
        a = b


def fit_chain(features: np.ndarray, first: np.ndarray, tags: np.ndarray) -> Chain:
    """Maximise the likelihood of the tags by gradient steps scaled per weight.

    Slopes are added up over batches of documents, so beside the features only
    one batch is in memory, however many documents there are.
    """
    chain = Chain(np.zeros(1 << WEIGHTS), -4.0, np.zeros((2, 2)))
    squares, bias_square, move_squares = np.full(1 << WEIGHTS, 1e-8), 1e-8, np.full((2, 2), 1e-8)
    for _ in range(EPOCHS):
        slope, bias_slope, move_slope = -0.1 * chain.weights, 0.0, -0.1 * chain.moves
        for a, z in batches_of(first):
            part, starts = features[:, first[a] : first[z]], first[a : z + 1] - first[a]
            true = tags[first[a] : first[z]]
            phi = chain.potentials(part)
            p, forward, backward = chain.ratios(phi, starts)
            error = true - p
            for row in part:
                slope += np.bincount((row >> np.uint64(64 - WEIGHTS)).astype(np.int32), weights=error, minlength=1 << WEIGHTS)
            bias_slope += error.sum()
            inner = np.ones(len(true), bool)
            inner[starts[:-1][starts[:-1] < len(true)]] = False
            inner = np.flatnonzero(inner)
            np.add.at(move_slope, (true[inner - 1].astype(int), true[inner].astype(int)), 1)
            left, right = forward[inner - 1], phi[inner] * backward[inner]
            pair = np.exp(chain.moves)[:, :, None] * np.stack([np.stack([np.ones(len(inner)), right]), np.stack([left, left * right])])
            move_slope -= (pair / pair.sum((0, 1))).sum(2)
        squares += slope**2
        chain.weights += slope / np.sqrt(squares)
        bias_square += bias_slope**2
        chain.bias += bias_slope / np.sqrt(bias_square)
        move_squares += move_slope**2
        chain.moves += 0.3 * move_slope / np.sqrt(move_squares)
    return chain


def evidence(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per document, the log of its expected number of toxic words."""
    return np.log(np.diff(np.r_[0, np.cumsum(p)][first]) + 1e-4)


def fit_scale(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the evidence, by Newton steps."""
    design, beta = np.stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-beta @ design))
        slope = design @ (weight * (toxic - p)) - 0.01 * beta
        beta += np.linalg.solve((design * (weight * p * (1 - p))) @ design.T + 0.01 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


@dataclass
class ToxicityModel:
    """`share` of the labels are toxic; without labels of both classes there is no chain."""

    share: float
    chain: Chain | None = None
    slope: float = 0.0
    shift: float = 0.0


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 3000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from `labels` (id, 0 or 1) and the whole texts they name.

    At most `sample` texts are used, a quarter of them toxic, picked by a hash
    of the id and weighted back to the labels' own shares. Null labels are left
    out; of repeated ids one counts.
    """
    named = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).where("id is not null and toxic is not null").dropDuplicates(["id"])
    totals = {bool(r["toxic"]): r["n"] for r in named.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = totals.get(True, 0) / max(sum(totals.values()), 1)
    picked = [named.where(F.col("toxic") == t).orderBy(F.xxhash64("id"), "id").limit(k) for t, k in ((1, sample // 4), (0, sample - sample // 4))]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = rows.join(F.broadcast(picked[0].union(picked[1])), "id").toArrow()  # `sample` texts
    data, offsets = column(known["text"])
    toxic = known["toxic"].to_numpy().astype(bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(share)
    starts, ends, _, first = words(data, offsets, ALNUM)
    features = np.concatenate([word_features(data[offsets[a] : offsets[z]], starts[first[a] : first[z]] - offsets[a], ends[first[a] : first[z]] - offsets[a]) for a, z in row_groups(offsets)], axis=1)
    del known, data, starts, ends  # the fit needs the features alone
    doc = np.repeat(np.arange(len(toxic), dtype=np.int32), np.diff(first))
    chain = fit_chain(features, first, label_words(features, doc, toxic))
    weight = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    found = [evidence(chain.marginals(features[:, first[a] : first[z]], first[a : z + 1] - first[a]), first[a : z + 1] - first[a]) for a, z in batches_of(first)]
    slope, shift = fit_scale(np.concatenate(found), toxic, weight)
    chain.weights = chain.weights.astype(np.float32)
    return ToxicityModel(share, chain, slope, shift)


def judge(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, pa.Array]]:
    """For runs of rows a .. z of `texts`: their scores and the byte offsets of their toxic spans."""
    data, offsets = column(texts)
    for a, z in row_groups(offsets):
        part, cuts = data[offsets[a] : offsets[z]], offsets[a : z + 1] - offsets[a]
        starts, ends, _, first = words(part, cuts, ALNUM)
        if model.chain is None:
            p, scores = np.zeros(len(starts)), np.full(z - a, model.share)
        else:
            p = model.chain.marginals(word_features(part, starts, ends), first)
            scores = 1 / (1 + np.exp(-model.slope * evidence(p, first) - model.shift))
        bad = np.flatnonzero(p >= 0.5)
        owner = np.searchsorted(first, bad, "right") - 1
        head = np.flatnonzero(np.r_[True, (np.diff(bad) > 1) | (np.diff(owner) > 0)][: len(bad)])
        tail = np.append(head[1:], len(bad))[: len(head)] - 1
        lists = np.r_[0, np.cumsum(np.bincount(owner[head], minlength=z - a))].astype(np.int32)
        base = cuts[owner[head]]
        spans = pa.StructArray.from_arrays([pa.array(starts[bad[head]] - base), pa.array(ends[bad[tail]] - base)], ["start", "end"])
        yield a, z, scores, pa.ListArray.from_arrays(pa.array(lists), spans)


def toxic_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: the id, score (0 to 1), and toxic_spans, the byte offsets of runs of toxic words.

    Without a chain every document gets the share of toxic labels. A null or
    empty text has no evidence and scores accordingly. An empty table gives no
    rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for a, z, scores, spans in judge(shared.value, b.column("text")):
                yield pa.record_batch([b.column("id").slice(a, z - a), pa.array(scores), spans], ["id", "score", "toxic_spans"])

    return rows.mapInArrow(score, with_id(rows, "score double, toxic_spans array<struct<start: long, end: long>>")).withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that are more likely clean than toxic, with all their columns; see toxic_scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = [scores for _, _, scores, _ in judge(shared.value, b.column(text_col))]
            yield b.filter(pa.array(np.concatenate([np.zeros(0), *scores]) < 0.5))

    return docs.mapInArrow(clean, docs.schema)
