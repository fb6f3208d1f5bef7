"""Toxicity and language models on made-up words, judged on texts they have not seen."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
from pyspark.sql import functions as F

from corpus import frame, spaced_words
from skumargin.llm import language
from skumargin.llm.toxicity import Chain, fit_toxicity, toxic_scores


def test_toxicity_of_unseen_documents(spark):
    rng = random.Random(1)  # invented words; those that start with "grmbl" stand for insults
    clean = ["".join(rng.choice(["ta", "ko", "mi", "re", "su"]) for _ in range(rng.randrange(1, 5))) for _ in range(800)]
    docs, labels = [], []
    for i in range(700):
        words, toxic = [rng.choice(clean) for _ in range(rng.randrange(20, 90))], i % 5 == 0
        for _ in range(toxic * rng.randrange(2, 5)):
            words[rng.randrange(len(words))] = "Grmbl" + rng.choice(clean)
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    known = spark.createDataFrame([x for x in labels if x[0] % 7] + [(3, None), (9999, 1)], "doc_id long, toxic int")
    odd = [(800, None), (801, ""), (802, "ta " * 60_000), (1, docs[1][1])]
    model = fit_toxicity(frame(spark, docs), known)
    got = toxic_scores(frame(spark, docs + odd), model).collect()
    assert len(got) == len(docs) + len(odd) and all(0 <= r["score"] <= 1 for r in got)
    unseen = [(r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in got if r["doc_id"] < 700 and r["doc_id"] % 7 == 0]
    assert np.mean(unseen) > 0.97
    first = next(r for r in got if r["doc_id"] == 0)
    assert {docs[0][1][s["start"] : s["end"]][:5] for s in first["toxic_spans"]} == {"Grmbl"}
    one_class = fit_toxicity(frame(spark, docs), known.where("toxic = 0"))
    assert {r["score"] for r in toxic_scores(frame(spark, docs), one_class).collect()} == {0.0}


def test_marginals_equal_all_paths():
    rng = np.random.default_rng(0)
    chain = Chain(np.zeros(1 << 18), 0.0, rng.normal(0, 1, (2, 2)))
    phi, first = np.exp(rng.normal(0, 2, 9)), np.array([0, 4, 4, 9])
    got = chain.ratios(phi, first)[0]
    for a, b in ((0, 4), (4, 9)):
        total, toxic = 0.0, np.zeros(b - a)
        for path in range(1 << (b - a)):
            tags = [path >> k & 1 for k in range(b - a)]
            weight = math.prod(p if t else 1 for p, t in zip(phi[a:b], tags)) * math.exp(sum(chain.moves[s, t] for s, t in zip(tags, tags[1:])))
            total, toxic = total + weight, toxic + weight * np.array(tags)
        assert np.allclose(got[a:b], toxic / total)


def test_language_scores(spark, monkeypatch):
    rng = random.Random(2)  # two invented languages that never share a text
    tongues = [[f"{a}{k}{e}" for k in range(300)] for a, e in (("ba", "en"), ("zo", "ux"))]
    docs = [(i, " ".join(rng.choice(tongues[i % 2][: rng.choice([5, 300])]) for _ in range(rng.randrange(1, 80)))) for i in range(500)]
    docs += [(900, None), (901, ""), (902, "Ba1en never-seen"), docs[4]]
    monkeypatch.setattr(language, "FREQUENT", 250)  # so that many words are looked up by the join
    got = language.language_scores(frame(spark, docs), frame(spark, docs).where("doc_id % 5 <> 1")).collect()
    counts = collections.Counter(w for i, t in docs if i % 5 != 1 for w in [*spaced_words(t), "\n"])
    total, size = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = []
    for i, text in docs:
        words = [*spaced_words(text), "\n"]
        expected.append((i, len(words), sum(w in counts for w in words), total, sum(math.log10((counts[w] + 0.5) / size) for w in words)))
    for row, wanted in zip(sorted(map(tuple, got)), sorted(expected)):
        assert row[:4] == wanted[:4] and math.isclose(row[4], wanted[4], rel_tol=1e-9)
    unseen = [r for r in got if r["doc_id"] % 5 == 1 and r["doc_id"] < 900]
    assert sum(r["score"] for r in unseen) > 0.9 * sum(r["base_score"] for r in unseen)
    empty = language.language_scores(frame(spark, docs[:3]), frame(spark, [])).select(F.sum("score"), F.sum("base_score")).first()
    assert tuple(empty) == (0.0, 0.0)


def test_language_of_a_single_training_text_is_learned(spark):
    rng = random.Random(4)  # invented words: many short texts of one language, and one text that counts in another
    docs = [(i, " ".join(f"ba{rng.randrange(100)}en" for _ in range(5))) for i in range(6000)]
    counting = " ".join(f"zo{k % 40}ux" for k in range(3000))
    got = language.language_scores(frame(spark, [(1, counting[:2000])]), frame(spark, [*docs, (7001, counting)])).first()
    assert got["score"] > 0.7 * got["base_score"]


def test_unit_probabilities_add_up():
    model = language.LogBilinear(np.full(40, 1 / 40))
    before = np.random.default_rng(1).integers(0, 41, (7, 3))
    logs = model.log_probabilities(before, np.tile(np.arange(40), (7, 1)))
    assert np.allclose(np.exp(logs).sum(1), 1, atol=1e-4)
