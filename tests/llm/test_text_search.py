"""Test passages, repeated passages and near duplicates against brute force over small corpora."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest

from corpus import Groups, fold, frame, spaced_words
from skumargin.llm.jaccard import similar_documents, without_near_duplicates
from skumargin.llm.repeats import remove_repeats
from skumargin.llm.suffixes import contamination


@pytest.mark.parametrize("window", [10, 4])
def test_contamination(spark, window):
    rng, split = random.Random(1), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(k, None if k == 3 else "-".join(rng.choice(["a", "B", "é", "x1"]) for _ in range(rng.choice([0, 3, 9, 10, 14])))) for k in range(12)]
    docs = [(i, None if i % 17 == 0 else " ".join(rng.choice(["a", "b", "É", "x1", rng.choice(items)[1] or ""]) for _ in range(rng.randrange(60)))) for i in range(60)]
    docs += [docs[5], (100, (items[-1][1] or "a") + " b" * 50_000)]
    expected = []
    for i, text in docs:
        words = split.findall(fold(text))
        joined, hit, found = " ".join(words), set(), set()
        starts = {m.start(): n for n, m in enumerate(re.finditer(r"\S+", joined))}
        for k, item in items:
            test = split.findall(fold(item))
            n = min(window, len(test))
            for passage in {" ".join(test[s : s + n]) for s in range(len(test) - n + 1)} if test else ():
                for m in re.finditer(rf"(?<!\S)(?={re.escape(passage)}(?!\S))", joined):
                    hit |= set(range(starts[m.start()], starts[m.start()] + n))
                    found.add(str(k))
        expected.append((i, len(words), len(hit), sorted(found)))
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(frame(spark, docs), tests, window).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got) == sorted(expected)
    assert all((r["longest_words"] > 0) == (r["n_hit"] > 0) for r in got)
    assert {r["n_hit"] for r in contamination(frame(spark, docs), tests.limit(0), window).collect()} == {0}


@pytest.mark.parametrize("length", [20, 40])
def test_remove_repeats(spark, length):
    rng = random.Random(5)

    def noise(n: int) -> str:
        return "".join(rng.choice("abcdefgé ") for _ in range(n))

    passages = [noise(rng.randrange(15, 90)) for _ in range(12)]
    docs = [(0, None), (1, ""), (2, "a" * 59), (3, "ab" * 30), (4, "ab" * 11)]
    docs += [(i, "".join(rng.choice(passages)[rng.randrange(3) :] if rng.random() < 0.5 else noise(rng.randrange(30)) for _ in range(rng.randrange(1, 6)))) for i in range(5, 120)]
    docs += [docs[20], (21, "another text under a known id")]
    seen = collections.Counter()
    for _, text in docs:
        raw = (text or "").encode()
        seen.update(raw[p : p + length] for p in range(len(raw) - length + 1))
    expected = []
    for i, text in docs:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - length + 1):
            if seen[raw[p : p + length]] > 1:
                gone[p : p + length] = [True] * length
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        expected.append((i, len(raw), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest()))
    got = remove_repeats(frame(spark, docs), length).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected)


def test_similar_documents(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randrange(1, 90))] for _ in range(12)]
    docs = [(1000, None), (1001, " \n"), (1002, "one")]
    for i in range(220):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            text[rng.randrange(len(text))] = rng.choice(words)
        docs.append((i * 7 % 220, rng.choice([" ", "\n", "  "]).join(text).title() if i % 3 else " ".join(text)))
    docs += [docs[5], docs[6]]
    sets = []
    for _, text in docs:
        w = spaced_words(text)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    groups = Groups(len(docs))
    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                groups.join(a, b)
    least: dict[int, int] = {}
    for k, (i, _) in enumerate(docs):
        least[groups.find(k)] = min(i, least.get(groups.find(k), i))
    expected = sorted((i, len(sets[k]), least[groups.find(k)]) for k, (i, _) in enumerate(docs))
    assert sorted(map(tuple, similar_documents(frame(spark, docs)).collect())) == expected
    kept = without_near_duplicates(frame(spark, docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, _, c in expected})
    assert kept.columns == frame(spark, []).columns
    assert similar_documents(frame(spark, [])).count() == 0
