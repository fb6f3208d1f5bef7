"""Repeated lines, spelling variants and conversation repair against plain versions."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from corpus import fold, frame
from skumargin.llm.lines import drop_repeated_lines
from skumargin.llm.spelling import spelling_variants
from skumargin.llm.turns import repair_conversations


def test_a_repeated_line_stays_in_its_first_document(spark):
    rng = random.Random(3)
    lines = ["menu home contact", "  MENU home contact\t", "short", "", "äöüäöüäöü", "äöüäöüäöüä", "all rights reserved.", "a\x1cb line of text"]
    docs = [(i, "\n".join(rng.choice([*lines, f"own line number {i} {j}"]) for j in range(rng.randrange(12)))) for i in rng.sample(range(500), 120)]
    docs += [(501, None), (502, ""), (503, "long line of its own\nx" * 2000), (503, "menu home contact\nlong line of its own"), (504, "common footer line"), (504, "common footer line"), (-1, "common footer line\n" * 3)]
    first: dict[str, int] = {}
    seen: dict[str, set] = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            seen.setdefault(fold(line.strip(" \t\n\v\f\r")), set()).add(i)
    first = {k: min(v) for k, v in seen.items() if len(v) > 1 and len(k) >= 10}
    expected = []
    for i, text in docs:
        parts = (text or "").split("\n")
        kept = [line for line in parts if first.get(fold(line.strip(" \t\n\v\f\r")), i) == i]
        expected.append((i, len(parts), len(parts) - len(kept), "\n".join(kept)))
    assert sorted(map(tuple, drop_repeated_lines(frame(spark, docs)).collect())) == sorted(expected)
    assert drop_repeated_lines(frame(spark, [])).count() == 0
    assert drop_repeated_lines(frame(spark, [(None, "a line of some length"), (4, "a line of some length")])).where("n_dropped = 1").first().doc_id == 4


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("skumargin.llm.spelling.TILE", 20)  # large buckets are split
    rng = random.Random(5)
    base = ["".join(rng.choice(["ab", "ba", "aa", "é"]) for _ in range(5)) for _ in range(60)] + ["Banana" * 2, "aaaaaaa", "aaaaaaaa", "b" * 300, "b" * 299]
    words = [w for w in base for _ in range(rng.choice([1, 2, 3, 30, 400]))] + ["qwertyuiop"] * 2 + ["qwertyuio"] * 25 + ["qwertyui"] * 300
    rng.shuffle(words)
    docs = [(i, " 1,".join(words[i::40])) for i in range(40)] + [(99, None), (99, ""), (98, "Āabc ab")]
    counts: dict[str, int] = {}
    for _, text in docs:
        for w in re.findall("[A-Za-zÀ-ÿ]+", fold(text)):
            counts[w] = counts.get(w, 0) + 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((v for v in counts if one_edit(v, w)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 10 * counts[w] else None for w, v in near.items()}
    expected = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        expected.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    assert any(r != w and form.get(form[w]) for w, _, r, *_ in expected)  # some chain has two steps
    assert set(map(tuple, spelling_variants(frame(spark, docs)).collect())) == expected
    assert spelling_variants(frame(spark, [])).count() == 0


def cheapest(rows: list[tuple]) -> tuple[int, str, str]:
    """All edits by Dijkstra's algorithm over (turns read, roles written so far)."""
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        state = "".join(r[:1] for r, _ in out)
        key = (i, state[-1:], len(state) > 1)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", state):
            return cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        if key in done:
            continue
        done.add(key)
        steps = [(3, "I", i, r, "") for r in ("user", "assistant")]
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, out))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                steps += [(more, "K", i + 1, role, text), *((3 + more, "R", i + 1, r, text) for r in ("user", "assistant"))]
        for price, edit, j, role, text in steps:
            if re.fullmatch("s?(ua)*u?", state + role[:1]):
                heapq.heappush(heap, (cost + price, audit + edit, j, (*out, (role, text))))


def test_repair_equals_a_search_over_all_edits(spark):
    # Made-up chat turns.
    rng = random.Random(9)
    rows = [(c, rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(["user", "assistant", "assistant", "user", "system", None, "tool"]), rng.choice(["Hi.", "Yes!", "No?\n", "cut", " ", "", None, "More text."]))
            for c in range(150) for _ in range(rng.randrange(1, 9))]
    rows += [(900, i, "user" if i % 3 else "assistant", f"Turn {i}.") for i in range(3000)] + [(901, None, None, None)]
    expected = {}
    for c in {r[0] for r in rows}:
        turns = sorted(((t is not None, t or 0), role or " ", " " if text is None else text) for i, t, role, text in rows if i == c)
        seen, judged, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in turns:
            body = text.rstrip(" \t\n\v\f\r")
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
            seen.add((role, text))
            judged.append((role, text, fault))
            if fault:
                counts[fault] += 1
        numbers = [t[0][1] for t in turns if t[0][0]]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        expected[c] = (gaps, *counts.values(), illegal, *(cheapest(judged) if c != 900 else ()))
    expected[902] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, fault string").repartition(5)
    known = table.select("conv_id").union(spark.range(902, 903))
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(table, known).collect()}
    assert got.pop(900)[:5] == expected.pop(900)
    assert got == expected
    assert repair_conversations(table.limit(0)).count() == 0
