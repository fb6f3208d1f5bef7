"""Near-identical vectors and url rules against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from corpus import Groups
from skumargin.llm import neighbours
from skumargin.llm.components import components
from skumargin.llm.neighbours import similar_vectors
from skumargin.llm.url_rules import judge_urls


def test_similar_vectors(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(40, 16))
    rows = [(c + rng.normal(size=16) * rng.choice([0.02, 0.1, 0.4])).tolist() for c in centre[rng.integers(0, 40, 900)]]
    rows += [rows[0], rows[0], [2 * x for x in rows[0]], None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    x = np.array([r if r and len(r) == 16 and None not in r and np.isfinite(r).all() else [0.0] * 16 for r in rows])
    norm = np.linalg.norm(x, axis=1, keepdims=True)
    x = x / np.where(norm > 0, norm, 1)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    groups = Groups(len(rows))
    for a, b in zip(*np.nonzero(linked)):
        groups.join(int(a), int(b))
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in similar_vectors(table).collect()}
    assert len(got) == len(rows)
    assert sum(r["n_links"] for r in got.values()) >= 0.98 * linked.sum()
    assert all(r["n_links"] <= linked[i].sum() for i, r in got.items())
    assert np.mean([groups.find(i) == r["component_id"] for i, r in got.items()]) > 0.98
    assert similar_vectors(table.limit(0)).count() == 0


def test_vectors_of_a_rare_size_link_with_their_own_kind(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [3.0, 0.1]), (4, [1.0, 0.0, 0.0]), (5, [2.0, 0.0, 0.0]), (6, None), (7, [])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, id int, name string")
    got = {tuple(r) for r in similar_vectors(table).collect()}
    assert got == {(1, 1, 1), (2, 0, 2), (3, 1, 1), (4, 1, 4), (5, 1, 4), (6, 0, 6), (7, 0, 7)}


def test_links_of_a_group_larger_than_many_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 80)  # a centroid for every 20 vectors
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2400, 32))
    x[:1000] = x[0] + 0.15 * rng.normal(size=(1000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = (x @ x.T >= 0.95).sum(1) - 1
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = np.array([r["n_links"] for r in similar_vectors(table).orderBy("vec_id").collect()])
    assert (got <= expected).all() and got.sum() >= 0.98 * expected.sum()
    with pytest.raises(RuntimeError, match="audited"):
        similar_vectors(table.where("vec_id < 300"), recall=1.01)


def test_components_of_chains_hubs_and_pairs(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [(7, 7), (8, None)]
    groups = Groups(300)
    for a, b in links:
        if b is not None:
            groups.join(a, b)
    expected = {(x, groups.find(x)) for a, b in links if b is not None and a != b for x in (a, b)}
    assert {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()} == expected


def plain_verdict(url: str | None, rules: dict[str, str]) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if path.startswith("/" + r.split("/", 1)[1]) and f".{host}".endswith("." + r.split("/", 1)[0])]
    best = max(fits, key=lambda r: (len(r), r), default=None)
    return host, path, best, rules.get(best, "allow")


def test_judge_urls(spark):
    rng, names = random.Random(4), ["a", "b", "C", "d"]
    urls = [None, "", "x", "http://", "http:///en/", "a://b.c?x/", "ftp://A.b/c/d://e/", "http://a.b.", "http://é.a/b//c", "http://a/\n/b", "http://a" + "/b" * 3000]
    urls += ["http://" + ".".join(rng.choice(names) for _ in range(rng.randrange(1, 5))) + "".join("/" + rng.choice(names) for _ in range(rng.randrange(5))) + rng.choice(["", "/", "?q=/a/", "#/"]) for _ in range(500)]
    rules = {".".join(rng.choice("abcd") for _ in range(rng.randrange(1, 4))) + "/" + "".join(rng.choice(names) + "/" for _ in range(rng.randrange(3))): rng.choice(["allow", "block"]) for _ in range(120)}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, None, "x")], "page_id long, url string, host string")
    expected = [(i, *plain_verdict(u, rules)) for i, u in enumerate(urls)] + [(0, "", "", None, "allow")]
    assert sorted(map(repr, (tuple(r) for r in judge_urls(pages, rules).collect()))) == sorted(map(repr, expected))
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, {}).collect()} == {"allow"}
