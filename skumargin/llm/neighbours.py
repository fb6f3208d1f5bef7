"""Finds near-identical vectors with robust-pruned neighbour graphs over overlapping clusters.

Vectors are dealt to the cells of their nearest centroids; centroids among
vectors that link with each other share a cell. Each cell builds flat graphs
over its vectors; the neighbour lists that a vector has in several cells are
united. Every vector is then looked up in the graphs of its cells: a greedy
search from the medoid finds its surroundings, and the range grows over the
graph as long as it meets vectors within the threshold. Only exact cosines count.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumargin.llm.components import components
from skumargin.llm.shared import stored, with_id

BLOCK = 2000  # vectors in one graph; larger cells have several, and each of their vectors is looked up in all
TOGETHER = 100  # vectors looked up at once, which bounds the pairs held in memory
DEGREE, POOL, FAR, BEAM = 24, 96, 16, 32


def fit_centroids(sample: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means on unit vectors."""
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), k, replace=False)]
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(1)
        sums = np.stack([np.bincount(own, sample[:, d], k) for d in range(sample.shape[1])], 1)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 0, sums / np.maximum(norm, 1e-12), centres)
    return centres


def pruned_graph(x: np.ndarray, alpha: float = 1.2) -> np.ndarray:
    """Up to DEGREE neighbours per unit vector (-1 fills up).

    Candidates are the nearest vectors and some far ones. The nearest is taken,
    and those that lie alpha times nearer to it than to the vector itself are
    dropped, until none is left: close and distant ways both stay.
    """
    n = len(x)
    near = x @ x.T
    np.fill_diagonal(near, -2)
    pool = min(POOL, n - 1)
    if pool < 1:
        return np.full((n, DEGREE), -1)
    best = np.argpartition(-near, pool - 1, 1)[:, :pool]
    pick = np.concatenate([best, np.random.default_rng(0).integers(0, n, (n, FAR))], 1)
    away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, pick, 1), 0))
    away[pick == np.arange(n)[:, None]] = np.inf
    out, rows = np.full((n, DEGREE), -1), np.arange(n)
    for j in range(DEGREE):
        at = away.argmin(1)
        left = np.isfinite(away[rows, at])
        if not left.any():
            break
        chosen = pick[rows, at]
        out[left, j] = chosen[left]
        between = np.sqrt(np.maximum(2 - 2 * near[chosen[:, None], pick], 0))
        between[pick == chosen[:, None]] = 0
        away[alpha * between <= away] = np.inf
        away[rows, at] = np.inf
    return out


def range_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) pairs with a cosine of at least `cosine` that the graph leads to; lists of -1 end early."""
    n, q = len(x), len(queries)
    medoid = int((x @ x.mean(0)).argmax())
    seen = np.zeros((q, n), bool)
    seen[:, medoid] = True
    beam = np.full((q, BEAM), -1)
    value = np.full((q, BEAM), -np.inf)
    done = np.ones((q, BEAM), bool)
    beam[:, 0], value[:, 0], done[:, 0] = medoid, queries @ x[medoid], False
    active = np.arange(q)
    while len(active):  # expand the best open node of each query until its beam is done
        at = np.where(done[active], -np.inf, value[active]).argmax(1)
        open_ = ~done[active, at]
        active, at = active[open_], at[open_]
        done[active, at] = True
        step = graph[beam[active, at]]
        fresh = (step >= 0) & ~seen[active[:, None], step]
        r, c = np.nonzero(fresh)
        seen[active[r], step[r, c]] = True
        gain = np.full(step.shape, -np.inf)
        gain[r, c] = np.einsum("ij,ij->i", queries[active[r]], x[step[r, c]])
        both = np.concatenate([value[active], gain], 1)
        top = np.argpartition(-both, BEAM - 1, 1)[:, :BEAM]
        value[active] = np.take_along_axis(both, top, 1)
        beam[active] = np.take_along_axis(np.concatenate([beam[active], step], 1), top, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], 1), top, 1)
    r, c = np.nonzero(value >= cosine - 1e-6)
    who, node = r, beam[r, c]
    seen[:] = False
    found = []
    while len(who):  # grow the range from every vector inside it
        seen[who, node] = True
        inside = np.einsum("ij,ij->i", queries[who], x[node]) >= cosine
        who, node = who[inside], node[inside]
        found.append((who, node))
        step = graph[node]
        ok = (step >= 0) & ~seen[who[:, None], step]
        ahead = np.zeros((q, n), bool)
        ahead[np.repeat(who, ok.sum(1)), step[ok]] = True
        who, node = np.nonzero(ahead)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node that links lead to."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def joined_cells(sample: np.ndarray, centres: np.ndarray, cosine: float) -> np.ndarray:
    """The cell of each centroid: those whose vectors have at least this cosine on average share one, also by way of others."""
    own = (sample @ centres.T).argmax(1)
    size = np.bincount(own, minlength=len(centres))[:, None]
    sums = np.stack([np.bincount(own, sample[:, d], len(centres)) for d in range(sample.shape[1])], 1)
    means = np.where(size > 0, sums / np.maximum(size, 1), centres)
    return np.unique(_roots(len(centres), *np.nonzero(means @ means.T >= cosine)), return_inverse=True)[1]


def exact_links(vectors: DataFrame, queries: np.ndarray, cosine: float) -> np.ndarray:
    """For each query vector, how many rows of `vectors` (v, copies) reach the cosine, by comparing all."""

    def compare(frames):
        total = np.zeros(len(queries), np.int64)
        for f in frames:
            x = np.array(f["v"].tolist()).reshape(len(f), -1)
            if len(x):
                total += (queries @ x.T >= cosine) @ f["copies"].to_numpy()
        yield pd.DataFrame({"query": np.arange(len(queries)), "n": total})

    counts = vectors.select("v", "copies").mapInPandas(compare, "query int, n long").groupBy("query").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    return counts.set_index("query")["n"].reindex(range(len(queries)), fill_value=0).to_numpy()


def _linked(vectors: DataFrame, centres: np.ndarray, cell_of: np.ndarray, overlap: int, cosine: float) -> DataFrame:
    """(id, common, cell, links, root): neighbours of a vector found in a cell, and a vector that they lead to.

    Links are counted apart by the cells that both vectors are in: `common` has a bit for each of the vector's cells.
    """
    order = np.argsort(cell_of, kind="stable")
    shared = vectors.sparkSession.sparkContext.broadcast((centres[order], np.searchsorted(cell_of[order], np.arange(cell_of.max() + 1))))

    def deal(frames):
        centres, first = shared.value
        for f in frames:
            if len(f):
                near = np.maximum.reduceat(np.array(f["v"].tolist()) @ centres.T, first, 1)
                k = min(overlap, near.shape[1])
                cells = np.sort(np.argpartition(-near, k - 1, 1)[:, :k], 1)
                away = np.arccos(np.clip(np.take_along_axis(near, cells, 1), -1, 1))
                within = away <= away.min(1, keepdims=True) + 2 * np.arccos(cosine) + 1e-6  # no linked vector has its nearest centroid beyond
                yield f.assign(cells=[c[w].tolist() for c, w in zip(cells, within)])

    dealt = vectors.mapInPandas(deal, with_id(vectors, "v array<double>, copies long, cells array<int>")).select("*", F.explode("cells").alias("cell"))
    sizes = dealt.groupBy("cell").agg((F.floor((F.count("*") - 1) / BLOCK) + 1).cast("int").alias("blocks"))
    placed = stored(dealt.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), "cells")

    def build(f: pd.DataFrame) -> pd.DataFrame:
        ids = f["id"].to_numpy()
        graph = pruned_graph(np.array(f["v"].tolist()))
        near = [row[row >= 0].tolist() for row in graph]
        for i, row in enumerate(graph[:, :3].tolist()):  # a way back, so that every vector can be reached
            for j in row:
                if j >= 0:
                    near[j].append(i)
        return pd.DataFrame({"id": ids, "near": [ids[row] for row in near]})

    lists = placed.groupBy("cell", "block").applyInPandas(build, "id long, near array<long>")
    lists = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))  # about DEGREE for each cell
    placed = stored(placed.join(lists, "id"), "graph")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    nodes = placed.select("cell", F.col("block").alias("graph"), other.alias("part"), "id", "v", "near", "copies", "cells")
    queries = placed.select("cell", other.alias("graph"), F.col("block").alias("part"), "id", "v", "cells")

    def search(g: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if not len(g) or not len(q):
            return pd.DataFrame({"id": [], "common": [], "cell": [], "links": [], "root": []})
        ids, cell = g["id"].to_numpy(), g["cell"].iloc[0]
        x, y = np.array(g["v"].tolist()), np.array(q["v"].tolist())
        near = pd.Index(ids).get_indexer(np.concatenate(g["near"].to_numpy()))
        size = g["near"].str.len().to_numpy()
        graph = np.full((len(g), max(size.max(), 1)), -1)
        graph[np.repeat(np.arange(len(g)), size), np.arange(len(near)) - np.repeat(np.cumsum(size) - size, size)] = near
        names, copies, everyone = q["id"].to_numpy(), g["copies"].to_numpy(), np.concatenate([q["id"].to_numpy(), ids])
        left, right = (pd.DataFrame(t["cells"].tolist()).fillna(none).to_numpy(np.int32) for t, none in ((q, -1), (g, -2)))
        classes, counted, joined = 1 << left.shape[1], [], []
        for i in range(0, len(y), TOGETHER):
            a, b = range_search(x, graph, y[i : i + TOGETHER], cosine)
            other = names[a + i] != ids[b]
            a, b = a[other], b[other]
            common = sum((left[a + i, j, None] == right[b]).any(1).astype(np.int64) << j for j in range(left.shape[1]))
            links = np.bincount(a * classes + common, copies[b]).astype(np.int64)
            at = np.flatnonzero(links)
            counted.append((names[i + at // classes], at % classes, links[at]))
            root = _roots(len(everyone), a + i, len(q) + b)
            at = np.flatnonzero(root != np.arange(len(root)))
            joined.append((at, root[at]))
        who, common, links = (np.concatenate(c) for c in zip(*counted))
        root = everyone[_roots(len(everyone), *(np.concatenate(j) for j in zip(*joined)))]
        none = np.zeros(len(everyone), np.int64)
        return pd.DataFrame({"id": np.r_[everyone, who], "common": np.r_[none, common], "cell": cell, "links": np.r_[none, links], "root": np.r_[root, who]})

    keys = ("cell", "graph", "part")
    return stored(nodes.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, "id long, common int, cell int, links long, root long"), "found")


def similar_vectors(table: DataFrame, cosine: float = 0.95, recall: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", sample: int = 20_000, audited: int = 500) -> DataFrame:
    """One row per row of `table`: the id, n_links (other rows with at least this cosine) and component_id (the smallest id links lead to).

    Cosines are taken in double precision. Vectors that are null, empty, of
    length zero, or hold null or non-finite numbers link with nothing. Vectors
    of different sizes never link; each size is searched by itself. Equal
    vectors count as one until the end. Other columns are ignored.
    Centroids are fitted on `sample` vectors picked by hash; all are indexed.
    `audited` vectors are compared with all others, and where the search found
    less than `recall` of their links it is done again with more overlap and
    wider cells; if that is still too little, an error is raised. The time for
    a group of vectors that all link grows with the square of its size.
    """
    v = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = table.select(F.col(id_col).alias("name"), v.alias("v")).withColumn("norm", norm)
    fits = F.col("norm").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    rows = rows.withColumn("v", F.when(fits, F.transform("v", lambda x: x / F.col("norm"))))
    rows = stored(rows.select("name", "v").withColumn("id", F.when(F.col("v").isNotNull(), F.xxhash64("v"))), "vectors")
    sizes = [r["size"] for r in rows.where("v is not null").select(F.size("v").alias("size")).distinct().collect()]
    if len(sizes) > 1:
        size = F.coalesce(F.size(vector_col), F.lit(0))
        alike = [size == k for k in sizes] + [~size.isin(sizes)]
        return reduce(DataFrame.union, [similar_vectors(table.where(x), cosine, recall, id_col, vector_col, sample, audited) for x in alike])
    vectors = stored(rows.where("id is not null").groupBy("id").agg(F.first("v").alias("v"), F.count("*").alias("copies")), "distinct")
    n = vectors.count()
    if not n:
        return rows.select(F.col("name").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("name").alias("component_id"))
    some = np.array(vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").toArrow().to_pandas()["v"].tolist())
    centres = fit_centroids(some, max(1, min(n // (BLOCK // 4), len(some) // 10, 4096)))
    checked = vectors.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(audited).toArrow().to_pandas()
    truth = exact_links(vectors, np.array(checked["v"].tolist()), cosine) - checked["copies"].to_numpy()
    for overlap, width in ((2, 1), (4, 1.5), (8, 2)):
        cell_of = joined_cells(some, centres, np.cos(min(width * np.arccos(cosine), np.pi)))
        found = _linked(vectors, centres, cell_of, overlap, cosine)
        # each cell that two vectors share looks for their link: the one that found most of such links counts
        links = found.groupBy("id", "common", "cell").agg(F.sum("links").alias("links")).groupBy("id", "common").agg(F.max("links").alias("links")).groupBy("id").agg(F.sum("links").alias("links"))
        seen = links.join(F.broadcast(table.sparkSession.createDataFrame(checked[["id"]])), "id").agg(F.sum("links")).first()[0]
        if seen >= recall * truth.sum():
            break
    else:
        raise RuntimeError(f"the search found {seen} of {truth.sum()} links of {len(checked)} audited vectors, less than the wanted share of {recall}")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    out = rows.join(vectors.select("id", "copies").join(links, "id"), "id", "left").join(groups, "id", "left")
    out = stored(out.select("name", (F.col("copies") - 1 + F.col("links")).alias("links"), F.coalesce("component", "id").alias("root")), "linked")
    least = out.where("root is not null").groupBy("root").agg(F.min("name").alias("least"))
    return out.join(least, "root", "left").select(F.col("name").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("least", "name").alias("component_id"))
