"""Judges urls by host and folder rules that live in Bloom filter cascades.

A cascade holds a list exactly for every key of a known universe: the first
filter holds the listed keys, the second the other keys that the first lets
through, the third the listed keys that the second lets through, and so on
until none is left. Its bits are a constant of the query, so judging a url needs
neither a join nor code outside Spark's own functions.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skumargin.llm.shared import stored

MAX_BITS = 1 << 23  # of one filter, about half a million listed keys


@dataclass
class Filter:
    """One Bloom filter; `seed` sets its hash functions apart from those of other levels."""

    bits: int
    hashes: int
    seed: int
    words: str = ""

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed + i)), F.lit(self.bits)) for i in range(self.hashes)]

    def fill(self, keys: DataFrame) -> Filter:
        place = keys.select(F.explode(F.array(*self.places(F.col("key")))).alias("p"))
        found = place.groupBy(F.shiftright("p", 6).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("p") % 64).cast("int"))).alias("bits")).collect()  # MAX_BITS / 64 rows at most
        words = dict.fromkeys(range(-(-self.bits // 64)), 0) | {r["word"]: r["bits"] for r in found}
        self.words = ",".join(map(str, words.values()))
        return self

    def passes(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")  # folded to a constant before the query runs
        out = F.lit(True)
        for p in self.places(key):
            out = out & (F.getbit(F.get(words, F.shiftright(p, 6).cast("int")), (p % 64).cast("int")) == 1)
        return out


@dataclass
class Cascade:
    levels: list[Filter]

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        out = F.lit(False)
        for level in reversed(self.levels):
            out = level.passes(key) & ~out
        return out


def build_cascade(listed: DataFrame, universe: DataFrame, seed: int = 0) -> Cascade:
    """A cascade for `listed` (key) that is exact on `universe` (key); both without repeats."""
    inside, outside, levels = listed, universe.join(listed, "key", "left_anti"), []
    n, others = inside.count(), outside.count()
    while n:
        rate = min(0.5, n * math.sqrt(2) / others) if others and not levels else 0.5
        bits = max(64, math.ceil(n * math.log2(1 / rate) / math.log(2)))
        if bits > MAX_BITS:
            raise ValueError(f"a filter for {n} keys takes {bits} bits; split the list into parts of {MAX_BITS} bits at most")
        level = Filter(bits, max(1, round(math.log2(1 / rate))), seed + 64 * len(levels)).fill(inside)
        levels.append(level)
        inside, outside = stored(outside.where(level.passes(F.col("key"))), "passed"), inside
        n = inside.count()
    return Cascade(levels)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path: after the first `://` up to `/`, `?`, `#` or the end, in lower-case ASCII; then up to `?`, `#` or the end."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")), F.coalesce(path, F.lit(""))


def _keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Every host suffix of up to `labels` names with every leading folder of the path, down to `folders`."""
    names, parts = F.split(host, r"\.", -1), F.split(path, "/", -1)
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda i: F.array_join(F.slice(names, -i, i), "."))
    depth = F.least(F.size(parts) - 1, F.lit(folders))
    paths = F.when(depth > 0, F.transform(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))).otherwise(F.array().cast("array<string>"))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: the id, host, path, rule (or null) and verdict.

    `rules` maps a host and folder such as `example.com/en/` to allow or block.
    A rule fits its host and all subdomains where the path starts with its
    folder; the longest wins, and of equally long ones the last in text order.
    Pages without a rule are allowed. A null url, or one without `://`, has an
    empty host and path and no rule. Repeated rows each get a row; other
    columns are ignored.
    """
    for rule, verdict in rules.items():
        if "/" not in rule or not rule.endswith("/") or verdict not in ("allow", "block"):
            raise ValueError(f"not a folder rule: {rule} {verdict}")
    spark = pages.sparkSession
    labels = max((r.split("/")[0].count(".") + 1 for r in rules), default=1)
    folders = max((r.count("/") for r in rules), default=1)
    host, path = split_url(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("keys", _keys(F.col("host"), F.col("path"), labels, folders))
    listed = {v: spark.createDataFrame([(r,) for r, x in rules.items() if x == v], "key string") for v in ("allow", "block")}
    universe = stored(rows.select(F.explode("keys").alias("key")).union(listed["allow"]).union(listed["block"]).distinct(), "keys")
    allowed, blocked = (build_cascade(listed[v], universe, seed) for v, seed in (("allow", 1 << 20), ("block", 2 << 20)))
    fits = F.filter("keys", lambda k: allowed.holds(k) | blocked.holds(k))
    rule = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"))))["rule"]
    judged = rows.select("id", "host", "path", rule.alias("rule"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.when(blocked.holds(F.col("rule")), "block").otherwise("allow").alias("verdict"))
