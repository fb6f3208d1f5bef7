"""Small made-up corpora and plain versions of the operators to compare with."""

from __future__ import annotations

import re

DOCS = "doc_id long, text string, row int, id string"


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", fold(text))


def frame(spark, docs, columns: str = DOCS):
    """Rows (doc_id, text) with two more columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in docs], columns).repartition(3)


class Groups:
    """Union-find over positions."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def find(self, x: int) -> int:
        while self.up[x] != x:
            x = self.up[x]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.up[max(a, b)] = min(a, b)
