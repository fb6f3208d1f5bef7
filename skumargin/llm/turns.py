"""Repairs the turns of chat conversations so that their roles follow a grammar.

A conversation is an optional system turn, then pairs of user and assistant. A
generalised LR parser reads the roles with edits: all its stacks are kept in one
graph, and stacks with equal tops merge into the cheapest.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skumargin.llm.shared import with_id

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs
ROLES = {"u": "user", "a": "assistant"}

# The grammar: chat -> nothing | pairs | s pairs; pairs -> u a | pairs u a.
# Parser states by what lies on the stack: 0 nothing, 1 s, 2 u, 3 u a, 4 pairs, 5 pairs u, 6 pairs u a.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 5, (5, "a"): 6}
REDUCE = {3: 2, 6: 3}  # a finished pair: symbols that become `pairs`
PAIRS, ACCEPT = 4, (0, 4)

Stack = tuple  # (state, stack below)


def push(stack: Stack, role: str) -> Stack | None:
    """The stack after a role and the reduction it allows, or None if it may not come here."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    for _ in range(REDUCE.get(state, 0)):
        stack = stack[1]
    return (PAIRS, stack) if state in REDUCE else stack


class Repair:
    """The cheapest edits of one conversation, fed turn by turn.

    Edits that all stacks agree on are settled and hashed at once, so a long
    conversation is never held as a whole.
    """

    def __init__(self) -> None:
        self.tops = {0: (0, "", (0, None))}
        self.settled: list[str] = []
        self.waiting: list[tuple[str, str]] = []
        self.last, self.empty, self.hash = "", True, hashlib.sha256()

    def _merge(self, tops: dict, cost: int, audit: str, stack: Stack | None) -> bool:
        better = stack is not None and (stack[0] not in tops or (cost, audit) < tops[stack[0]][:2])
        if better:
            tops[stack[0]] = (cost, audit, stack)
        return better

    def _insert(self) -> None:
        """Add the stacks that made-up turns lead to."""
        work = list(self.tops.values())
        while work:
            cost, audit, stack = work.pop()
            for role in ROLES:
                new = push(stack, role)
                if self._merge(self.tops, cost + INSERT, audit + "I", new):
                    work.append(self.tops[new[0]])

    def turn(self, role: str, text: str, fault: str | None) -> None:
        self._insert()
        tops: dict = {}
        for cost, audit, stack in self.tops.values():
            self._merge(tops, cost + DELETE, audit + "D", stack)
            if fault not in ("blank", "duplicate"):
                more = TRUNCATED if fault == "truncated" else 0
                self._merge(tops, cost + more + KEEP, audit + "K", push(stack, role[:1]))
                for new in ROLES:
                    self._merge(tops, cost + more + REROLE, audit + "R", push(stack, new))
        self.tops = tops
        self.waiting.append((role, text))
        self._settle(os.path.commonprefix([audit for _, audit, _ in tops.values()]))

    def _settle(self, edits: str) -> None:
        """Write the turns that `edits`, the start of every stack's audit, leave."""
        if not edits:
            return
        turns = iter(self.waiting)
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(turns)
            if edit == "D":
                continue
            if edit != "K":
                role = ROLES["a" if self.last == "u" else "u"]
            self.hash.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.last, self.empty = role[:1], False
        self.waiting = list(turns)
        self.settled.append(edits)
        self.tops = {state: (cost, audit[len(edits) :], stack) for state, (cost, audit, stack) in self.tops.items()}

    def finish(self) -> tuple[int, str, str]:
        """Cost, the edits' initials, and the SHA-256 of the repaired turns."""
        self._insert()
        cost, audit, _ = min(self.tops[s] for s in ACCEPT if s in self.tops)
        self._settle(audit)
        return cost, "".join(self.settled), self.hash.hexdigest()


COLUMNS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
FAULTS = ("blank", "duplicate", "truncated")


def repair_turns(turns: Iterable[tuple]) -> tuple:
    """COLUMNS of one conversation from its (turn, role, text, fault) in order."""
    repair, counts, illegal = Repair(), dict.fromkeys(FAULTS, 0), 0
    first = last = None
    distinct, before = 0, None
    for turn, role, text, fault in turns:
        if turn is not None:
            first = turn if first is None else first
            distinct, last = distinct + (turn != last), turn
        if fault:
            counts[fault] += 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        repair.turn(role, text, fault)
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, *counts.values(), illegal, *repair.finish()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of `turns` (id, turn, role, text): its faults and its cheapest repair.

    Turns are read by their number (nulls first; turns of one number by role and
    text). The first fault of a turn counts: blank text, role and text seen
    earlier, or text that does not end in . ! or ?. Blank and repeated turns are
    deleted. gaps are missing turn numbers, illegal the neighbours whose roles
    may not follow each other. Of equally cheap repairs the one whose audit
    (K keep, R rerole, D delete, I insert) comes first is taken. Null roles and
    texts count as one space. Ids of `conversations` without turns get zeros and
    an empty audit; an empty table gives no rows; other columns are ignored.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.select(F.col(id_col).alias("id"), "turn", role.alias("role"), text.alias("text"))
    # Dealt by text, not by conversation: a very long one is spread over many tasks.
    again = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")) > 1
    end = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+$", ""), -1, 1)
    fault = F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    judged = rows.withColumn("again", again).withColumn("fault", fault).drop("again")
    ordered = judged.repartition("id").sortWithinPartitions("id", "turn", "role", "text", F.col("fault").asc_nulls_first())

    out = with_id(rows, COLUMNS)
    schema = to_arrow_schema(out)

    def batch(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("id", "turn", "role", "text", "fault"))))
        done = []
        for key, conversation in groupby(lines, key=lambda r: r[0]):
            done.append((key, *repair_turns(r[1:] for r in conversation)))
            if len(done) == 1000:
                yield batch(done)
                done = []
        if done:
            yield batch(done)

    repaired = ordered.mapInArrow(repair, out)
    if conversations is not None:
        known = conversations.select(F.col(id_col).alias("known")).distinct()
        blanks = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        values = [F.coalesce(c, F.lit(blanks.get(c, 0))).alias(c) for c in repaired.columns[1:]]
        repaired = known.join(repaired, F.col("known").eqNullSafe(F.col("id")), "left").select(F.col("known").alias("id"), *values)
    return repaired.withColumnRenamed("id", id_col)
