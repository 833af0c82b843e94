"""Repairs the turns of conversations with the cheapest edits and keeps an audit of them.

An orderly conversation is empty, or an optional system turn followed by turns of user and
assistant in alternation, the assistant last.  Each turn is kept, given the other role,
or deleted, and empty turns may be inserted; blank and repeated turns must go.  A dynamic
program over the turns holds, for each place in that pattern, the cheapest edits that lead
there; ties go to the audit that comes first in ASCII order.  Audits share their beginnings
as linked nodes (see ``edit_tree``).

A conversation passes through one task as a stream, since its digest is sequential: beside
the running digests only one letter per turn is held, so its length and texts may be any.

Defined results: a null role or text counts as one space, so the turn is blank or needs a
role; turns without a number come first, and turns with one number go by role and text;
repeated rows are repeated turns; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import by_text
from tripflow.llm.edit_tree import EditTree
from tripflow.llm.words import SPACES

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
#: For each last role of an orderly beginning: the roles that may follow.
FOLLOWING = {"": "us", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
#: Turning what follows one last role into what may follow another never costs more.
SWITCH_COST = 2 * INSERT_COST
#: Edits held as linked nodes before their common beginning is written out.
HELD_NODES = 1 << 16


@dataclass(frozen=True)
class Step:
    """The cheapest edits that take in one turn, from one last role to another."""

    source: str
    target: str
    cost: int
    edits: str
    roles: str


@lru_cache(maxsize=None)
def steps(initial: str, fault: str | None) -> list[Step]:
    """What may be done with a turn of this role and fault, with empty turns inserted before it."""
    best: dict[tuple[str, str], Step] = {}
    for source in FOLLOWING:
        last, cost, edits, roles = source, 0, "", ""
        while len(edits) < 3:
            options = [(DELETE, last, DELETE_COST, "")]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault == TRUNCATED else 0
                given = FOLLOWING[last][0]
                options.append((REROLE, given, REROLE_COST + extra, given))
                if initial and initial in FOLLOWING[last]:
                    options.append((KEEP, initial, extra, initial))
            for edit, target, price, role in options:
                step = Step(source, target, cost + price, edits + edit, roles + role)
                known = best.get((source, target), step)
                best[source, target] = min(known, step, key=lambda s: (s.cost, s.edits))
            last = FOLLOWING[last][0]
            cost, edits, roles = cost + INSERT_COST, edits + INSERT, roles + last
    return list(best.values())


@lru_cache(maxsize=None)
def endings() -> list[Step]:
    """Empty turns that complete a conversation."""
    found = []
    for source in FOLLOWING:
        roles = ""
        while (roles or source)[-1:] not in COMPLETE:
            roles += FOLLOWING[(roles or source)[-1:]][0]
        found.append(Step(source, "end", INSERT_COST * len(roles), INSERT * len(roles), roles))
    return found


class Repair:
    """The cheapest edits of the turns seen so far, for each role that the conversation may end in."""

    def __init__(self):
        self.tree, self.settled, self.limit = EditTree(), [], HELD_NODES
        self.ends = {"": (0, 0, hashlib.sha256())}

    def _take(self, options: list[Step], role: str, text: bytes) -> None:
        chosen: dict[str, tuple[int, int, Step]] = {}
        for step in options:
            if step.source not in self.ends:
                continue
            cost, node, _ = self.ends[step.source]
            cost += step.cost
            known = chosen.get(step.target)
            if known is None or cost <= known[0]:
                made = (cost, self.tree.extend(node, step.edits), step)
                if known is None or cost < known[0] or self.tree.precedes(made[1], known[1]):
                    chosen[step.target] = made
        most = min(cost for cost, _, _ in chosen.values()) + SWITCH_COST
        self.ends = {
            target: (cost, node, self._digest(step, role, text))
            for target, (cost, node, step) in chosen.items()
            if cost <= most
        }
        if len(self.tree.letters) > self.limit:
            self._settle()

    def _digest(self, step: Step, role: str, text: bytes):
        """The digest of the repaired turns, each as ``role:text``, with those of a step added."""
        digest = self.ends[step.source][2]
        if step.roles:
            digest = digest.copy()
            first, roles = step.source == "", iter(step.roles)
            for edit in step.edits.replace(DELETE, ""):
                name = next(roles)
                turn = (role if edit == KEEP else ROLES[name]).encode() + b":"
                digest.update(turn if first else b"\n" + turn)
                if edit != INSERT:
                    digest.update(text)
                first = False
        return digest

    def _settle(self) -> None:
        """Writes out the edits that all sequences begin with, and links the rest anew."""
        spelled = {end: self.tree.spelled(node) for end, (_, node, _) in self.ends.items()}
        common = os.path.commonprefix(list(spelled.values()))
        self.settled.append(common)
        self.tree = EditTree()
        self.ends = {
            end: (cost, self.tree.extend(0, spelled[end][len(common) :]), digest)
            for end, (cost, _, digest) in self.ends.items()
        }
        self.limit = HELD_NODES + 2 * len(self.tree.letters)

    def add(self, role: str, text: str, fault: str | None) -> None:
        self._take(steps(role[:1], fault), role, text.encode())

    def finish(self) -> tuple[int, str, str]:
        """Cost, audit and digest of the whole repair."""
        self._take(endings(), "", b"")
        cost, node, digest = self.ends["end"]
        return cost, "".join(self.settled) + self.tree.spelled(node), digest.hexdigest()


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and each turn's first ``fault``, null for a sound one."""
    rows = turns.select(
        "conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    said = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(said == "", BLANK)
        .when(F.row_number().over(alike) > 1, DUPLICATE)
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    return rows.withColumn("fault", fault)


def _in_order(rows: DataFrame, *first: str | Column) -> DataFrame:
    """Whole conversations in one task each, their turns in order."""
    repeated = F.coalesce(F.col("fault") == DUPLICATE, F.lit(False))
    order = [*first, F.asc_nulls_first("turn"), "role", "text", repeated]
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id and its rows, one at a time."""
    rows = (row for batch in by_text(batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
    return itertools.groupby(rows, key=lambda row: row[0])


def audits(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the audit of its repair.

    ``gaps`` are turn numbers missing between the first and the last, ``illegal`` pairs of
    neighbours whose roles can't follow each other.  ``audit`` holds one letter per edit
    and ``repaired_sha256`` the digest of the repaired turns as lines ``role:text``.
    """
    counted = (BLANK, DUPLICATE, TRUNCATED)
    names = ["conv_id", "gaps", *counted, "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        made: list[tuple] = []
        for conversation, rows in _conversations(batches):
            repair, faults, illegal, last = Repair(), dict.fromkeys(counted, 0), 0, None
            numbers, low, high = 0, None, None
            for _, number, role, text, fault in rows:
                if fault:
                    faults[fault] += 1
                if number is not None and number != high:
                    low, high, numbers = number if low is None else low, number, numbers + 1
                if last is not None and last + role[:1] not in ("su", "ua", "au"):
                    illegal += 1
                last = role[:1]
                repair.add(role, text, fault)
            gaps = high - low + 1 - numbers if numbers else 0
            made.append((conversation, gaps, *faults.values(), illegal, *repair.finish()))
            if len(made) == 1000:
                yield _record(made, names, kinds)
                made = []
        if made:
            yield _record(made, names, kinds)

    key = turns.schema["conv_id"].dataType
    schema = f"conv_id {key.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, "
    schema += "cost long, audit string, repaired_sha256 string"
    kinds = [None, *[pa.int64()] * 6, pa.string(), pa.string()]
    return _in_order(with_faults(turns)).mapInArrow(run, schema)


def _record(rows: list[tuple], names: list[str], kinds: list[pa.DataType | None]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place``, ``role`` and ``text``, by the audits found for them.

    Each audit travels in front of its conversation's turns, so the turns pass by as a stream.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, rows in _conversations(batches):
            edits, last, place, made, size = iter(next(rows)[3]), "", 0, [], 0
            for row in itertools.chain(rows, [None]):
                for edit in edits:
                    if edit != DELETE:
                        last = row[2][:1] if edit == KEEP else FOLLOWING[last][0]
                        said = "" if edit == INSERT else row[3]
                        made.append((conversation, place, row[2] if edit == KEEP else ROLES[last], said))
                        place, size = place + 1, size + len(said)
                    if edit != INSERT:
                        break
                if made and (row is None or size > 1 << 20 or len(made) > 10_000):
                    yield _record(made, ["conv_id", "place", "role", "text"], [None, pa.int64(), pa.string(), pa.string()])
                    made, size = [], 0

    audit = found.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = audit.withColumn("fault", F.lit(None).cast("string")).withColumn("said", F.lit(0))
    rows = rows.unionByName(with_faults(turns).withColumn("turn", F.col("turn").cast("long")).withColumn("said", F.lit(1)))
    key = turns.schema["conv_id"].dataType.simpleString()
    return _in_order(rows, "said").mapInArrow(run, f"conv_id {key}, place long, role string, text string")
