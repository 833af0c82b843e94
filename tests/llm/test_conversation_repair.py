"""Conversation repair against a search of all edits, over small made-up conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tripflow.llm import conversation_repair as repair
from tripflow.llm import edit_tree

SCHEMA = "conv_id long, turn long, role string, text string, fault string"


def every_repair(rows: list[tuple[str, str, str | None]], inserted: int = 0, made: tuple = ()):
    """Cost, audit and repaired turns of every way to repair, with at most two empty turns in a row."""
    initials = "".join(role[:1] for role, _ in made)
    if not re.fullmatch("s?(ua)*u?", initials):
        return
    if not rows and re.fullmatch("(s?(ua)+)?", initials):
        yield 0, "", made
    options = [(5, "I", rows, (role, "")) for role in ("user", "assistant") if inserted < 2]
    if rows:
        (role, text, fault), rest = rows[0], rows[1:]
        extra = 5 if fault == "truncated" else 0
        options.append((2, "D", rest, None))
        if fault not in ("blank", "duplicate"):
            options.append((extra, "K", rest, (role, text)))
            options += [(1 + extra, "R", rest, (other, text)) for other in ("user", "assistant")]
    for price, edit, left, turn in options:
        now = (*made, turn) if turn else made
        for cost, audit, turns in every_repair(left, inserted + 1 if edit == "I" else 0, now):
            yield price + cost, edit + audit, turns


def faults(rows: list[tuple[str, str]]) -> list[str | None]:
    found, seen = [], set()
    for role, text in rows:
        said = text.strip(" \t\n\x0b\f\r")
        cut = None if said[-1:] in (".", "!", "?") else "truncated"
        found.append("blank" if not said else "duplicate" if (role, text) in seen else cut)
        seen.add((role, text))
    return found


def made_up(seed: int) -> list[tuple[str, str]]:
    pick = random.Random(seed)
    roles, texts = ("user", "assistant", "system", " "), ("Hello.", "Yes!", "no end", " ", "Why?")
    return [(pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(1, 4))]


def test_audits_are_the_cheapest_and_first_in_order(spark):
    cases = {seed: made_up(seed) for seed in range(60)}
    rows = [(seed, place, role, text, "other") for seed, case in cases.items() for place, (role, text) in enumerate(case)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {row["conv_id"]: row for row in repair.audits(turns).collect()}
    assert found.keys() == cases.keys()
    repaired: dict[int, list] = {seed: [] for seed in cases}
    for row in repair.repaired_turns(turns, repair.audits(turns)).orderBy("conv_id", "place").collect():
        repaired[row["conv_id"]].append((row["role"], row["text"]))
    for seed, case in cases.items():
        fault = faults(case)
        cost, audit, made = min(every_repair([(*turn, f) for turn, f in zip(case, fault)]), key=lambda r: r[:2])
        row = found[seed]
        assert (row["cost"], row["audit"]) == (cost, audit), case
        assert repaired[seed] == list(made)
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()
        assert [row[name] for name in ("blank", "duplicate", "truncated")] == [
            fault.count(name) for name in ("blank", "duplicate", "truncated")
        ]
        initials = [role[0] for role, _ in case]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_order_gaps_nulls_and_repeated_rows(spark):
    rows = [
        (1, 7, "assistant", "Fine.", None),
        (1, None, "system", "Be kind.", None),
        (1, 2, "user", "How are you?", None),
        (1, 2, "user", "How are you?", None),
        (2, None, None, None, None),
        (3, 0, "user", "x" * 3_000_000 + ".", None),
    ]
    found = {row["conv_id"]: row for row in repair.audits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[1][c] for c in ("gaps", "duplicate", "illegal", "cost", "audit")] == [4, 1, 1, 2, "KKDK"]
    assert [found[2][c] for c in ("gaps", "blank", "cost", "audit")] == [0, 1, 2, "D"]
    assert (found[3]["cost"], found[3]["audit"]) == (2, "D")
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.audits(empty).count() == repair.repaired_turns(empty, repair.audits(empty)).count() == 0


def long_repair(turns: int) -> tuple[int, str, str]:
    pick, made = random.Random(3), repair.Repair()
    for _ in range(turns):
        made.add(pick.choice(("user", "assistant")), "So.", pick.choice((None, None, "truncated", "duplicate")))
    return made.finish()


def test_settling_and_hash_collisions_change_no_audit(monkeypatch):
    whole = long_repair(3_000)
    monkeypatch.setattr(repair, "HELD_NODES", 50)
    assert long_repair(3_000) == whole
    monkeypatch.setattr(edit_tree, "_PRIME", 3)
    assert long_repair(3_000) == whole


@pytest.mark.parametrize("prime", [2, 5, (1 << 61) - 1])
def test_sequences_compare_as_strings_do(monkeypatch, prime):
    monkeypatch.setattr(edit_tree, "_PRIME", prime)
    tree, pick = edit_tree.EditTree(), random.Random(1)
    words = ["".join(pick.choices("DIK", k=pick.randint(0, 9))) for _ in range(80)]
    nodes = [tree.extend(tree.extend(0, word[:4]), word[4:]) for word in words]
    for (a, x), (b, y) in itertools.combinations(zip(words, nodes), 2):
        assert tree.precedes(x, y) == (a < b)
