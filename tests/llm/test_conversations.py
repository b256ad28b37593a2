"""Repairs of made-up conversations, against a search through all possible edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from freightlens.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """(cost, edits, digest) by trying every edit of every turn and up to two insertions in every gap."""
    best = None
    faults = []
    for i, (role, text) in enumerate(rows):
        bare = text.rstrip(" \t\n\v\f\r")
        faults.append("b" if not bare else "d" if (role, text) in rows[:i] else "t" if bare[-1] not in ".!?" else "")
    for edits in product("DKR", repeat=len(rows)):
        if any(f and f in "bd" and e != "D" for f, e in zip(faults, edits)):
            continue
        for inserts in product(range(3), repeat=len(rows) + 1):
            out, cost, letters = [], 0, ""
            for i in range(len(rows) + 1):
                for _ in range(inserts[i]):
                    out.append(("assistant" if out and out[-1][0][:1] == "u" else "user", ""))
                    cost, letters = cost + 2, letters + "I"
                if i < len(rows):
                    letters += edits[i]
                    cost += {"D": 3, "K": 0, "R": 2}[edits[i]] + (edits[i] != "D" and faults[i] == "t")
                    if edits[i] == "K":
                        out.append(rows[i])
                    elif edits[i] == "R":
                        out.append(("assistant" if out and out[-1][0][:1] == "u" else "user", rows[i][1]))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
                found = (cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())
                best = found if best is None else min(best, found)
    return best


@pytest.fixture(scope="module")
def dialogues() -> dict[int, list[tuple[int, str, str]]]:
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "and then", "Why? ", " \t", "", "So.\n"]
    return {c: [(t, rng.choice(roles), rng.choice(texts)) for t in range(rng.randint(1, 4))] for c in range(70)}


def test_repairs_are_the_cheapest_and_first_of_all(spark, dialogues):
    rows = [(c, *turn) for c, turns in dialogues.items() for turn in turns]
    random.Random(1).shuffle(rows)
    got = {r["conv_id"]: r for r in conversations.repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert got.keys() == dialogues.keys()
    for c, turns in dialogues.items():
        found = got[c]
        assert (found["cost"], found["audit"], found["repaired_sha256"]) == cheapest([t[1:] for t in turns]), turns


def test_repaired_turns_match_their_digest(spark, dialogues):
    df = spark.createDataFrame([(c, *turn) for c, turns in dialogues.items() for turn in turns], TURNS)
    lines: dict = {c: [] for c in dialogues}
    for r in sorted(conversations.repaired_turns(df).collect()):
        assert r["turn"] == len(lines[r["conv_id"]])
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    for r in conversations.repair_report(df).collect():
        assert hashlib.sha256("\n".join(lines[r["conv_id"]]).encode()).hexdigest() == r["repaired_sha256"]


def test_counts_of_faults_with_nulls_and_gaps(spark):
    rows = [
        (1, None, "user", "Hello."), (1, 2, "user", "Hello."), (1, 5, "assistant", None), (1, 5, None, "Well"), (1, 6, "user", "End."),
        (2, None, None, None),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], TURNS + ", cost string")  # a column named like a result
    got = {r["conv_id"]: tuple(r)[1:8] for r in conversations.repair_report(df).collect()}
    # Turns 3 and 4 are missing. In turn 5 the null role sorts first, as a single space.
    assert got[1] == (2, 1, 1, 1, 3, 11, "KDDDR")
    assert got[2] == (0, 1, 0, 0, 0, 3, "D")
    assert conversations.repair_report(df.limit(0)).collect() == []


def test_giant_conversation_spills(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SPILL_BYTES", 1000)
    monkeypatch.setattr(conversations, "CODES_AT_ONCE", 64)
    talk, codes = conversations._Conversation(7), {}
    for turn in range(1001):
        talk.add(turn, "user" if turn % 2 == 0 else "assistant", f"Turn {turn}.", None, codes)
    assert talk.texts._rolled and talk.codes._rolled
    (row,) = talk.report(codes)
    assert row[:8] == (7, 0, 0, 0, 0, 0, 2, "K" * 1001 + "I")
