"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation is empty, or holds an optional system turn and then
user and assistant turns in alternation, ending with the assistant. Turns may
be kept, given another role, deleted or inserted. Which edits are cheapest is
found by dynamic programming: after each turn, the best edits so far are known
for every role that the repaired conversation may end with at that point.

Spark brings the turns of a conversation together in order. A task then reads
them as a stream and carries the state of the search from batch to batch. What
it must look at again, a two-byte backpointer and the text of each turn, is
held in memory for usual conversations; a giant one spills it to the task's own
scratch file, as Spark's sorts do, so memory stays bounded.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
FOLLOWS = {"": "u", "s": "u", "a": "u", "u": "a"}  # initial of the role that may follow each last role
ROLES = {"u": "user", "a": "assistant"}
ENDS = ("", "a")
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1  # costs; keeping a turn is free
SPILL_BYTES = 64 << 20
CODES_AT_ONCE = 1 << 20
FAULTS = ("blank", "duplicate", "truncated")
REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
EMPTY_REPORT = {**dict.fromkeys(("gaps", *FAULTS, "illegal", "cost"), 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}


def _edits(last: str, initial: str, fault: str | None) -> Iterator[tuple[str, str, int]]:
    """(edits, last role after them, cost) for a turn that comes after the role ``last``; insertions stand before the turn."""
    for inserted in range(3):
        letters, cost = "I" * inserted, INSERT * inserted
        yield letters + "D", last, cost + DELETE
        if fault not in ("blank", "duplicate"):
            kept = cost + (TRUNCATED if fault else 0)
            if initial == FOLLOWS[last] or (initial == "s" and not last):
                yield letters + "K", initial, kept
            yield letters + "R", FOLLOWS[last], kept + REROLE
        last = FOLLOWS[last]


Paths = tuple[tuple[str, int], ...]  # (last role, cost above the cheapest), ordered by the letters of their edits


@cache
def _step(paths: Paths, initial: str, fault: str | None) -> tuple[Paths, int, tuple[tuple[int, str], ...]]:
    """The best paths after one more turn, what the cheapest costs, and where each comes from.

    All letters of two paths differ before either ends, because both end with
    the letter of the same turn. Their order so far therefore decides, then
    that of the new letters.
    """
    best: dict[str, tuple[int, int, str]] = {}
    for place, (last, cost) in enumerate(paths):
        for letters, now, more in _edits(last, initial, fault):
            found = (cost + more, place, letters)
            best[now] = min(found, best.get(now, found))
    order = sorted(best, key=lambda now: best[now][1:])
    least = min(found[0] for found in best.values())
    return tuple((now, best[now][0] - least) for now in order), least, tuple(best[now][1:] for now in order)


class _Conversation:
    """One conversation, taken turn by turn."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.paths: Paths = (("", 0),)
        self.counts = dict.fromkeys(("gaps", *FAULTS, "illegal", "cost"), 0)
        self.last_turn = self.last_initial = None
        self.turns = 0
        scratch = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None  # where Spark's own sorts of this executor spill
        self.texts = tempfile.SpooledTemporaryFile(SPILL_BYTES, dir=scratch)
        self.codes = tempfile.SpooledTemporaryFile(SPILL_BYTES, dir=scratch)

    def add(self, turn: int | None, role: str, text: str, fault: str | None, codes: dict) -> None:
        initial = role[:1]
        if fault:
            self.counts[fault] += 1
        if self.turns and self.last_initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        if turn is not None and turn != self.last_turn:
            self.counts["gaps"] += turn - self.last_turn - 1 if self.last_turn is not None else 0
            self.last_turn = turn
        self.paths, cost, back = _step(self.paths, initial if initial in FOLLOWS else "?", fault)
        self.counts["cost"] += cost
        self.codes.write(codes.setdefault(back, len(codes)).to_bytes(2, "little"))
        pickle.dump((role, text), self.texts)
        self.last_initial = initial
        self.turns += 1

    def _chosen(self, codes: dict) -> Iterator[str]:
        """The edits at each turn, then those after the last: walks the backpointers and leaves the choices in their place."""
        ends = []
        for place, (last, cost) in enumerate(self.paths):
            for inserted in range(3):
                if last in ENDS:
                    ends.append((cost + INSERT * inserted, place, "I" * inserted))
                last = FOLLOWS[last]
        cost, place, closing = min(ends)
        self.counts["cost"] += cost
        backs, letters = list(codes), {}
        starts = range(0, self.turns, CODES_AT_ONCE)
        for start in reversed(starts):
            self.codes.seek(2 * start)
            part = np.frombuffer(self.codes.read(2 * CODES_AT_ONCE), "<u2").copy()
            for i in range(len(part) - 1, -1, -1):
                place, edit = backs[part[i]][place]
                part[i] = letters.setdefault(edit, len(letters))
            self.codes.seek(2 * start)
            self.codes.write(part.tobytes())
        names = list(letters)
        for start in starts:
            self.codes.seek(2 * start)
            yield from (names[i] for i in np.frombuffer(self.codes.read(2 * CODES_AT_ONCE), "<u2"))
        yield closing

    def repaired(self, codes: dict) -> Iterator[tuple[str, str | None, str | None]]:
        """(edit, role, text) in order; a deleted turn has neither role nor text."""
        self.texts.seek(0)
        last = ""
        for letters in self._chosen(codes):
            for letter in letters:
                role, text = (None, "") if letter == "I" else pickle.load(self.texts)
                if letter == "D":
                    yield letter, None, None
                    continue
                last = role[:1] if letter == "K" else FOLLOWS[last]
                yield letter, role if letter == "K" else ROLES[last], text
        self.texts.close()
        self.codes.close()

    def report(self, codes: dict) -> Iterator[tuple]:
        """One row: the counts, all edits, and the digest of the repaired ``role:text`` lines."""
        digest, audit, between = hashlib.sha256(), [], ""
        for edit, role, text in self.repaired(codes):
            audit.append(edit)
            if role is not None:
                digest.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
                between = "\n"
        yield self.conv_id, *self.counts.values(), "".join(audit), digest.hexdigest()

    def rows(self, codes: dict) -> Iterator[tuple]:
        """The repaired turns, numbered from 0."""
        kept = ((role, text) for _, role, text in self.repaired(codes) if role is not None)
        yield from ((self.conv_id, turn, role, text) for turn, (role, text) in enumerate(kept))


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation together and in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return (
        turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
        .repartition("conv_id")
        .withColumn("copy", F.row_number().over(seen))
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")
        .select("conv_id", "turn", "role", "text", fault.alias("fault"))
    )


def _streamed(turns: DataFrame, result: Callable[[_Conversation, dict], Iterator[tuple]], columns: str) -> DataFrame:
    """What ``result`` gives for each conversation."""
    ordered = _in_order(turns)
    schema = f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, {columns}"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict = {}
        conversation, out, held = None, [], 0
        names = [c.split()[0] for c in schema.split(", ")]

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))))

        def finished() -> Iterator[pa.RecordBatch]:
            nonlocal out, held
            for row in result(conversation, codes):
                out.append(row)
                held += len(row[-1] or "") + 100
                if held > SPILL_BYTES // 4:
                    yield packed()
                    out, held = [], 0

        for batch in batches:
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation is None or conv_id != conversation.conv_id:
                    if conversation:
                        yield from finished()
                    conversation = _Conversation(conv_id)
                conversation.add(*turn, codes)
        if conversation:
            yield from finished()
        if out:
            yield packed()

    return ordered.mapInArrow(repair, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Turns are ordered by number, nulls first, then by role and text. ``gaps``
    counts missing turn numbers. A turn is ``blank``, a ``duplicate`` of an
    earlier one, or ``truncated`` (no closing mark), whichever holds first;
    ``illegal`` counts neighbours whose roles do not follow one another.
    ``audit`` has a letter per edit: Keep, Rerole, Delete, Insert; of equally
    cheap repairs, the one whose letters sort first. A null role or text counts
    as a single space, null ids form one conversation, and only the initial of
    a role matters. An empty table has no conversations.
    """
    return _streamed(turns, _Conversation.report, REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) of the repaired conversations, numbered anew; inserted ones are empty."""
    return _streamed(turns, _Conversation.rows, "turn long, role string, text string")
