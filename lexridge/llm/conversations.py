"""Repair of conversations whose turns were lost, repeated, cut short or given the wrong role.

A conversation is to have turns of user and assistant in alternation, the assistant last, perhaps after one
system turn. The cheapest edits that lead there are found by depth-first branch and bound: nodes (the turns
done so far, what was said last) wait on an explicit stack, a lower bound of what the turns left must cost
cuts off branches that cannot beat the best repair found, and a table per node keeps the best way to it,
so that a worse prefix is never followed again. When the stack is empty, the best repair is proved.

Spark sorts the turns of each conversation and hands them on as a stream. Conversations of more than
``WINDOW`` turns are searched one window after another, each from the few states in which the window before
can end, so memory does not grow with their texts and the result is the same.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby, islice
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexridge.llm.encoding import slices

WINDOW = 64
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1  # for a truncated turn that stays
FAULTS = BLANK, DUPLICATE, CUT_SHORT = "blank", "duplicate", "truncated"
# What was said last: nothing, or a turn of system, user or assistant.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {"u": _USER, "a": _ASSISTANT}
_NEXT = {_NOTHING: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_ROLES = {"u": "user", "a": "assistant"}
_COMPLETE = {_NOTHING, _ASSISTANT}
_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
# What reports() tells of a conversation.
REPORT = dict.fromkeys(("conv_id", "gaps", *FAULTS, "illegal", "cost"), "long") | {"audit": "string", "repaired_sha256": "string"}


@dataclass(frozen=True)
class Turn:
    """A turn's role and text, and its first fault, if any."""

    role: str
    text: str
    fault: str | None = None


def fault(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: blank, a duplicate of an earlier one, or without a sentence's end."""
    last = text.rstrip(_SPACE)[-1:]
    if not last:
        return BLANK
    return DUPLICATE if repeated else None if last in ".!?" else CUT_SHORT


def _choices(turn: Turn, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn in a state: (edit, cost, next state)."""
    yield DELETE, COSTS[DELETE], state
    if turn.fault not in (BLANK, DUPLICATE):
        extra, fits = TRUNCATED * (turn.fault == CUT_SHORT), _NEXT[state]
        yield REROLE, COSTS[REROLE] + extra, _AFTER[fits]
        if turn.role[:1] == fits:
            yield KEEP, extra, _AFTER[fits]
        elif turn.role[:1] == "s" and state == _NOTHING:
            yield KEEP, extra, _SYSTEM


def _lower_bounds(turns: list[Turn], goal: set[int], insert_last: bool) -> list[list[float]]:
    """What the turns from each place on must cost at least to reach ``goal``, by what was said before them."""

    def with_inserted(costs: list[float]) -> list[float]:
        return [min(cost, COSTS[INSERT] + costs[_AFTER[_NEXT[state]]]) for state, cost in enumerate(costs)]

    bounds = [[0 if state in goal else inf for state in _NEXT]]
    for _ in range(2 * insert_last):  # a system turn alone needs two more
        bounds[0] = with_inserted(bounds[0])
    for turn in reversed(turns):
        after = bounds[-1]
        bounds.append(with_inserted([min(cost + after[to] for _, cost, to in _choices(turn, state)) for state in _NEXT]))
    return bounds[::-1]


def search(turns: list[Turn], starts: dict[int, tuple[int, int]], goal: set[int], insert_last: bool) -> tuple[int, int, str] | None:
    """The best way through ``turns`` to a state of ``goal``: (cost, rank of its start, edits); None if there is none.

    ``starts`` has the cost of each state to start from, and its rank among the starts in the order of the
    edits that led there. Of equally cheap ways, the one with the least edits in ASCII order is best.
    ``insert_last`` allows to insert turns after the last one.
    """
    n, bounds = len(turns), _lower_bounds(turns, goal, insert_last)
    stack = [(0, state, cost, rank, "") for state, (cost, rank) in starts.items()]
    best: dict[tuple[int, int], tuple[int, int, str]] = {}  # of each node: cost, rank of the start, edits
    incumbent = (inf, 0, "")
    while stack:
        done, state, *way = stack.pop()
        cost, rank, edits = way = tuple(way)
        # Ways that must cost more, or as much with later edits, cannot win.
        if (cost + bounds[done][state], rank, edits) >= incumbent or best.get((done, state), incumbent) <= way:
            continue
        best[done, state] = way
        if done == n and state in goal:
            incumbent = way
            continue
        after = []
        if done < n or insert_last:
            after.append((done, _AFTER[_NEXT[state]], cost + COSTS[INSERT], rank, edits + INSERT))
        if done < n:
            after += [(done + 1, to, cost + more, rank, edits + edit) for edit, more, to in _choices(turns[done], state)]
        # The most promising one is on top.
        stack += sorted(after, key=lambda node: (node[2] + bounds[node[0]][node[1]], node[4]), reverse=True)
    return incumbent if incumbent[0] < inf else None


def apply(turns: Iterable[Turn], edits: str, state: int = _NOTHING) -> Iterator[tuple[str, str]]:
    """The (role, text) of the repaired turns. ``state`` is what was said before them."""
    rest = iter(turns)
    for edit in edits:
        turn = next(rest) if edit != INSERT else Turn("", "")
        if edit == DELETE:
            continue
        if edit == KEEP and state == _NOTHING and turn.role[:1] == "s":
            state = _SYSTEM
            yield turn.role, turn.text
            continue
        role = _NEXT[state]
        state = _AFTER[role]
        yield turn.role if edit == KEEP else _ROLES[role], turn.text


@dataclass
class Repair:
    """A repair so far: its cost, edits (with those before them), and the number and hash of the repaired turns."""

    cost: int = 0
    before: Repair | None = None
    edits: str = ""
    turns: int = 0
    digest: object = field(default_factory=hashlib.sha256)

    def followed_by(self, turns: list[Turn], cost: int, edits: str, state: int) -> Repair:
        """This repair with the edits of the next turns; ``state`` is what was said before them."""
        repair = Repair(cost, self, edits, self.turns, self.digest.copy())
        for role, text in apply(turns, edits, state):
            repair.digest.update(("\n" * (repair.turns > 0) + f"{role}:{text}").encode())
            repair.turns += 1
        return repair

    def audit(self) -> str:
        """The initials of all edits in order."""
        parts, at = [], self
        while at:
            parts.append(at.edits)
            at = at.before
        return "".join(reversed(parts))


def repair(turns: Iterable[Turn], window: int = WINDOW) -> Repair:
    """The cheapest repair of a conversation of any length."""
    rest = iter(turns)
    ranked = [(_NOTHING, Repair())]  # in the order of their edits
    some = [*islice(rest, window)]
    while True:
        following = [*islice(rest, window)]
        starts = {state: (so_far.cost, rank) for rank, (state, so_far) in enumerate(ranked)}
        if not following:
            cost, rank, edits = search(some, starts, _COMPLETE, insert_last=True)
            return ranked[rank][1].followed_by(some, cost, edits, ranked[rank][0])
        ends = {end: way for end in _NEXT if (way := search(some, starts, {end}, insert_last=False))}
        ranked = [
            (end, ranked[rank][1].followed_by(some, cost, edits, ranked[rank][0]))
            for end, (cost, rank, edits) in sorted(ends.items(), key=lambda found: found[1][1:])
        ]
        some = following


def _in_order(conversations: DataFrame, *more: str) -> DataFrame:
    """The turns of each conversation next to each other, by turn, nulls first, and then by role and text."""
    return conversations.repartition("conv_id").sortWithinPartitions("conv_id", *more, "turn", "role", "text")


def _filled(conversations: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    return conversations.select("conv_id", "turn", text("role"), text("text"))


def _stream(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slices(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _report(conv_id: int | None, rows: Iterable[tuple]) -> tuple:
    found: Counter = Counter()

    def read() -> Iterator[Turn]:
        before, initial = None, None
        for _, turn, role, text, repeated in rows:
            if before is not None:
                found["gaps"] += max(0, turn - before - 1)
            found["illegal"] += initial is not None and initial + role[:1] not in ("su", "ua", "au")
            before, initial = turn, role[:1]
            of_turn = Turn(role, text, fault(text, repeated))
            found[of_turn.fault] += 1
            yield of_turn

    repaired = repair(read())
    return conv_id, found["gaps"], *(found[name] for name in FAULTS), found["illegal"], repaired.cost, repaired.audit(), repaired.digest.hexdigest()


def reports(conversations: DataFrame) -> DataFrame:
    """What is wrong with each of ``conversations`` (conv_id, turn, role, text), and its cheapest repair.

    One row per conv_id: gaps (turn numbers missing between the first and the last), blank, duplicate and
    truncated (turns by their first fault), illegal (neighbours whose roles don't follow each other), cost,
    audit (the initials of the edits in order) and repaired_sha256 (of the repaired turns as ``role:text`` lines).

    A null role or text counts as one space, so the turn is blank or needs a role. Turns with a null number come
    first, ties are ordered by role and text, and rows without a conv_id are one conversation. Other columns are
    not read, and an empty table gives no row.
    """
    rows = _filled(conversations)
    # Copies are found by a sort of their own, since a task cannot remember all turns of a long conversation.
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = rows.withColumn("repeated", F.row_number().over(copies) > 1)

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched((_report(conv_id, own) for conv_id, own in groupby(_stream(batches), itemgetter(0))), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), _TYPES)], _NAMES)

    return _in_order(marked).mapInArrow(report, ", ".join(f"{name} {kind}" for name, kind in REPORT.items()))


def repaired(conversations: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """The turns of the repaired ``conversations``, as their ``reports`` say: conv_id, turn (from 0), role, text.

    ``found`` are those reports, if they are at hand. A conversation without any usable turn gives no row.
    """
    audits = (reports(conversations) if found is None else found).select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("kind")
    )
    rows = audits.union(_filled(conversations).withColumn("kind", F.lit(1)))

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, own in groupby(_stream(batches), itemgetter(0)):
            audit = next(own)[3]
            turns = apply((Turn(row[2], row[3]) for row in own), audit)
            for some in batched(((conv_id, number, *turn) for number, turn in enumerate(turns)), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), _TURN.values())], [*_TURN])

    return _in_order(rows, "kind").mapInArrow(edit, "conv_id long, turn long, role string, text string")


_NAMES = [*REPORT]
_TYPES = [pa.string() if kind == "string" else pa.int64() for kind in REPORT.values()]
_TURN = {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string()}
