"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from lexridge.llm.conversations import Turn, fault, repair, repaired, reports

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def turns_of(rows: list[tuple[str, str]]) -> list[Turn]:
    return [Turn(role, text, fault(text, (role, text) in rows[:at])) for at, (role, text) in enumerate(rows)]


def brute(turns: list[Turn]) -> tuple[int, str, str]:
    """The cheapest of all repairs with up to two insertions in a row: cost, audit, text."""
    inserted = ["", "u", "a", "ua", "au"]
    found = []
    for edits in product(("D", "K", "u", "a"), repeat=len(turns)):
        if any(turn.fault in ("blank", "duplicate") and edit != "D" for turn, edit in zip(turns, edits)):
            continue
        for gaps in product(inserted, repeat=len(turns) + 1):
            cost, audit, lines = 0, "", []
            for gap, edit, turn in zip(gaps, (*edits, ""), (*turns, None)):
                cost, audit = cost + 2 * len(gap), audit + "I" * len(gap)
                lines += [({"u": "user", "a": "assistant"}[role], "") for role in gap]
                if edit:
                    cost += {"D": 3, "K": 0}.get(edit, 2) + (edit != "D" and turn.fault == "truncated")
                    audit += edit if edit in "DK" else "R"
                    lines += [] if edit == "D" else [({"K": turn.role, "u": "user", "a": "assistant"}[edit], turn.text)]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
                found.append((cost, audit, "\n".join(map(":".join, lines))))
    return min(found)


def test_repair_is_the_cheapest_of_all():
    choose = random.Random(5)
    for size in [0, 1, 1, *[2] * 80, *[3] * 25]:
        rows = [(choose.choice(["user", "assistant", "system", " ", "tool"]), choose.choice(["Hi.", "No end", "", "So?"])) for _ in range(size)]
        turns = turns_of(rows)
        cost, audit, text = brute(turns)
        for window in (1, 2, 64):
            found = repair(turns, window)
            assert (found.cost, found.audit(), found.digest.hexdigest()) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), rows


@pytest.mark.parametrize("roles", ["u", "ua", "au", "x", "uas", "uua", "sxua"])
def test_long_conversations_don_t_depend_on_the_window(roles):
    choose, names = random.Random(7), {"u": "user", "a": "assistant", "s": "system", "x": "other"}
    turns = [Turn(names[choose.choice(roles)], f"Turn {n}", choose.choice([None, None, None, "blank", "truncated"])) for n in range(700)]
    whole = repair(turns, 1000)
    for window in (1, 3, 64, 699, 700):
        found = repair(turns, window)
        assert (found.cost, found.audit(), found.digest.hexdigest()) == (whole.cost, whole.audit(), whole.digest.hexdigest())


def test_reports_and_repaired_turns(spark):
    columns = "conv_id long, turn long, role string, text string, cost long, repeated int"
    rows = [
        (1, 0, "system", "Be kind.", 1, 1), (1, 1, "user", "Hello?", 1, 1), (1, 1, "user", "Hello?", 1, 1), (1, 5, "assistant", "Hello", 1, 1),
        (2, 3, None, "Who speaks?", None, None), (2, None, "user", None, None, None),
        (3, 0, "user", "", 0, 0), (None, 0, "user", "Is anyone here?", 0, 0),
    ]
    conversations = spark.createDataFrame(rows, columns)
    found = {row.conv_id: row for row in reports(conversations).collect()}
    assert tuple(found[1])[:8] == (1, 3, 0, 1, 1, 1, 4, "KKDK")
    assert tuple(found[2])[:8] == (2, 0, 1, 0, 0, 1, 6, "DD")
    assert tuple(found[3])[1:8] == (0, 1, 0, 0, 0, 3, "D") and found[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[None].audit == "KI"
    turns = sorted(map(tuple, repaired(conversations).collect()), key=repr)
    assert turns == sorted([
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello"),
        (None, 0, "user", "Is anyone here?"), (None, 1, "assistant", ""),
    ], key=repr)
    text = "\n".join(f"{role}:{text}" for conv_id, _, role, text in turns if conv_id == 1)
    assert found[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert reports(conversations.limit(0)).count() == repaired(conversations.limit(0)).count() == 0
