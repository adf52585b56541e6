"""Conversation repair against a search of all edits. All turns are made up for the tests."""

import hashlib
import random
import re

from wikimaint.llm import conversations
from wikimaint.llm.conversations import Repair, repair_report, repaired_turns

RIGHT = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id long, turn int, role string, text string, edit string"


def cheapest(turns):
    """Cost, audit and roles of the best edits, trying all of them."""
    best = (2 * len(turns), "D" * len(turns), "")

    def go(i, roles, cost, audit):
        nonlocal best
        for new in ("", "u", "a", "ua"):
            now, spent, marks = roles + new, cost + 5 * len(new), audit + "I" * len(new)
            if spent > best[0]:
                continue
            if i == len(turns):
                if RIGHT.match(now):
                    best = min(best, (spent, marks, now))
                continue
            role, unwanted, truncated = turns[i]
            go(i + 1, now, spent + 2, marks + "D")
            if not unwanted:
                spent += 5 * truncated
                go(i + 1, now + role[0], spent, marks + "K")
                go(i + 1, now + "u", spent + 1, marks + "R")
                go(i + 1, now + "a", spent + 1, marks + "R")

    go(0, "", 0, "")
    return best


def repair(turns):
    edits = []
    work = Repair(lambda edit, number, role, text: edits.append((edit, role[:1])))
    for role, unwanted, truncated in turns:
        work.add(role, "", unwanted, truncated)
    return work.finish(), "".join(e for e, _ in edits), "".join(r for e, r in edits if e != "D")


def made_up(draw, size):
    out = []
    for _ in range(size):
        unwanted = draw.random() < 0.15
        out.append((draw.choice(["system", "user", "assistant", "user", "assistant", " "]), unwanted,
                    not unwanted and draw.random() < 0.2))
    return out


def test_repairs_are_the_cheapest_of_all():
    draw = random.Random(5)
    for _ in range(500):
        turns = made_up(draw, draw.randint(0, 5))
        assert repair(turns) == cheapest(turns), turns


def test_letting_turns_go_early_changes_nothing(monkeypatch):
    draw = random.Random(6)
    for _ in range(50):
        turns = made_up(draw, draw.randint(100, 300))
        found = []
        for waiting in (5, 48, 10 ** 9):
            monkeypatch.setattr(conversations, "WAITING", waiting)
            found.append(repair(turns))
        assert found[0] == found[1] == found[2]


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello!", "x"),
        (2, 0, "system", "Be kind.", "x"), (2, 2, "user", "Why?", "x"), (2, 3, "user", "Why?", "x"),
        (2, 5, "user", "Because.", "x"),
        (3, None, "assistant", None, "x"), (3, 4, None, "Cut off", "x"),
        (4, 1, "assistant", "Yes.", "x"), (4, 2, "user", " \t", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Hello!")),
        2: (2, 0, 1, 0, 2, 3, "KKDR", digest("system:Be kind.\nuser:Why?\nassistant:Because.")),
        3: (0, 1, 0, 1, 1, 4, "DD", digest("")),
        4: (0, 1, 0, 0, 0, 4, "DD", digest("")),
    }
    repaired = sorted(map(tuple, repaired_turns(turns).collect()))
    assert repaired == [
        (1, 0, "user", "Hi.", "K"), (1, 1, "assistant", "Hello!", "K"), (2, 0, "system", "Be kind.", "K"),
        (2, 1, "user", "Why?", "K"), (2, 2, "assistant", "Because.", "R")]
    assert repair_report(turns.limit(0)).collect() == []


def test_a_long_conversation_and_repeated_rows(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "x") for i in range(20_000)]
    row = repair_report(spark.createDataFrame(rows + rows[:10], SCHEMA)).first()
    assert (row.duplicate, row.cost, len(row.audit), row.audit.count("D")) == (10, 20, 20_010, 10)
