"""Repairs conversations so that their roles alternate as training needs them.

A conversation is right when its roles follow this grammar::

    conversation -> (nothing) | dialogue
    dialogue     -> opening user assistant | dialogue user assistant
    opening      -> (nothing) | system

The parser is a generalised LR parser that may also edit: each turn can be kept,
given another role or deleted, and empty turns can be inserted. It follows all
stacks of the LR automaton at once, as one graph in which stacks share what lies
below their tops. Stacks that become equal are merged into the one with the
least cost and, of several, the least audit (the edits' initials in order).

Turns arrive in order and no conversation is held whole: as soon as all stacks
agree on the first edits, those are carried out and their turns let go.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The LR automaton of the grammar above. Roles stand by their initials.
SHIFT = {"start": {"s": "system"}, "opening": {"u": "opening user"}, "opening user": {"a": "first pair"},
         "dialogue": {"u": "dialogue user"}, "dialogue user": {"a": "next pair"}}
# State on top: how many states the rule takes off, and what goes on instead.
REDUCE = {"system": (1, "opening"), "first pair": (3, "dialogue"), "next pair": (3, "dialogue")}
ACCEPTED = {"start", "dialogue"}

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
# A turn that stays although its end is missing.
TRUNCATED = 5
# From any stack, two inserted turns at most make up for what another stack is
# ahead, so stacks that cost more than that beyond the best never win.
BEHIND = 2 * INSERT

ROLES = {"u": "user", "a": "assistant"}
SPACES = " \t\n\v\f\r"
# Edits are carried out in bunches of about this many.
WAITING = 48

Stack = tuple  # (state, stack below)
BOTTOM: Stack = ("start", None)


@lru_cache(maxsize=None)
def advance(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn of ``role``; None where the grammar forbids it."""
    if stack == BOTTOM and role != "s":
        stack = ("opening", BOTTOM)  # the opening may be nothing
    state = SHIFT[stack[0]].get(role)
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        taken, state = REDUCE[state]
        for _ in range(taken):
            stack = stack[1]
        stack = (state, stack)
    return stack


def offer(tops: dict[Stack, tuple[int, str]], stack: Stack | None, way: tuple[int, str]) -> bool:
    """Merge one way to reach ``stack`` into ``tops``; whether it is the best so far."""
    if stack is None or (stack in tops and tops[stack] <= way):
        return False
    tops[stack] = way
    return True


def with_inserts(tops: dict[Stack, tuple[int, str]]) -> dict[Stack, tuple[int, str]]:
    """``tops`` and what inserted turns make of them."""
    tops = dict(tops)
    least = min(cost for cost, _ in tops.values())
    open_stacks = list(tops)
    while open_stacks:
        stack = open_stacks.pop()
        cost, audit = tops[stack]
        if cost + INSERT <= least + BEHIND:
            for role in ROLES:
                after = advance(stack, role)
                if offer(tops, after, (cost + INSERT, audit + "I")):
                    open_stacks.append(after)
    return tops


class Repair:
    """Repairs one conversation, turn by turn.

    ``done`` gets ``(edit, number, role, text)`` of each edit once it is settled,
    in order; ``number`` counts the turns that stay.
    """

    def __init__(self, done):
        self.done = done
        self.tops: dict[Stack, tuple[int, str]] = {BOTTOM: (0, "")}
        self.waiting: deque[tuple[str, str]] = deque()
        self.last = ""  # initial of the last turn that stayed
        self.number = 0

    def add(self, role: str, text: str, unwanted: bool, truncated: bool) -> None:
        """Take the next turn; ``unwanted`` ones are always deleted."""
        tops: dict[Stack, tuple[int, str]] = {}
        extra = TRUNCATED if truncated else 0
        for stack, (cost, audit) in with_inserts(self.tops).items():
            offer(tops, stack, (cost + DELETE, audit + "D"))
            if not unwanted:
                offer(tops, advance(stack, role[:1]), (cost + KEEP + extra, audit + "K"))
                for other in ROLES:
                    offer(tops, advance(stack, other), (cost + REROLE + extra, audit + "R"))
        most = min(cost for cost, _ in tops.values()) + BEHIND
        self.tops = {stack: way for stack, way in tops.items() if way[0] <= most}
        self.waiting.append((role, text))
        if len(self.waiting) % WAITING == 0:
            settled = commonprefix([audit for _, audit in self.tops.values()])
            self._carry_out(settled)
            self.tops = {stack: (cost, audit[len(settled):]) for stack, (cost, audit) in self.tops.items()}

    def finish(self) -> int:
        """Carry out the remaining edits and return the cost of all."""
        cost, audit = min(way for stack, way in with_inserts(self.tops).items() if stack[0] in ACCEPTED)
        self._carry_out(audit)
        return cost

    def _carry_out(self, audit: str) -> None:
        for edit in audit:
            role, text = ("", "") if edit == "I" else self.waiting.popleft()
            if edit in "IR":
                role = ROLES["a" if self.last == "u" else "u"]
            self.done(edit, self.number, role, text)
            if edit != "D":
                self.last = role[:1]
                self.number += 1


def _turns_in_order(turns: DataFrame) -> DataFrame:
    """All turns, each conversation's together and in order, nulls as one space,
    with ``seen``: whether role and text occurred before in the conversation."""
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                          F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (filled.withColumn("seen", F.row_number().over(same) > 1)
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "seen"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conv_id, turn, role, text, seen)`` of each turn, and ``None`` after each conversation."""
    last, started = None, False
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if started and row[0] != last:
                yield None
            last, started = row[0], True
            yield row
    if started:
        yield None


def _fault(text: str, seen: bool) -> str | None:
    body = text.rstrip(SPACES)
    return "blank" if not body else "duplicate" if seen else "truncated" if body[-1] not in ".!?" else None


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, edit`` of every repaired conversation.

    ``turn`` numbers the turns anew from 0. ``edit`` is K (kept), R (other role)
    or I (inserted, without text). Blank turns and repeated ones are deleted.
    Turns are taken in the order of ``turn`` (nulls first, then by role and
    text); null roles and texts count as one space. Conversations of which
    nothing stays give no row.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        current = work = None

        def done(edit: str, number: int, role: str, text: str) -> None:
            if edit != "D":
                out.append((current, number, role, text, edit))

        for row in _conversations(batches):
            if row is None:
                work.finish()
                work = None
            else:
                if work is None:
                    current, work = row[0], Repair(done)
                fault = _fault(row[3], row[4])
                work.add(row[2], row[3], fault in ("blank", "duplicate"), fault == "truncated")
            if len(out) >= 1000 or (work is None and out):
                yield _batch(out, names, types)
                out.clear()

    kind = turns.schema["conv_id"].dataType
    names = ["conv_id", "turn", "role", "text", "edit"]
    types = [None, pa.int64(), pa.string(), pa.string(), pa.string()]
    schema = f"conv_id {kind.simpleString()}, turn long, role string, text string, edit string"
    return _turns_in_order(turns).mapInArrow(repair, schema)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_report(turns: DataFrame) -> DataFrame:
    """What each conversation lacks and what repairing it takes, a row per ``conv_id``.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the turns with that first fault,
    ``illegal`` the neighbours whose roles may not follow each other. ``cost``
    and ``audit`` belong to the cheapest edits, ``repaired_sha256`` digests the
    lines ``role:text`` that :func:`repaired_turns` gives. Turns are taken as
    described there.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        work = None
        for row in _conversations(batches):
            if row is None:
                cost = work.finish()
                out.append((current, count["gaps"], count["blank"], count["duplicate"], count["truncated"],
                            count["illegal"], cost, "".join(edits), digest.hexdigest()))
                work = None
                if len(out) == 1000:
                    yield _batch(out, names, types)
                    out.clear()
                continue
            if work is None:
                current, before, turn = row[0], None, None
                count = dict.fromkeys(COUNTS, 0)
                edits: list[str] = []
                digest = hashlib.sha256()

                def done(edit: str, place: int, role: str, text: str, edits=edits, digest=digest) -> None:
                    edits.append(edit)
                    if edit != "D":
                        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())

                work = Repair(done)
            _, number, role, text, seen = row
            if before is not None and before + role[:1] not in ("su", "ua", "au"):
                count["illegal"] += 1
            if turn is not None and number != turn:
                count["gaps"] += number - turn - 1
            before, turn = role[:1], number
            fault = _fault(text, seen)
            if fault:
                count[fault] += 1
            work.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
        if out:
            yield _batch(out, names, types)

    kind = turns.schema["conv_id"].dataType
    names = ["conv_id", *COUNTS, "audit", "repaired_sha256"]
    types = [None] + [pa.int64()] * len(COUNTS) + [pa.string()] * 2
    schema = f"conv_id {kind.simpleString()}, {' long, '.join(COUNTS)} long, audit string, repaired_sha256 string"
    return _turns_in_order(turns).mapInArrow(report, schema)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType | None]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names)
