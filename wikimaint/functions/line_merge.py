"""Three-way merge of texts by lines."""

from __future__ import annotations

from collections import defaultdict
from math import isqrt

Change = tuple[int, int, list[str]]  # first base line, line after the last, lines instead


class CommonLines:
    """Length of the longest common subsequence of two texts' remaining lines.

    A row has a bit for each line of ``b``: the zeros among its low ``m - j``
    bits count the lines common to ``b[j:]`` and to the lines of ``a`` from the
    row's on. Only every so many rows are kept; those between are computed again
    when they are asked for.
    """

    def __init__(self, a: list[str], b: list[str]):
        self.a, self.size = a, len(b)
        self.full = (1 << len(b)) - 1
        self.places: dict[str, int] = defaultdict(int)
        for j, line in enumerate(reversed(b)):
            self.places[line] |= 1 << j
        self.step = isqrt(len(a)) + 1
        row, self.kept = self.full, {len(a): self.full}
        for i in range(len(a) - 1, -1, -1):
            row = self._above(row, i)
            if i % self.step == 0:
                self.kept[i] = row
        self.block: dict[int, int] = {}

    def _above(self, row: int, i: int) -> int:
        both = row & self.places.get(self.a[i], 0)
        return ((row + both) | (row - both)) & self.full

    def __call__(self, i: int, j: int) -> int:
        """Lines common to ``a[i:]`` and ``b[j:]``."""
        if i not in self.block:
            end = min(len(self.a), (i // self.step + 1) * self.step)
            row = self.kept[end]
            self.block = {end: row}
            for k in range(end - 1, i // self.step * self.step - 1, -1):
                row = self.block[k] = self._above(row, k)
        left = self.size - j
        return left - (self.block[i] & ((1 << left) - 1)).bit_count()


def matching_lines(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """The longest common subsequence as pairs of line numbers; of several, the
    one whose numbers are smaller where they first differ."""
    pairs: list[tuple[int, int]] = []
    while len(pairs) < min(len(a), len(b)) and a[len(pairs)] == b[len(pairs)]:
        pairs.append((len(pairs), len(pairs)))
    start = len(pairs)
    a, b = a[start:], b[start:]
    common = CommonLines(a, b)
    where: dict[str, list[int]] = defaultdict(list)
    for j in range(len(b) - 1, -1, -1):
        where[b[j]].append(j)
    j = 0
    left = common(0, 0) if a else 0
    for i, line in enumerate(a):
        if not left:
            break
        later = where.get(line, [])
        while later and later[-1] < j:
            later.pop()
        if later and common(i + 1, later[-1] + 1) == left - 1:
            j = later[-1]
            pairs.append((start + i, start + j))
            j += 1
            left -= 1
    return pairs


def changes(base: list[str], other: list[str]) -> list[Change]:
    """What turns ``base`` into ``other``, a change for each gap between matches."""
    out = []
    i = j = 0
    for a, b in [*matching_lines(base, other), (len(base), len(other))]:
        if i < a or j < b:
            out.append((i, a, other[j:b]))
        i, j = a + 1, b + 1
    return out


def merge(base: str, edited: str, current: str) -> str | None:
    """``base`` with the changes of both other texts; None if any of them clash.

    Changes clash unless they are the same or a line of ``base`` lies between them.
    """
    lines = base.split("\n")
    mine, theirs = changes(lines, edited.split("\n")), changes(lines, current.split("\n"))
    merged: list[Change] = []
    for change in sorted(mine + theirs, key=lambda c: (c[0], c[1])):
        if merged and merged[-1] == change:
            continue
        if merged and change[0] <= merged[-1][1]:
            return None
        merged.append(change)
    for first, end, new in reversed(merged):
        lines[first:end] = new
    return "\n".join(lines)
