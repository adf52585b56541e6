"""Finds stretches of text that repeat the same words over and over.

A run is a stretch of words in which words ``period`` apart are equal, which no
neighbouring word extends. Every run contains a copy of its period that is
smaller than all its other rotations (its Lyndon root), under one of the two
orders of the words. The longest such word from a position ends where the next
smaller suffix begins. So each position gives two candidates, and each is
extended in both directions as far as the words go on repeating.

How far two positions agree is the depth of the lowest common ancestor of their
leaves in a suffix tree; one tree of the text serves forwards, one of its
reversal backwards. Trees are built with Ukkonen's algorithm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wikimaint.llm.text import arrow_map

# Shortest run in words, and how often it repeats its period at least.
LEAST_WORDS = 6
LEAST_REPEATS = 4

NO_RUNS = np.zeros((0, 3), np.int64)


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], dict[int, int], int]:
    """Suffix tree of ``words``, whose last one occurs nowhere else.

    Returns where the edge into each node starts and stops in ``words`` and
    the children: ``children[node * width + word]`` is the child whose edge
    starts with ``word``. Node 0 is the root.
    """
    size, width = len(words), max(words) + 1
    start, stop, link, children = [0], [0], [0], {}
    node = edge = length = pending = 0
    for i, word in enumerate(words):
        pending += 1
        split = 0  # the inner node whose suffix link is still unknown
        while pending:
            if length == 0:
                edge = i
            key = node * width + words[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(start)
                start.append(i)
                stop.append(size)
                link.append(0)
                link[split] = node
                split = 0
            else:
                first = start[child]
                whole = (stop[child] if stop[child] <= i else i + 1) - first
                if length >= whole:  # walk down the edge
                    edge += whole
                    length -= whole
                    node = child
                    continue
                if words[first + length] == word:  # this suffix is in the tree, and so are all shorter ones
                    length += 1
                    link[split] = node
                    break
                inner = len(start)
                children[key] = inner
                children[inner * width + words[first + length]] = child
                children[inner * width + word] = inner + 1
                start += [first, i]
                stop += [first + length, size]
                link += [0, 0]
                start[child] = first + length
                link[split] = inner
                split = inner
            link[0] = 0  # the root has none
            pending -= 1
            if node == 0 and length:
                length -= 1
                edge = i - pending + 1
            else:
                node = link[node]
    return start, stop, children, width


class CommonExtensions:
    """How many words from two positions on are equal, in constant time.

    Holds the Euler tour of the suffix tree of ``words``. Of the inner nodes
    that the tour visits between two neighbouring leaves, only the shallowest
    can be an ancestor that leaves on both sides share, so only its depth is
    kept; the least of these between two leaves is the depth of their lowest
    common ancestor.
    """

    def __init__(self, words: np.ndarray):
        text = (words + 1).tolist() + [0]  # the end is smaller than every word
        start, stop, children, width = suffix_tree(text)
        keys = np.sort(np.fromiter(children, np.int64, len(children)))
        below = [children[k] for k in keys.tolist()]
        bounds = np.searchsorted(keys, np.arange(len(start) + 1) * width).tolist()
        order, depths = [], []
        shallowest = 0
        visits = [(0, 0, 0)]
        while visits:
            node, above, depth = visits.pop()
            if above < shallowest:
                shallowest = above
            a, b = bounds[node], bounds[node + 1]
            if a == b:
                order.append(len(text) - depth)
                depths.append(shallowest)
                shallowest = len(text)
            else:
                for child in reversed(below[a:b]):
                    visits.append((child, depth, depth + stop[child] - start[child]))
        self.rank = np.empty(len(text), np.int64)
        self.rank[order] = np.arange(len(text))
        # least[k][i]: the smallest of the 2**k depths from i on.
        self.least = [np.array(depths, np.int32)]
        while 2 * (half := 1 << len(self.least) - 1) <= len(text):
            row = self.least[-1]
            self.least.append(np.minimum(row[:-half], row[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from each pair of different positions on."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            own = level == k
            row = self.least[k]
            out[own] = np.minimum(row[low[own]], row[high[own] - (1 << k)])
        return out


def next_smaller(values: list[int]) -> list[int]:
    """Position of the next smaller value after each one; their number if there is none."""
    out = [len(values)] * len(values)
    waiting: list[int] = []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            out[waiting.pop()] = i
        waiting.append(i)
    return out


def runs_within(words: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """``start, length, period`` of every run of ``words`` (numbers from 0) that
    has ``least`` words and ``repeats`` periods, for at least two periods."""
    size = len(words)
    forward, backward = CommonExtensions(words), CommonExtensions(words[::-1])
    rank = forward.rank
    at = np.arange(size)
    # Suffixes rise in one order of the words where they fall in the other; the end counts as a word.
    ends = np.concatenate([next_smaller(rank.tolist())[:size], next_smaller((-rank).tolist())[:size]])
    start = np.concatenate([at, at])[ends <= size]
    ends = ends[ends <= size]
    period = ends - start
    first = start - backward(size - start, size - ends)
    length = ends + forward(start, ends) - first
    found = length >= np.maximum(least, repeats * period)
    return np.unique(np.stack([first[found], length[found], period[found]], 1), axis=0)


def repeated_stretches(words: np.ndarray, repeats: int, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches that can hold runs.

    A run has each of its words ``repeats`` times. So words that are rarer
    within a stretch lie in no run, and no run crosses them; a stretch is cut
    there until it has no such word.
    """
    stretch = np.zeros(len(words), np.int64)
    at = np.arange(len(words))
    while len(at):
        _, group, sizes = np.unique(stretch * (len(words) + 1) + words[at], return_inverse=True, return_counts=True)
        often = sizes[group] >= repeats
        at = at[often]
        new = np.ones(len(at), bool)
        new[1:] = at[1:] != at[:-1] + 1
        stretch = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        if often.all():
            for a, b in zip(at[starts].tolist(), np.diff(np.append(starts, len(at))).tolist()):
                yield a, a + b
            return
        long = np.diff(np.append(starts, len(at)))[stretch] >= least
        at, stretch = at[long], stretch[long]


def find_runs(words: np.ndarray, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> np.ndarray:
    """``start, length, period`` of every run of ``words``, sorted by start and period."""
    found = [runs_within(np.unique(words[a:b], return_inverse=True)[1], repeats, least) + [a, 0, 0]
             for a, b in repeated_stretches(words, repeats, least)]
    if not found:
        return NO_RUNS
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The words of ``text`` in UTF-8 and its runs."""
    words = (text or "").encode().split()
    if len(words) < LEAST_WORDS:
        return words, NO_RUNS
    first: dict[bytes, int] = {}
    return words, find_runs(np.fromiter(map(first.setdefault, words, count()), np.int64, len(words)))


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """``words`` joined by single spaces, every run shortened to its first period."""
    if len(runs):
        borders = np.zeros(len(words) + 1, np.int64)
        np.add.at(borders, runs[:, 0] + runs[:, 2], 1)
        np.add.at(borders, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(borders[:-1]) == 0).tolist()]
    return b" ".join(words)


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with every run of repeated words shortened to its first
    period and words joined by single spaces. Null texts become empty."""
    def collapse(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [collapsed(*text_runs(text.as_py())).decode() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return arrow_map(docs.select("doc_id", "text"), f"doc_id {kind}, text string", collapse)


def repetition_report(docs: DataFrame) -> DataFrame:
    """The runs of each text, one row per row of ``docs``.

    ``start, length, period`` and ``exponent_milli`` (thousandths of length by
    period) belong to the run that repeats most, of several the first and then
    the one of the shortest period; they are null without a run.
    ``runs_sha256`` digests the lines ``start,length,period`` of all runs,
    ``collapsed_sha256`` the text that :func:`collapse_repetitions` gives. Null
    texts count as empty, repeated rows stay repeated.
    """
    numbers = ["n_runs", "start", "length", "period", "exponent_milli"]

    def report(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows: list[list[int | None]] = []
        listed, kept = [], []
        for text in batch.column("text"):
            words, runs = text_runs(text.as_py())
            most = [None] * 4
            if len(runs):
                start, length, period = runs[np.argmax(runs[:, 1] / runs[:, 2])].tolist()
                most = [start, length, period, 1000 * length // period]
            rows.append([len(runs), *most])
            lines = "".join([f"{a},{b},{c}\n" for a, b, c in runs.tolist()])
            listed.append(hashlib.sha256(lines.encode()).hexdigest())
            kept.append(hashlib.sha256(collapsed(words, runs)).hexdigest())
        columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(numbers))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *columns, pa.array(listed, pa.string()), pa.array(kept, pa.string())],
            ["doc_id", *numbers, "runs_sha256", "collapsed_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {' long, '.join(numbers)} long, runs_sha256 string, collapsed_sha256 string"
    return arrow_map(docs.select("doc_id", "text"), schema, report)
