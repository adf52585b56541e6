"""Runs of repeated words against a search of every period."""

import hashlib
import random

import numpy as np

from wikimaint.llm.repetitions import CommonExtensions, collapse_repetitions, find_runs, repetition_report


def every_run(words, repeats, least):
    """Tries each period from each word on."""
    out = set()
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            run = words[i:j + period]
            shorter = any(run[q:] == run[:-q] for q in range(1, period))
            if j > i and len(run) >= max(least, repeats * period) and not shorter:
                out.add((i, len(run), period))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_of_every_period():
    draw = random.Random(3)
    for _ in range(1500):
        kinds = draw.choice([1, 2, 3, 5])
        words = [draw.randrange(kinds) for _ in range(draw.randint(1, 60))]
        if draw.random() < 0.6:
            part = [draw.randrange(kinds) for _ in range(draw.randint(1, 7))]
            at = draw.randrange(len(words))
            words[at:at] = part * draw.randint(2, 8)
        for repeats, least in ((4, 6), (2, 2)):
            assert [tuple(r) for r in find_runs(np.array(words), repeats, least).tolist()] \
                == every_run(words, repeats, least), words


def test_common_extensions():
    draw = random.Random(4)
    words = np.array([draw.randrange(2) for _ in range(80)])
    pairs = [(i, j) for i in range(81) for j in range(81) if i != j]
    a, b = (np.array(x) for x in zip(*pairs))
    for i, j, found in zip(a.tolist(), b.tolist(), CommonExtensions(words)(a, b).tolist()):
        size = 0
        while max(i, j) + size < 80 and words[i + size] == words[j + size]:
            size += 1
        assert found == size


def test_reports(spark):
    rows = [(1, "so it goes " * 5 + "and ends"), (2, None), (3, "  "), (4, "Ha ha Ha ha Ha ha Ha ha"),
            (5, "a b c d e f"), (5, "a b c d e f"), (None, "no\tno\nno no no no"), (6, "x " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in repetition_report(docs).collect()}
    best = {k: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for k, r in got.items()}
    none = (0, None, None, None, None)
    assert best == {1: (1, 0, 15, 3, 5000), 2: none, 3: none, 4: (1, 0, 8, 2, 4000), 5: none,
                    None: (1, 0, 6, 1, 6000), 6: (1, 0, 30_000, 1, 30_000_000)}
    assert got[1].runs_sha256 == hashlib.sha256(b"0,15,3\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"so it goes and ends").hexdigest()
    assert repetition_report(docs).count() == len(rows)
    texts = {r.doc_id: r.text for r in collapse_repetitions(docs).collect()}
    assert texts == {1: "so it goes and ends", 2: "", 3: "", 4: "Ha ha", 5: "a b c d e f", None: "no", 6: "x"}
    assert repetition_report(docs.limit(0)).collect() == []


def test_ties_go_to_the_first_run(spark):
    docs = spark.createDataFrame([(1, "a " * 6 + "x " + "b c " * 6 + "y " + "d " * 6)], "doc_id long, text string")
    row = repetition_report(docs).first()
    assert (row.n_runs, row.start, row.period) == (3, 0, 1)
