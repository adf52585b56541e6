"""Backtests, merges, rollbacks, owed reminders, the text store and title search."""

from __future__ import annotations

import datetime as dt
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.builders import T0, page, rev, wiki_of
from tests.helpers import duckdb_rows
from wikimaint import load_wiki
from wikimaint.functions.line_merge import matching_lines, merge
from wikimaint.operators.graph import merged_below
from wikimaint.plans import (
    graphs, merging, patrol_history, rollback, text_store)


def at(minute: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minute)


def test_each_redirect_meets_the_list_of_its_time(spark):
    changes = [(3, "Ann", at(10), 0), (1, "Ann", at(0), 1), (2, "Ann", at(5), 1), (4, "Ann", at(20), 1),
               (5, "Ann", at(20), 0), (6, "bo", at(0), 1)]
    reviews = [(i, "A_b", "Zebra", actor, at(m), 1) for i, (actor, m) in enumerate(
        [(1, -1), (1, 0), (1, 9), (1, 10), (1, 20), (1, 30), (2, 5), (3, 5)])]
    reviews += [(8, "A_b", "A b", 2, at(0), 0), (9, "A_b", None, 1, at(1), None)]
    w = wiki_of(spark, allowlist_change=changes, redirect_review=reviews,
                wiki_actor=[(1, 1, "Ann"), (2, 2, "Bo")])
    got = {r.rr_id: (r.user, r.reason, r.accepted) for r in patrol_history.patrol_backtest(w).collect()}
    auto = "Autopatrol redirect"
    assert [got[i][1] for i in range(10)] == [None, auto, auto, None, None, None, None, None, "Rule A", auto]
    assert got[7] == (None, None, True) and got[9][2] is False


def test_rollback_restores_the_text_before_the_last_run(spark, scratch):
    revs = [rev(1, 1, "a", 2, at(1)), rev(2, 1, "b", 1, at(2)), rev(3, 1, None, 3, at(3)), rev(3, 1, None, 3, at(3)),
            rev(4, 2, None, 2, at(1)), rev(5, 2, "x", 1, at(2)), rev(6, 3, "only", 1, at(1)),
            rev(7, 4, "a", 1, at(1)), rev(8, 4, "b", 2, at(2))]
    w = wiki_of(spark, page_revision=revs, wiki_page=[page(i, 0, f"P_{i}") for i in range(1, 5)],
                wiki_actor=[(1, 1, "Bot"), (3, 3, "Bot"), (2, 2, "Ann")])
    rows = rollback.publish_rollback(w, scratch, "Bot").collect()
    assert [(r.page_id, r.title, r.base_rev_id, r.restored_rev_id, r.old_content, r.new_content, r.changed)
            for r in rows] == [(1, "P 1", 3, 1, None, "a", True)]
    assert [r.page_id for r in spark.read.parquet(f"{scratch}/hidden").collect()] == [2]


def test_stored_revisions_read_back_exactly(spark, data_root, scratch):
    w = load_wiki(spark, f"{data_root}/odd")
    half = w.with_table("page_revision", w.page_revision.filter("rev_id % 3 > 0"))
    for dump in (half, w, w):
        text_store.add_revisions(dump, scratch)
    back = text_store.read_revisions(spark, scratch).select(w.page_revision.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, w.page_revision.distinct().collect()), key=repr)
    texts = spark.read.parquet(f"{scratch}/texts/*/rows")
    assert texts.count() == w.page_revision.filter("content is not null").select("content").distinct().count()


def smallest_match(a, b):
    """The longest common subsequence with the smallest line numbers, by definition."""
    @cache
    def length(i, j):
        if i == len(a) or j == len(b):
            return 0
        return max(length(i + 1, j), length(i, j + 1), 1 + length(i + 1, j + 1) if a[i] == b[j] else 0)

    out, i, j = [], 0, 0
    while left := length(i, j):
        i, j = next((x, y) for x in range(i, len(a)) for y in range(j, len(b))
                    if a[x] == b[y] and length(x + 1, y + 1) == left - 1)
        out.append((i, j))
        i, j = i + 1, j + 1
    return out


def test_matching_lines():
    draw = random.Random(1)
    for _ in range(3000):
        kinds = "abcdefg"[:draw.randint(2, 7)]
        a = [draw.choice(kinds) for _ in range(draw.randint(0, 9))]
        b = [draw.choice(kinds) for _ in range(draw.randint(0, 9))]
        assert matching_lines(a, b) == smallest_match(a, b), (a, b)


@pytest.mark.parametrize("edited,current,merged", [
    ("A\nb\nc\nd", "a\nb\nc\nD", "A\nb\nc\nD"),
    ("A\nb\nc\nd", "a\nB\nc\nd", None),  # no line between the changes
    ("A\nb\nc\nd", "A\nb\nc\nd", "A\nb\nc\nd"),
    ("A\nb\nc\nd", "Z\nb\nc\nd", None),
    ("a\nx\nb\nc\nd", "a\ny\nb\nc\nd", None),
    ("a\nb\nc", "new\na\nb\nc\nd", "new\na\nb\nc"),
    ("", "a\nb\nc\nd\n", None),
])
def test_merge(edited, current, merged):
    assert merge("a\nb\nc\nd", edited, current) == merged


def test_merged_edits(spark, scratch):
    rows = [(1, 7, T0, "a\nb\nc", "A\nb\nc", "a\nb\nC"), (2, 7, T0, "a", "b", "b"), (3, 8, T0, "a", "b", "c"),
            (4, 9, T0, "a", "b", None)]
    w = wiki_of(spark, edit_conflict=rows)
    got = {tuple(r) for r in merging.publish_merged_edits(w, scratch).collect()}
    assert got == {(1, 7, "applied", "A\nb\nC"), (2, 7, "unchanged", "b"), (3, 8, "conflict", "c"), (4, 9, "conflict", None)}
    assert [r.ec_id for r in spark.read.parquet(f"{scratch}/edits").collect()] == [1]
    assert {r.ec_id for r in spark.read.parquet(f"{scratch}/conflicts").collect()} == {3, 4}


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_category_trees(spark, data_root):
    location = f"{data_root}/odd"
    got = {r.category: r.pages for r in graphs.category_tree_page_counts(load_wiki(spark, location)).collect()}
    want = dict(duckdb_rows(location, graphs.CATEGORY_TREE_PAGE_COUNTS_SQL)[1])
    assert got.keys() == want.keys()
    assert all(abs(got[c] - n) <= max(2, n / 10) for c, n in want.items())


def test_sketches_pass_through_cycles(spark):
    own = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), ("c", 3), ("d", 9)], "node string, page long").groupBy(
        "node").agg(F.hll_sketch_agg("page").alias("sketch"))
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "c"), ("top", "a")], "src string, dst string")
    nodes = own.unionByName(spark.createDataFrame([("top", None)], "node string, sketch binary"))
    assert {tuple(r) for r in merged_below(nodes, edges).collect()} == {("a", 3), ("b", 3), ("c", 3), ("d", 1), ("top", 3)}
