"""Draft category suggestions follow the categories of similar articles."""

from __future__ import annotations

import math

import pytest

from tests.builders import T0, page, rev, wiki_of
from wikimaint.plans import suggestions


def test_similar_articles_vote(spark):
    # Made-up article and draft texts for the test: two topics with their
    # own rare words, plus filler shared by everything.
    filler = " ".join(f"common{i}" for i in range(5))
    fish = "salmon trout herring mackerel"
    birds = "sparrow finch robin wren"
    pages, revs, cats = [], [], []
    for i in range(1, 41):
        topic, cat = (fish, "Fish") if i % 2 else (birds, "Birds")
        pages.append(page(i, 0, f"Art_{i}", latest=i * 10))
        revs.append(rev(i * 10, i, f"{topic} {filler} unique{i}"))
        cats.append((i, cat, "page", T0))
    cats.append((1, "All_orphaned_articles", "page", T0))
    pages += [page(100, 118, "Draft_fish", latest=1000), page(101, 118, "Draft_birds", latest=1010),
              page(102, 118, "Draft_empty", latest=1020)]
    revs += [rev(1000, 100, f"about salmon and trout {filler}"),
             rev(1010, 101, f"a robin and a wren {filler}"), rev(1020, 102, None)]
    cats.append((101, "Birds", "page", T0))
    w = wiki_of(spark, wiki_page=pages, page_revision=revs, category_link=cats)
    got = suggestions.draft_category_suggestion(w).collect()
    best = {r.page_id: (r.category, r.already_listed) for r in got if r.rank == 1}
    assert best == {100: ("Fish", False), 101: ("Birds", True)}
    assert all(r.category != "All_orphaned_articles" for r in got)


def test_accuracy_on_held_out_drafts(spark):
    # Made-up drafts: old ones teach two topics, later ones are scored.
    old, new = T0, suggestions.ACCURACY_CUTOFF
    rows = [(i, f"Old_{i}", old, f"{'salmon trout' if i % 3 else 'robin wren'} filler",
             ["Fish", "Fish", None] if i % 3 else ["Birds"]) for i in range(1, 31)]
    rows += [(100, "New_a", new, "a robin and a wren", ["Birds"]), (101, "New_b", new, "some trout", ["Fish"]),
             (102, "New_c", new, None, ["Fish"]), (103, "New_d", new, "wren", []), (104, "New_e", new, "wren", None)]
    drafts = wiki_of(spark, accepted_draft=rows).accepted_draft
    got = suggestions.suggestion_accuracy(suggestions.held_out_suggestions(drafts)).orderBy("k").collect()
    assert [tuple(r) for r in got] == [(1, 2, 1.0, 0.5), (3, 2, 1.0, 1.0), (5, 2, 1.0, 1.0)]
    empty = suggestions.suggestion_accuracy(suggestions.held_out_suggestions(drafts.limit(0)))
    assert [tuple(r) for r in empty.orderBy("k").collect()] == [(k, 0, None, None) for k in (1, 3, 5)]


def test_a_word_speaks_for_every_category(spark):
    # Made-up pages: one word on all pages of 600 small categories and on a third of a large one.
    rows = [(i, "shared") for i in range(600)] + [(i, "shared" if i < 607 else "other") for i in range(600, 2000)]
    members = [(i, f"Small_{i}") for i in range(600)] + [(i, "Large") for i in range(600, 620)]
    known = spark.createDataFrame(rows, "page_id long, text string")
    got = suggestions.suggest_categories(spark.createDataFrame([(1, "shared")], "page_id long, text string"), known,
                                         spark.createDataFrame(members, "page_id long, category string"), top=1).first()
    share = 607 / 2000
    weight = math.log((7 + 5 * share) / (20 + 5) / share)
    assert weight > 0 and (got.category, got.score) == ("Large", pytest.approx(weight + math.log(20)))


def test_pages_meet_all_categories_block_by_block(spark, monkeypatch):
    # Made-up pages: every page shares its word with every category.
    monkeypatch.setattr(suggestions, "PAGES_AT_ONCE", 30)
    monkeypatch.setattr(suggestions, "CATEGORIES_AT_ONCE", 40)
    known = spark.createDataFrame([(i, "shared" if i < 300 else "other") for i in range(600)], "page_id long, text string")
    members = spark.createDataFrame([(i, f"Cat_{i // 3:03d}") for i in range(300)], "page_id long, category string")
    pages = spark.createDataFrame([(i, "shared") for i in range(100)] + [(100, None)], "page_id long, text string")
    best = suggestions.suggest_categories(pages, known, members, top=2)
    assert sorted((r.page_id, r.rank, r.category) for r in best.collect()) == [
        (i, rank, f"Cat_{rank - 1:03d}") for i in range(101) for rank in (1, 2)]


def test_accuracy_does_not_depend_on_the_blocks(spark, monkeypatch):
    # Made-up drafts: each of 60 topics has its own word.
    def word(i):
        return "topic" + chr(97 + i % 60 // 10) + chr(97 + i % 10)

    rows = [(i, "Draft", T0 if i < 240 else suggestions.ACCURACY_CUTOFF, word(i), [word(i).title()]) for i in range(300)]
    drafts = wiki_of(spark, accepted_draft=rows).accepted_draft
    monkeypatch.setattr(suggestions, "PAGES_AT_ONCE", 25)
    monkeypatch.setattr(suggestions, "CATEGORIES_AT_ONCE", 25)
    got = suggestions.suggestion_accuracy(suggestions.held_out_suggestions(drafts)).orderBy("k").collect()
    assert [tuple(r) for r in got] == [(k, 60, 1.0, pytest.approx(k / 60)) for k in (1, 3, 5)]


def test_large_categories_are_counted_in_parts(spark, monkeypatch):
    # Made-up pages: 40 of one category, counted seven at a time, and one without words.
    known = spark.createDataFrame([(i, "shared own" if i < 40 else "shared") for i in range(80)] + [(80, None)],
                                  "page_id long, text string")
    members = spark.createDataFrame([(i, "Own" if i < 40 else "Other") for i in range(80)] + [(80, "Silent")],
                                    "page_id long, category string")
    pages = spark.createDataFrame([(1, "own")], "page_id long, text string")

    def best():
        rows = suggestions.suggest_categories(pages, known, members)
        shuffled = rows._jdf.queryExecution().executedPlan().toString()
        return [(r.category, r.score) for r in rows.orderBy("rank").collect()], shuffled

    whole, plan = best()
    monkeypatch.setattr(suggestions, "PAGES_COUNTED_AT_ONCE", 7)
    share = 40 / 81
    weight = math.log((40 + 5 * share) / 45 / share)
    assert best()[0] == whole == [("Own", pytest.approx(weight + math.log(40))), ("Other", pytest.approx(math.log(40))),
                                  ("Silent", 0.0)]
    # Single words never leave the task that read them off a text, but for the totals over all pages.
    assert "hashpartitioning(category" in plan and "hashpartitioning(word" not in plan
