"""Report page texts: exact strings, order and the empty report."""

from __future__ import annotations

from tests.builders import T0, page, wiki_of
from wikimaint.operators.report import json_array_report, wikitable_report
from wikimaint.plans import categories, orphans


def test_wikitable_order_and_format(spark):
    df = spark.createDataFrame([("A_b", 2), ("AB", 2), ("Zed", 5)], "category string, count long")
    got = wikitable_report(df, "category", ("Category", "Pages"), "Intro.", ":Category:").first()[0]
    assert got == ('Intro.\n\n{| class="wikitable sortable" \n! Category !! Pages\n'
                   "|-\n| [[:Category:Zed]] || 5\n|-\n| [[:Category:AB]] || 2\n"
                   "|-\n| [[:Category:A b]] || 2\n|}")


def test_empty_reports(spark):
    w = wiki_of(spark)
    got = orphans.linked_orphans_report(w).first()[0]
    assert got == (orphans.ORPHAN_REPORT_INTRO + '\n\n{| class="wikitable sortable" \n'
                   "! Page !! Links\n|}")
    assert json_array_report(spark.createDataFrame([], "pageid long, title string"),
                             ["pageid", "title"], ["pageid"]).first()[0] == "[]"


def test_json_escaping(spark):
    df = spark.createDataFrame([(2, 'a"b\\c\nü/é'), (1, "x")], "pageid long, title string")
    got = json_array_report(df, ["pageid", "title"], ["pageid"]).first()[0]
    assert got == '[{"pageid":1,"title":"x"},{"pageid":2,"title":"a\\"b\\\\c\\nü/é"}]'


def test_draft_report_filters_and_counts_once(spark):
    pages = [page(1, 118, "D1"), page(2, 118, "D2"), page(3, 0, "Art")]
    cats = [(1, "Aircraft", "page", T0), (1, "PAGES_UNDER_REVIEW", "page", T0),
            (1, "PAGES_UNDER_REVIEW", "page", T0), (2, "PAGES_UNDER_REVIEW", "subcat", T0),
            (3, "PAGES_UNDER_REVIEW", "page", T0), (9, "PAGES_UNDER_REVIEW", "page", T0)]
    w = wiki_of(spark, wiki_page=pages, category_link=cats)
    assert [tuple(r) for r in categories.draft_polluted_categories(w).collect()] == [
        ("PAGES_UNDER_REVIEW", 2)]


def test_container_child_with_only_subcats(spark):
    pages = [page(1, 14, "Child_a"), page(2, 14, "Child_b"), page(3, 0, "Art")]
    cats = [(1, "Container_categories", "subcat", T0), (2, "Container_categories", "subcat", T0),
            (3, "Child_a", "page", T0), (3, "Child_a", "page", T0), (2, "Child_b", "subcat", T0)]
    w = wiki_of(spark, wiki_page=pages, category_link=cats)
    assert [tuple(r) for r in categories.container_categories_with_pages(w).collect()] == [
        ("Child_a", 1)]


def test_load_wiki_overrides(spark, data_root):
    from wikimaint import load_wiki

    # Made-up account row standing in for a second database.
    other = spark.createDataFrame([(1, "Someone", T0, ["global-rollbacker"])],
                                  "gu_id int, gu_name string, gu_registration timestamp, "
                                  "gu_groups array<string>")
    w = load_wiki(spark, f"{data_root}/sf0.001", overrides={"global_account": other})
    assert w.global_account.schema["gu_id"].dataType.simpleString() == "bigint"
    assert w.global_account.count() == 1
    assert w.wiki_page.count() > 0


def test_report_order_across_partitions(spark):
    import random

    rng = random.Random(3)
    rows = [(f"C_{i:05d}", rng.randint(1, 50)) for i in range(20000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "category string, count long").repartition(13)
    got = wikitable_report(df, "category", ("Category", "Pages"), "I.").first()[0]
    body = got.split("\n")[4:-1]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert body[1::2] == [f"| [[{c.replace('_', ' ')}]] || {n}" for c, n in expected]
