"""Approximate jobs within their error bounds; ingestion rules on odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.builders import T0, page, wiki_of
from wikimaint import load_wiki
from wikimaint.operators.revisions import current_text
from wikimaint.plans import ingest, sketches


def test_distinct_linkers_within_bound(spark, data_root):
    w = load_wiki(spark, f"{data_root}/sf0.01")
    exact = w.page_link.groupBy("pl_target_id").agg(F.countDistinct("pl_from").alias("e"))
    est = sketches.approx_distinct_linkers(w)
    joined = est.join(exact, est.lt_id == exact.pl_target_id, "full")
    bad = joined.filter(F.col("e").isNull() | F.col("sources").isNull()
                        | (F.abs(F.col("sources") - F.col("e"))
                           > F.greatest(F.lit(1.0), 0.05 * F.col("e"))))
    assert bad.count() == 0


def test_quantiles_are_actual_values(spark, data_root):
    w = load_wiki(spark, f"{data_root}/sf0.01")
    q = sketches.approx_page_length_quantiles(w)
    lens = w.wiki_page.select(F.col("page_namespace").alias("namespace"), "page_len")
    for col in ("p50", "p90", "p99"):
        missing = q.join(lens, (q.namespace == lens.namespace) & (q[col] == lens.page_len),
                         "left_anti")
        assert missing.count() == 0


def test_near_duplicates_match_brute_force(spark, data_root):
    w = load_wiki(spark, f"{data_root}/odd")
    got = {(r.page_a, r.page_b): r.similarity for r in sketches.near_duplicate_pages(w).collect()}
    arts = w.wiki_page.filter("page_namespace = 0 AND page_is_redirect = 0")
    docs = current_text(w, arts).filter(F.col("content").isNotNull()).select(
        "page_id", sketches.shingle_sets(F.col("content")).alias("s"))
    a = docs.select(F.col("page_id").alias("a"), F.col("s").alias("sa"))
    b = docs.select(F.col("page_id").alias("b"), F.col("s").alias("sb"))
    brute = {(r.a, r.b): r.j for r in a.join(b, F.col("a") < F.col("b")).select(
        "a", "b", sketches.jaccard(F.col("sa"), F.col("sb")).alias("j")).filter("j >= 0.8").collect()}
    assert set(got) <= set(brute)
    assert len(got) >= 0.95 * len(brute)
    assert all(abs(got[k] - brute[k]) < 1e-12 for k in got)


def test_page_validation_rules(spark):
    # Made-up page rows, some deliberately invalid, for the test.
    rows = [page(1, 0, "Good"), page(1, 0, "Good"), page(2, 0, "Bad title"),
            page(3, 0, "_edge"), page(4, 0, "a|b"), page(5, 0, "x" * 256),
            (6, 0, "Flag", 2, 60, 1, T0), page(7, 0, ""), page(8, 0, "Dup"), page(9, 0, "Dup"),
            page(10, 0, "Twice"), (10, 0, "Twice", 1, 99, 1, T0), page(11, 0, "Ctl\x07"),
            page(12, 14, "Dup")]
    w = wiki_of(spark, wiki_page=rows)
    kept = sorted(r.page_id for r in ingest.ingest_wiki_pages(w).collect())
    assert kept == [1, 12]
    reasons = {r.page_id: r.reason for r in ingest.page_rejections(w).collect() if r.reason}
    assert reasons[2] == "title_bad_character" and reasons[6] == "bad_redirect_flag"
    assert reasons[8] == reasons[9] == "duplicate_title" and reasons[10] == "conflicting_page_id"


def test_triage_state_integers(spark):
    triage = [(1, 0, 0, T0, T0), (2, 3, 55, T0, T0)]
    tags = [(1, 9, "REDIRECT X"), (1, 1, "12"), (1, 1, "12"), (1, 2, "3x"), (2, 2, "-4"),
            (7, 9, "orphan tag row")]
    w = wiki_of(spark, triage_page=triage, triage_tag=tags)
    got = sorted((r.page_id, r.last_reviewed_by, r.snippet, r.link_count, r.category_count)
                 for r in ingest.ingest_triage_state(w).collect())
    assert got == [(1, None, "REDIRECT X", 12, None), (2, 55, None, None, -4)]


def test_publish_layouts(spark, data_root, scratch):
    import os

    w = load_wiki(spark, f"{data_root}/odd")
    ingest.publish_wiki_pages(w, f"{scratch}/pages")
    assert any(d.startswith("page_namespace=") for d in os.listdir(f"{scratch}/pages/clean"))
    clean = spark.read.parquet(f"{scratch}/pages/clean")
    assert clean.count() == ingest.ingest_wiki_pages(w).count()
    ingest.publish_revision_dump(w, f"{scratch}/revs")
    ingest.publish_revision_dump(w, f"{scratch}/revs")
    revs = spark.read.parquet(f"{scratch}/revs/clean")
    assert all(d.startswith("rev_month=") for d in os.listdir(f"{scratch}/revs/clean")
               if not d.startswith(("_", ".")))
    assert revs.count() == revs.select("rev_id").distinct().count() == \
        ingest.ingest_revision_dump(w).count()
    ingest.publish_link_edges(w, f"{scratch}/links")
    stats = {r.link_table: r.rows_out for r in ingest.ingest_link_edges(w).collect()}
    for table, n in stats.items():
        assert spark.read.parquet(f"{scratch}/links/{table}").count() == n
