"""Ingestion of raw dumps: validation, deduplication and quarantine.

Each job returns the clean table; :mod:`wikimaint.sources.sinks` writes it
(partitioned) together with the rejected rows and their reasons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikimaint.operators.revisions import mark_revisions
from wikimaint.sources.sinks import write_table, write_with_quarantine
from wikimaint.sources.tables import SCHEMAS, Wiki

PAGE_COLUMNS = [f.name for f in SCHEMAS["wiki_page"].fields]
REVISION_COLUMNS = [f.name for f in SCHEMAS["page_revision"].fields]

# Characters a stored title may not contain: space, control characters and
# the wikitext syntax characters # < > [ ] | { }.
BAD_TITLE_CHARS = r"[ \p{Cc}#<>\[\]|{}]"
MAX_TITLE_BYTES = 255


def page_rejections(wiki: Wiki) -> DataFrame:
    """Distinct page rows with ``reason``: the first rule a row breaks, or null."""
    # Copies meet by id, as the count per id needs them, so rows move once for both.
    rows = wiki.wiki_page.select(*PAGE_COLUMNS).repartition("page_id").distinct()
    by_id = Window.partitionBy("page_id")
    by_name = Window.partitionBy("page_namespace", "page_title")
    title = F.col("page_title")
    reason = (
        F.when(title.isNull() | (title == ""), "empty_title")
        .when(F.octet_length(title) > MAX_TITLE_BYTES, "title_too_long")
        .when(title.startswith("_") | title.endswith("_"), "title_edge_underscore")
        .when(title.rlike(BAD_TITLE_CHARS), "title_bad_character")
        .when(~F.col("page_is_redirect").isin(0, 1) | F.col("page_is_redirect").isNull(),
              "bad_redirect_flag")
        .when(F.count(F.lit(1)).over(by_id) > 1, "conflicting_page_id")
        .when(F.min("page_id").over(by_name) != F.max("page_id").over(by_name),
              "duplicate_title"))
    return rows.withColumn("reason", reason)


def ingest_wiki_pages(wiki: Wiki) -> DataFrame:
    """Accepted page rows, each once, with the seven page columns unchanged."""
    return page_rejections(wiki).filter(F.col("reason").isNull()).select(*PAGE_COLUMNS)


def revision_rows(wiki: Wiki) -> DataFrame:
    """One row per revision id (repeated rows are identical copies) with
    ``known``: whether the revision's page exists.

    Both are first looked up on the ids alone. Rows that are neither repeated
    nor of an unknown page then pass as they are, so their texts stay in place.
    """
    revs = wiki.page_revision.select(*REVISION_COLUMNS)
    pages = wiki.wiki_page.select(F.col("page_id").alias("_pid")).distinct()

    def with_page(rows: DataFrame) -> DataFrame:
        return rows.join(pages, rows.rev_page == pages._pid, "left")

    doubtful = (with_page(revs.select("rev_id", "rev_page")).groupBy("rev_id")
                .agg(F.count(F.lit(1)).alias("_rows"), F.count("_pid").alias("_known"))
                .filter((F.col("_rows") > 1) | (F.col("_known") == 0)).select("rev_id"))
    marked = mark_revisions(revs, doubtful)
    checked = with_page(marked.filter("near").dropDuplicates(["rev_id"]))
    return marked.filter("not near").select(*REVISION_COLUMNS, F.lit(True).alias("known")).union(
        checked.select(*REVISION_COLUMNS, F.col("_pid").isNotNull().alias("known")))


def ingest_revision_dump(wiki: Wiki) -> DataFrame:
    """Distinct revisions of known pages, all nine columns unchanged."""
    return revision_rows(wiki).filter(F.col("known")).select(*REVISION_COLUMNS)


def _edge_stats(name: str, rows: DataFrame, from_col: str, ns_col: str | None,
                pages: DataFrame) -> DataFrame:
    """One pass: rows are grouped into distinct rows with their copy count,
    then matched to their from-page."""
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    joined = distinct.join(pages, distinct[from_col] == pages._pid, "left")
    stale = (F.col("_pid").isNotNull() & (F.col(ns_col) != F.col("_pns"))) if ns_col else F.lit(False)
    return joined.agg(
        F.lit(name).alias("link_table"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
        F.count(F.when(F.col("_pid").isNull(), 1)).alias("dangling"),
        F.count(F.when(stale, 1)).alias("stale_namespace"))


def ingest_link_edges(wiki: Wiki) -> DataFrame:
    """Rows read, distinct rows kept, dangling and stale-namespace rows per link table."""
    pages = wiki.wiki_page.select(F.col("page_id").alias("_pid"),
                                  F.col("page_namespace").alias("_pns")).dropDuplicates(["_pid"])
    stats = [
        _edge_stats("category_link", wiki.category_link, "cl_from", None, pages),
        _edge_stats("page_link", wiki.page_link, "pl_from", "pl_from_namespace", pages),
        _edge_stats("template_link", wiki.template_link, "tl_from", "tl_from_namespace", pages),
    ]
    return reduce(DataFrame.unionByName, stats)


def deduplicated_links(wiki: Wiki, table: str) -> DataFrame:
    """Distinct rows of one link table. Distinct hashes whole rows, so one
    hot link target is spread over all tasks rather than one."""
    return wiki.table(table).distinct()


SNIPPET_TAG, LINK_COUNT_TAG, CATEGORY_COUNT_TAG = 9, 1, 2


def _plain_int(c) -> F.Column:
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("int"))


def ingest_triage_state(wiki: Wiki) -> DataFrame:
    """One wide review row per triaged page: state, snippet and tag counts."""
    tags = wiki.triage_tag.filter(
        F.col("ptrpt_tag_id").isin(SNIPPET_TAG, LINK_COUNT_TAG, CATEGORY_COUNT_TAG)).distinct()
    wide = tags.groupBy("ptrpt_page_id").agg(
        *[F.max(F.when(F.col("ptrpt_tag_id") == t, F.col("ptrpt_value"))).alias(n)
          for t, n in ((SNIPPET_TAG, "_snippet"), (LINK_COUNT_TAG, "_links"),
                       (CATEGORY_COUNT_TAG, "_cats"))])
    triage = wiki.triage_page.dropDuplicates(["ptrp_page_id"])
    joined = triage.join(wide, triage.ptrp_page_id == wide.ptrpt_page_id, "left")
    return joined.select(
        F.col("ptrp_page_id").alias("page_id"), F.col("ptrp_reviewed").alias("reviewed"),
        F.when(F.col("ptrp_last_reviewed_by") != 0, F.col("ptrp_last_reviewed_by"))
        .alias("last_reviewed_by"),
        F.col("ptrp_created").alias("created"), F.col("_snippet").alias("snippet"),
        _plain_int(F.col("_links")).alias("link_count"),
        _plain_int(F.col("_cats")).alias("category_count"))


# Reference SQL (DuckDB, tables as views) stating the expected rows.
INGEST_LINK_EDGES_SQL = """
WITH p AS (SELECT DISTINCT page_id, page_namespace FROM wiki_page),
c AS (SELECT DISTINCT * FROM category_link),
l AS (SELECT DISTINCT * FROM page_link),
t AS (SELECT DISTINCT * FROM template_link)
SELECT 'category_link' AS link_table, (SELECT COUNT(*) FROM category_link) AS rows_in,
       COUNT(*) AS rows_out, COUNT(*) FILTER (WHERE p.page_id IS NULL) AS dangling,
       0 AS stale_namespace
FROM c LEFT JOIN p ON p.page_id = c.cl_from
UNION ALL
SELECT 'page_link', (SELECT COUNT(*) FROM page_link), COUNT(*),
       COUNT(*) FILTER (WHERE p.page_id IS NULL),
       COUNT(*) FILTER (WHERE p.page_id IS NOT NULL AND l.pl_from_namespace <> p.page_namespace)
FROM l LEFT JOIN p ON p.page_id = l.pl_from
UNION ALL
SELECT 'template_link', (SELECT COUNT(*) FROM template_link), COUNT(*),
       COUNT(*) FILTER (WHERE p.page_id IS NULL),
       COUNT(*) FILTER (WHERE p.page_id IS NOT NULL AND t.tl_from_namespace <> p.page_namespace)
FROM t LEFT JOIN p ON p.page_id = t.tl_from
"""

INGEST_REVISION_DUMP_SQL = """
SELECT DISTINCT r.* FROM page_revision r WHERE r.rev_page IN (SELECT page_id FROM wiki_page)
"""

INGEST_TRIAGE_STATE_SQL = """
WITH t AS (SELECT DISTINCT * FROM triage_tag WHERE ptrpt_tag_id IN (1, 2, 9)),
w AS (SELECT ptrpt_page_id,
             max(CASE WHEN ptrpt_tag_id = 9 THEN ptrpt_value END) AS snippet,
             max(CASE WHEN ptrpt_tag_id = 1 THEN ptrpt_value END) AS links,
             max(CASE WHEN ptrpt_tag_id = 2 THEN ptrpt_value END) AS cats
      FROM t GROUP BY 1)
SELECT p.ptrp_page_id AS page_id, p.ptrp_reviewed AS reviewed,
       NULLIF(p.ptrp_last_reviewed_by, 0) AS last_reviewed_by, p.ptrp_created AS created,
       w.snippet,
       CASE WHEN regexp_full_match(w.links, '-?[0-9]+') THEN TRY_CAST(w.links AS INTEGER) END
         AS link_count,
       CASE WHEN regexp_full_match(w.cats, '-?[0-9]+') THEN TRY_CAST(w.cats AS INTEGER) END
         AS category_count
FROM triage_page p LEFT JOIN w ON w.ptrpt_page_id = p.ptrp_page_id
"""

INGEST_WIKI_PAGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM wiki_page),
k AS (SELECT *, COUNT(*) OVER (PARTITION BY page_id) AS same_id,
             MIN(page_id) OVER (PARTITION BY page_namespace, page_title) AS lo,
             MAX(page_id) OVER (PARTITION BY page_namespace, page_title) AS hi
      FROM d)
SELECT page_id, page_namespace, page_title, page_is_redirect, page_latest, page_len, page_touched
FROM k
WHERE page_title IS NOT NULL AND page_title <> '' AND octet_length(encode(page_title)) <= 255
  AND NOT starts_with(page_title, '_') AND NOT ends_with(page_title, '_')
  AND NOT regexp_matches(page_title, '[ \\x00-\\x1f\\x7f-\\x9f#<>\\[\\]|{}]')
  AND page_is_redirect IN (0, 1) AND same_id = 1 AND lo = hi
"""


def publish_wiki_pages(wiki: Wiki, out: str) -> None:
    """Write accepted pages to ``out/clean`` partitioned by namespace and the
    rejected rows, with their reason, to ``out/quarantine``."""
    checked = page_rejections(wiki)
    write_with_quarantine(checked.filter(F.col("reason").isNull()).select(*PAGE_COLUMNS),
                          checked.filter(F.col("reason").isNotNull()), out,
                          ["page_namespace"])


def publish_revision_dump(wiki: Wiki, out: str) -> None:
    """Write revisions of known pages to ``out/clean`` partitioned by UTC month
    of ``rev_timestamp``, and revisions of unknown pages to ``out/quarantine``.
    Re-running replaces both."""
    rows = revision_rows(wiki).withColumn(
        "rev_month", F.date_format(F.col("rev_timestamp"), "yyyy-MM"))
    clean = rows.filter(F.col("known")).select(*REVISION_COLUMNS, "rev_month")
    unknown = rows.filter(~F.col("known")).select(
        *REVISION_COLUMNS, F.lit("unknown_page").alias("reason"))
    write_with_quarantine(clean, unknown, out, ["rev_month"])


def publish_link_edges(wiki: Wiki, out: str) -> None:
    """Write each deduplicated link table to ``out/<table>``. Rows are
    spread by a hash of the whole row, so one hot target does not make one
    huge output task."""
    for table in ("category_link", "page_link", "template_link"):
        rows = deduplicated_links(wiki, table)
        write_table(rows.repartition(*[F.col(c) for c in rows.columns]), f"{out}/{table}")


def publish_triage_state(wiki: Wiki, out: str) -> None:
    """Write the wide review table to ``out``."""
    write_table(ingest_triage_state(wiki), out)
