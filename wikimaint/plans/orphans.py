"""Orphan and incoming-link reports over the page-link graph.

A link counts for a page when it comes from a non-redirect page stored in
the article namespace and reaches the link target with the page's
namespace and title. The orphan report lists tagged orphans that are in
fact well linked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikimaint.functions.titles import NS_ARTICLE
from wikimaint.operators.links import incoming_article_links, pages_in_category
from wikimaint.operators.report import wikitable_report, wikitable_report_sql
from wikimaint.plans.categories import by_count
from wikimaint.sources.tables import Wiki

ORPHAN_CATEGORY = "All_orphaned_articles"

# The published intro says "2 or more" while the threshold is more than 2.
ORPHAN_REPORT_INTRO = ("Pages tagged as orphans with 2 or more incoming links; data as of "
                       "<onlyinclude>~~~~~</onlyinclude>. Updated by ~~~.")


def linked_orphans(wiki: Wiki, min_links: int = 3, category: str = ORPHAN_CATEGORY) -> DataFrame:
    """Tagged orphans with at least ``min_links`` counted incoming links.

    Orphans of equal title in different namespaces merge into one row;
    self-links count.
    """
    orphans = pages_in_category(wiki, category)
    links = incoming_article_links(wiki, orphans)
    titled = links.join(orphans.select("page_id", "page_title"), "page_id")
    counts = (titled.groupBy(F.col("page_title").alias("page")).count()
              .filter(F.col("count") >= min_links))
    return by_count(counts, "page")


def linked_orphans_report(wiki: Wiki, min_links: int = 3) -> DataFrame:
    """The linked-orphans list as the text of one wiki page."""
    return wikitable_report(linked_orphans(wiki, min_links), "page", ("Page", "Links"),
                            ORPHAN_REPORT_INTRO)


def _link_totals(links: DataFrame) -> DataFrame:
    return links.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("pl_from").alias("sources"))


def incoming_link_counts(wiki: Wiki) -> DataFrame:
    """Counted incoming links and distinct linking pages for every page."""
    pages = wiki.wiki_page.select("page_id", "page_namespace", "page_title")
    totals = _link_totals(incoming_article_links(wiki, pages))
    return (pages.join(totals, "page_id", "left")
            .select("page_id", F.col("page_namespace").alias("namespace"),
                    F.col("page_title").alias("title"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("links"),
                    F.coalesce("sources", F.lit(0)).cast("long").alias("sources")))


def untagged_orphans(wiki: Wiki, category: str = ORPHAN_CATEGORY) -> DataFrame:
    """Articles without counted links from other pages and without the orphan tag."""
    articles = wiki.wiki_page.filter(
        (F.col("page_namespace") == NS_ARTICLE) & (F.col("page_is_redirect") == 0)
    ).select("page_id", "page_namespace", "page_title")
    links = incoming_article_links(wiki, articles).filter(F.col("pl_from") != F.col("page_id"))
    linked = links.select(F.col("page_id").alias("_linked"))
    tagged = wiki.category_link.filter(F.col("cl_to") == category).select("cl_from")
    return (articles.join(linked, articles.page_id == linked._linked, "left_anti")
            .join(tagged, articles.page_id == tagged.cl_from, "left_anti")
            .select("page_id", F.col("page_title").alias("title")))


def orphan_tag_audit(wiki: Wiki, category: str = ORPHAN_CATEGORY,
                     min_links: int = 3) -> DataFrame:
    """Every tagged orphan with its own link count and whether the tag should go."""
    orphans = pages_in_category(wiki, category).select("page_id", "page_namespace", "page_title")
    links = incoming_article_links(wiki, orphans).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("links"))
    out = orphans.join(links, "page_id", "left").select(
        "page_id", F.col("page_namespace").alias("namespace"),
        F.col("page_title").alias("title"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"))
    return out.withColumn("verdict", F.when(F.col("links") >= min_links, "remove_tag")
                          .otherwise("keep_tag"))


def wanted_pages(wiki: Wiki) -> DataFrame:
    """Link targets without a page, with the number of existing pages linking them."""
    pages = wiki.wiki_page.select("page_id", "page_namespace", "page_title")
    lt = wiki.link_target.select("lt_id", "lt_namespace", "lt_title")
    wanted = lt.join(pages, (pages.page_namespace == lt.lt_namespace)
                     & (pages.page_title == lt.lt_title), "left_anti")
    wanted_ids = wanted.select(F.col("lt_id").alias("_lt"))
    edges = wiki.page_link.select("pl_from", "pl_target_id")
    hit = edges.join(wanted_ids, edges.pl_target_id == wanted_ids._lt, "left_semi")
    existing = pages.select(F.col("page_id").alias("_src"))
    hit = hit.join(existing, hit.pl_from == existing._src, "left_semi")
    counts = hit.groupBy("pl_target_id").agg(F.countDistinct("pl_from").alias("sources"))
    return wanted.join(counts, wanted.lt_id == counts.pl_target_id).select(
        "lt_id", F.col("lt_namespace").alias("namespace"), F.col("lt_title").alias("title"),
        "sources")


# Reference SQL (DuckDB, tables as views) stating the expected rows.
_COUNTED_LINKS = """
  SELECT DISTINCT p.page_id, pl.pl_from, pl.pl_target_id
  FROM {pages} p
  JOIN link_target lt ON lt.lt_namespace = p.page_namespace AND lt.lt_title = p.page_title
  JOIN page_link pl ON pl.pl_target_id = lt.lt_id
  WHERE pl.pl_from_namespace = 0
    AND pl.pl_from IN (SELECT page_id FROM wiki_page WHERE page_is_redirect = 0)
"""

_ORPHANS = """
  SELECT page_id, page_namespace, page_title FROM wiki_page
  WHERE page_id IN (SELECT cl_from FROM category_link WHERE cl_to = 'All_orphaned_articles')
"""

LINKED_ORPHANS_SQL = f"""
WITH o AS ({_ORPHANS}),
l AS ({_COUNTED_LINKS.format(pages='o')})
SELECT o.page_title AS page, COUNT(*) AS count
FROM l JOIN o ON o.page_id = l.page_id
GROUP BY o.page_title HAVING COUNT(*) >= 3
ORDER BY count DESC, page
"""

INCOMING_LINK_COUNTS_SQL = f"""
WITH l AS ({_COUNTED_LINKS.format(pages='wiki_page')})
SELECT p.page_id, p.page_namespace AS namespace, p.page_title AS title,
       COUNT(l.pl_from) AS links, COUNT(DISTINCT l.pl_from) AS sources
FROM wiki_page p LEFT JOIN l ON l.page_id = p.page_id
GROUP BY 1, 2, 3
"""

UNTAGGED_ORPHANS_SQL = f"""
WITH a AS (SELECT page_id, page_namespace, page_title FROM wiki_page
           WHERE page_namespace = 0 AND page_is_redirect = 0),
l AS ({_COUNTED_LINKS.format(pages='a')})
SELECT page_id, page_title AS title FROM a
WHERE page_id NOT IN (SELECT page_id FROM l WHERE pl_from <> page_id)
  AND page_id NOT IN (SELECT cl_from FROM category_link WHERE cl_to = 'All_orphaned_articles')
"""

ORPHAN_TAG_AUDIT_SQL = f"""
WITH o AS ({_ORPHANS}),
l AS ({_COUNTED_LINKS.format(pages='o')})
SELECT o.page_id, o.page_namespace AS namespace, o.page_title AS title,
       COUNT(l.pl_from) AS links,
       CASE WHEN COUNT(l.pl_from) > 2 THEN 'remove_tag' ELSE 'keep_tag' END AS verdict
FROM o LEFT JOIN l ON l.page_id = o.page_id
GROUP BY 1, 2, 3
"""

WANTED_PAGES_SQL = """
SELECT lt.lt_id, lt.lt_namespace AS namespace, lt.lt_title AS title,
       COUNT(DISTINCT pl.pl_from) AS sources
FROM link_target lt JOIN page_link pl ON pl.pl_target_id = lt.lt_id
WHERE NOT EXISTS (SELECT 1 FROM wiki_page p
                  WHERE p.page_namespace = lt.lt_namespace AND p.page_title = lt.lt_title)
  AND pl.pl_from IN (SELECT page_id FROM wiki_page)
GROUP BY 1, 2, 3
"""

LINKED_ORPHANS_REPORT_SQL = wikitable_report_sql(
    LINKED_ORPHANS_SQL.replace("ORDER BY count DESC, page", ""), "page", ("Page", "Links"),
    ORPHAN_REPORT_INTRO)
