"""Category reports: misplaced members and category sizes.

The draft report finds article categories that hold drafts; the container
and disambiguation reports find categories meant to hold only
subcategories that hold ordinary pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikimaint.functions.titles import NS_CATEGORY, NS_DRAFT
from wikimaint.operators.report import wikitable_report, wikitable_report_sql
from wikimaint.sources.tables import Wiki

# Substrings that mark maintenance categories in the draft report; matched
# case-sensitively, which is why both "Pages" and "pages" are listed.
MAINTENANCE_SUBSTRINGS = (
    "AfC", "raft", "Pages", "pages", "edirect", "CS1", "deletion",
    "rticles", "emplate", "with", "tracking", "nfobox",
)

CONTAINER_PARENT = "Container_categories"
DISAMBIGUATION_PARENT = "Disambiguation_categories"

# Report intros, as they appear on the published pages.
DRAFT_REPORT_INTRO = ("Categories that contain pages in the (main) namespace and the draft "
                      "namespaces; data as of <onlyinclude>~~~~~</onlyinclude>. Updated by ~~~.")
CONTAINER_REPORT_INTRO = ("Container categories that contain pages; data as of "
                          "<onlyinclude>~~~~~</onlyinclude>. Updated by ~~~.")
DISAMBIGUATION_REPORT_INTRO = ("Disambiguation categories that contain pages; data as of "
                               "<onlyinclude>~~~~~</onlyinclude>. Updated by ~~~.")


def by_count(df: DataFrame, key: str, count: str = "count") -> DataFrame:
    """Presentation order: count descending, then key ascending by code point."""
    return df.orderBy(F.col(count).desc(), F.col(key).asc())


def exclude_substrings(df: DataFrame, col: str, needles=MAINTENANCE_SUBSTRINGS) -> DataFrame:
    """Drop rows whose ``col`` contains any needle (case-sensitive)."""
    hit = reduce(lambda a, b: a | b, [F.col(col).contains(n) for n in needles])
    return df.filter(~hit)


def draft_polluted_categories(wiki: Wiki, namespace: int = NS_DRAFT,
                              needles=MAINTENANCE_SUBSTRINGS) -> DataFrame:
    """Categories holding pages of ``namespace`` (drafts), maintenance ones left out.

    ``count`` is the number of distinct member pages; redirects and every
    membership type count.
    """
    drafts = wiki.wiki_page.filter(F.col("page_namespace") == namespace).select("page_id")
    links = exclude_substrings(wiki.category_link.select("cl_from", "cl_to"), "cl_to", needles)
    members = links.join(drafts, links.cl_from == drafts.page_id, "left_semi")
    counts = members.groupBy("cl_to").agg(F.countDistinct("cl_from").alias("count"))
    return by_count(counts.select(F.col("cl_to").alias("category"), "count"), "category")


def categories_with_pages(wiki: Wiki, parent: str) -> DataFrame:
    """Child categories of ``parent`` that directly hold ordinary pages.

    Children are the titles of the pages (any namespace) filed in
    ``parent``; ``count`` is the number of distinct pages filed in a child
    with membership type ``page``.
    """
    cl = wiki.category_link
    parent_members = cl.filter(F.col("cl_to") == parent).select("cl_from")
    pages = wiki.wiki_page.select("page_id", "page_title")
    children = pages.join(parent_members, pages.page_id == parent_members.cl_from,
                          "left_semi").select(F.col("page_title").alias("_child"))
    page_links = cl.filter(F.col("cl_type") == "page").select("cl_from", "cl_to")
    held = page_links.join(children, page_links.cl_to == children._child, "left_semi")
    counts = held.groupBy("cl_to").agg(F.countDistinct("cl_from").alias("count"))
    return by_count(counts.select(F.col("cl_to").alias("category"), "count"), "category")


def container_categories_with_pages(wiki: Wiki, parent: str = CONTAINER_PARENT) -> DataFrame:
    """Container categories that directly hold ordinary pages."""
    return categories_with_pages(wiki, parent)


def disambiguation_categories_with_pages(wiki: Wiki,
                                         parent: str = DISAMBIGUATION_PARENT) -> DataFrame:
    """Disambiguation categories that directly hold ordinary pages."""
    return categories_with_pages(wiki, parent)


def draft_polluted_categories_report(wiki: Wiki) -> DataFrame:
    """The draft report as the text of one wiki page."""
    return wikitable_report(draft_polluted_categories(wiki), "category",
                            ("Category", "Drafts"), DRAFT_REPORT_INTRO, ":Category:")


def container_categories_report(wiki: Wiki) -> DataFrame:
    """The container-category report as the text of one wiki page."""
    return wikitable_report(container_categories_with_pages(wiki), "category",
                            ("Category", "Pages"), CONTAINER_REPORT_INTRO, ":Category:")


def disambiguation_categories_report(wiki: Wiki) -> DataFrame:
    """The disambiguation-category report as the text of one wiki page."""
    return wikitable_report(disambiguation_categories_with_pages(wiki), "category",
                            ("Category", "Pages"), DISAMBIGUATION_REPORT_INTRO, ":Category:")


def category_member_counts(wiki: Wiki) -> DataFrame:
    """Distinct members of every category, split by membership type.

    Rows are first collapsed per (category, member), which spreads a hot
    category over many tasks; the per-category sums then combine map-side.
    """
    cl = wiki.category_link
    per_member = cl.groupBy("cl_to", "cl_from").agg(
        F.max((F.col("cl_type") == "page").cast("int")).alias("_p"),
        F.max((F.col("cl_type") == "subcat").cast("int")).alias("_s"),
        F.max((F.col("cl_type") == "file").cast("int")).alias("_f"))
    return per_member.groupBy(F.col("cl_to").alias("category")).agg(
        F.coalesce(F.sum("_p"), F.lit(0)).cast("long").alias("pages"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("subcats"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("files"),
        F.count(F.lit(1)).alias("total"))


def namespace_category_counts(wiki: Wiki) -> DataFrame:
    """Distinct existing member pages per (member namespace, category)."""
    cl = wiki.category_link.select("cl_from", "cl_to")
    pages = wiki.wiki_page.select("page_id", "page_namespace")
    joined = cl.join(pages, cl.cl_from == pages.page_id)
    return joined.groupBy(F.col("page_namespace").alias("namespace"),
                          F.col("cl_to").alias("category")).agg(
        F.countDistinct("cl_from").alias("count"))


def subcategory_edges(wiki: Wiki) -> DataFrame:
    """``(parent, child)`` title pairs: namespace-14 page ``child`` filed in
    ``parent`` with membership type ``subcat``; distinct."""
    cats = wiki.wiki_page.filter(F.col("page_namespace") == NS_CATEGORY).select(
        "page_id", F.col("page_title").alias("child"))
    sub = wiki.category_link.filter(F.col("cl_type") == "subcat").select(
        "cl_from", F.col("cl_to").alias("parent"))
    return sub.join(cats, sub.cl_from == cats.page_id).select("parent", "child").distinct()


def child_category_page_counts(wiki: Wiki) -> DataFrame:
    """For every parent category, its subcategories that directly hold pages.

    Page counts are computed once per child before meeting the parent
    pairs, so a child with many parents is not recounted.
    """
    edges = subcategory_edges(wiki)
    page_links = wiki.category_link.filter(F.col("cl_type") == "page").select("cl_from", "cl_to")
    children = edges.select(F.col("child").alias("_c"))
    held = page_links.join(children, page_links.cl_to == children._c, "left_semi")
    counts = held.groupBy("cl_to").agg(F.countDistinct("cl_from").alias("pages"))
    return edges.join(counts, edges.child == counts.cl_to).select("parent", "child", "pages")


# Reference SQL (DuckDB, tables as views) stating the expected rows.
DRAFT_POLLUTED_CATEGORIES_SQL = """
SELECT cl_to AS category, COUNT(DISTINCT cl_from) AS count
FROM category_link
WHERE cl_from IN (SELECT page_id FROM wiki_page WHERE page_namespace = 118)
  AND NOT (contains(cl_to, 'AfC') OR contains(cl_to, 'raft') OR contains(cl_to, 'Pages')
        OR contains(cl_to, 'pages') OR contains(cl_to, 'edirect') OR contains(cl_to, 'CS1')
        OR contains(cl_to, 'deletion') OR contains(cl_to, 'rticles') OR contains(cl_to, 'emplate')
        OR contains(cl_to, 'with') OR contains(cl_to, 'tracking') OR contains(cl_to, 'nfobox'))
GROUP BY cl_to
ORDER BY count DESC, category
"""

CONTAINER_CATEGORIES_WITH_PAGES_SQL = """
SELECT cl_to AS category, COUNT(DISTINCT cl_from) AS count
FROM category_link
WHERE cl_type = 'page'
  AND cl_to IN (SELECT p.page_title FROM wiki_page p JOIN category_link c ON c.cl_from = p.page_id
                WHERE c.cl_to = 'Container_categories')
GROUP BY cl_to
ORDER BY count DESC, category
"""

DISAMBIGUATION_CATEGORIES_WITH_PAGES_SQL = CONTAINER_CATEGORIES_WITH_PAGES_SQL.replace(
    "Container_categories", "Disambiguation_categories")

CATEGORY_MEMBER_COUNTS_SQL = """
SELECT cl_to AS category,
       COUNT(DISTINCT CASE WHEN cl_type = 'page' THEN cl_from END) AS pages,
       COUNT(DISTINCT CASE WHEN cl_type = 'subcat' THEN cl_from END) AS subcats,
       COUNT(DISTINCT CASE WHEN cl_type = 'file' THEN cl_from END) AS files,
       COUNT(DISTINCT cl_from) AS total
FROM category_link
GROUP BY cl_to
"""

NAMESPACE_CATEGORY_COUNTS_SQL = """
SELECT p.page_namespace AS namespace, c.cl_to AS category, COUNT(DISTINCT c.cl_from) AS count
FROM category_link c JOIN wiki_page p ON p.page_id = c.cl_from
GROUP BY 1, 2
"""

CHILD_CATEGORY_PAGE_COUNTS_SQL = """
WITH edges AS (
  SELECT DISTINCT c.cl_to AS parent, p.page_title AS child
  FROM category_link c JOIN wiki_page p ON p.page_id = c.cl_from
  WHERE p.page_namespace = 14 AND c.cl_type = 'subcat'),
counts AS (
  SELECT cl_to, COUNT(DISTINCT cl_from) AS pages FROM category_link
  WHERE cl_type = 'page' GROUP BY cl_to)
SELECT e.parent, e.child, c.pages FROM edges e JOIN counts c ON c.cl_to = e.child
"""

DRAFT_POLLUTED_CATEGORIES_REPORT_SQL = wikitable_report_sql(
    DRAFT_POLLUTED_CATEGORIES_SQL.replace("ORDER BY count DESC, category", ""), "category",
    ("Category", "Drafts"), DRAFT_REPORT_INTRO, ":Category:")
CONTAINER_CATEGORIES_REPORT_SQL = wikitable_report_sql(
    CONTAINER_CATEGORIES_WITH_PAGES_SQL.replace("ORDER BY count DESC, category", ""), "category",
    ("Category", "Pages"), CONTAINER_REPORT_INTRO, ":Category:")
DISAMBIGUATION_CATEGORIES_REPORT_SQL = wikitable_report_sql(
    DISAMBIGUATION_CATEGORIES_WITH_PAGES_SQL.replace("ORDER BY count DESC, category", ""),
    "category", ("Category", "Pages"), DISAMBIGUATION_REPORT_INTRO, ":Category:")
