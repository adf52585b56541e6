"""Graph jobs over the category tree and the article link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikimaint.functions.titles import NS_ARTICLE, NS_CATEGORY
from wikimaint.operators.graph import (connected_components, merged_below, pagerank, shortest_cycles,
                                       shortest_depths)
from wikimaint.plans.categories import CONTAINER_PARENT, subcategory_edges
from wikimaint.sources.tables import Wiki


def category_descendants(wiki: Wiki, root: str = CONTAINER_PARENT) -> DataFrame:
    """Categories below ``root`` at any depth, with their fewest steps."""
    edges = subcategory_edges(wiki).select(F.col("parent").alias("src"),
                                           F.col("child").alias("dst"))
    roots = wiki.spark.createDataFrame([(root,)], "node string")
    found = shortest_depths(edges, roots)
    return found.select(F.col("node").alias("category"), F.col("depth").cast("int"))


def category_cycles(wiki: Wiki) -> DataFrame:
    """Categories that are their own ancestors, with the shortest cycle length."""
    edges = subcategory_edges(wiki).select(F.col("parent").alias("src"),
                                           F.col("child").alias("dst"))
    return shortest_cycles(edges).select(F.col("node").alias("category"),
                                         F.col("cycle_length").cast("int"))


# Log2 of the registers of a category's sketch; its standard error is 1.6%.
TREE_SKETCH_LOG_SIZE = 12


def category_tree_page_counts(wiki: Wiki) -> DataFrame:
    """Estimated distinct pages in every category and all categories below it.

    Each category's own pages become a sketch; sketches are then merged up the
    category tree, so that a page in several categories counts once.
    """
    own = wiki.category_link.groupBy(F.col("cl_to").alias("node")).agg(
        F.hll_sketch_agg(F.when(F.col("cl_type") == "page", F.col("cl_from")), TREE_SKETCH_LOG_SIZE).alias("sketch"))
    pages = wiki.wiki_page.filter(F.col("page_namespace") == NS_CATEGORY).select(F.col("page_title").alias("node"))
    every = own.unionByName(pages.withColumn("sketch", F.lit(None).cast("binary"))).groupBy("node").agg(
        F.max("sketch").alias("sketch"))
    edges = subcategory_edges(wiki).select(F.col("parent").alias("src"), F.col("child").alias("dst"))
    return merged_below(every, edges).select(F.col("node").alias("category"), F.col("members").alias("pages"))


def article_graph(wiki: Wiki) -> tuple[DataFrame, DataFrame]:
    """Nodes (non-redirect articles) and distinct links between different ones.

    Returns ``(nodes: node, edges: src, dst)``.
    """
    articles = wiki.wiki_page.filter((F.col("page_namespace") == NS_ARTICLE)
                                     & (F.col("page_is_redirect") == 0))
    nodes = articles.select(F.col("page_id").alias("node"))
    lt = wiki.link_target.filter(F.col("lt_namespace") == NS_ARTICLE).select("lt_id", "lt_title")
    targets = articles.select(F.col("page_id").alias("dst"), "page_title").join(
        lt, F.col("page_title") == lt.lt_title).select("lt_id", "dst")
    links = wiki.page_link.select(F.col("pl_from").alias("src"), "pl_target_id")
    edges = (links.join(nodes, links.src == nodes.node, "left_semi")
             .join(targets, links.pl_target_id == targets.lt_id)
             .select("src", "dst").filter(F.col("src") != F.col("dst")).distinct())
    return nodes, edges


def link_pagerank(wiki: Wiki, damping: float = 0.85) -> DataFrame:
    """PageRank of articles over article-to-article links."""
    nodes, edges = article_graph(wiki)
    ranks = pagerank(nodes, edges, damping)
    return ranks.select(F.col("node").alias("page_id"), F.col("rank").cast("double"))


def walled_gardens(wiki: Wiki) -> DataFrame:
    """Connected components of the undirected article link graph."""
    nodes, edges = article_graph(wiki)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.orderBy(F.col("size").desc(), F.col("component").asc()).limit(1).select(
        F.col("component").alias("_main"))
    out = comp.join(sizes, "component").join(
        F.broadcast(main), F.col("component") == F.col("_main"), "left")
    return out.select(F.col("node").alias("page_id"), "component", "size",
                      F.col("_main").isNotNull().alias("main"))


# Reference SQL (DuckDB, tables as views) stating the expected rows. The
# recursive queries keep one row per key (USING KEY), so each iteration
# works only on the rows changed by the one before.
_SUBCATEGORY_EDGES_SQL = """
edges AS (
  SELECT DISTINCT c.cl_to AS src, p.page_title AS dst
  FROM category_link c JOIN wiki_page p ON p.page_id = c.cl_from
  WHERE p.page_namespace = 14 AND c.cl_type = 'subcat')
"""

CATEGORY_DESCENDANTS_SQL = f"""
WITH RECURSIVE {_SUBCATEGORY_EDGES_SQL},
bfs(node, depth) USING KEY (node) AS (
  SELECT 'Container_categories', 0
  UNION
  (SELECT e.dst, min(b.depth) + 1 FROM bfs b JOIN edges e ON e.src = b.node
   WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.node = e.dst)
   GROUP BY e.dst))
SELECT node AS category, depth FROM bfs WHERE depth > 0
"""

CATEGORY_CYCLES_SQL = f"""
WITH RECURSIVE {_SUBCATEGORY_EDGES_SQL},
bfs(start, node, depth) USING KEY (start, node) AS (
  SELECT src, dst, min(1) FROM edges GROUP BY src, dst
  UNION
  (SELECT b.start, e.dst, min(b.depth) + 1 FROM bfs b JOIN edges e ON e.src = b.node
   WHERE b.node <> b.start
     AND NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.start = b.start AND r.node = e.dst)
   GROUP BY b.start, e.dst))
SELECT start AS category, min(depth) AS cycle_length FROM bfs WHERE node = start GROUP BY start
"""

_ARTICLE_GRAPH_SQL = """
nodes AS (SELECT page_id AS node, page_title FROM wiki_page
          WHERE page_namespace = 0 AND page_is_redirect = 0),
edges AS (
  SELECT DISTINCT pl.pl_from AS src, n.node AS dst
  FROM page_link pl
  JOIN link_target lt ON lt.lt_id = pl.pl_target_id AND lt.lt_namespace = 0
  JOIN nodes n ON n.page_title = lt.lt_title
  WHERE pl.pl_from IN (SELECT node FROM nodes) AND pl.pl_from <> n.node),
und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges)
"""

WALLED_GARDENS_SQL = f"""
WITH RECURSIVE {_ARTICLE_GRAPH_SQL},
cc(node, comp) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  (SELECT e.dst, min(c.comp) FROM cc c
   JOIN und e ON e.src = c.node
   JOIN recurring.cc r ON r.node = e.dst
   WHERE c.comp < r.comp
   GROUP BY e.dst)),
sizes AS (SELECT comp, COUNT(*) AS size FROM cc GROUP BY comp),
main AS (SELECT comp FROM sizes ORDER BY size DESC, comp LIMIT 1)
SELECT cc.node AS page_id, cc.comp AS component, s.size, cc.comp IN (SELECT comp FROM main) AS main
FROM cc JOIN sizes s ON s.comp = cc.comp
"""

# Exact counts, for judging the estimates of category_tree_page_counts.
CATEGORY_TREE_PAGE_COUNTS_SQL = f"""
WITH RECURSIVE {_SUBCATEGORY_EDGES_SQL},
names AS (SELECT cl_to AS node FROM category_link
          UNION SELECT page_title FROM wiki_page WHERE page_namespace = 14),
below(top, node) AS (
  SELECT node, node FROM names
  UNION
  SELECT b.top, e.dst FROM below b JOIN edges e ON e.src = b.node)
SELECT b.top AS category, count(DISTINCT c.cl_from) AS pages
FROM below b LEFT JOIN category_link c ON c.cl_to = b.node AND c.cl_type = 'page'
GROUP BY b.top
"""
