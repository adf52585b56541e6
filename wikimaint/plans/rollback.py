"""Edits that take back what one account did last on every page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikimaint.functions.titles import full_title
from wikimaint.operators.revisions import revision_texts
from wikimaint.sources.sinks import stored
from wikimaint.sources.tables import Wiki

MISFIRED_BOT = "Tidyline Bot"


def pages_last_edited_by(wiki: Wiki, user: str) -> DataFrame:
    """``page_id, base_rev_id, restored_rev_id`` of pages whose last revisions are
    by ``user`` and that have an earlier one by somebody else.

    Revisions go by ``(rev_timestamp, rev_id)``. The newest revision of all and
    the newest by others settle a page, so no page's history is sorted.
    """
    own = wiki.wiki_actor.filter(F.col("actor_name") == user).select(F.col("actor_id").alias("_own")).distinct()
    revisions = wiki.page_revision.select("rev_page", "rev_id", "rev_timestamp", "rev_actor").join(
        own, F.col("rev_actor") == F.col("_own"), "left")
    place = F.struct("rev_timestamp", "rev_id")
    others = F.col("_own").isNull()
    pages = revisions.groupBy("rev_page").agg(F.max(place).alias("_newest"),
                                              F.max(F.when(others, place)).alias("_others"))
    return pages.filter(F.col("_newest") > F.col("_others")).select(
        F.col("rev_page").alias("page_id"), F.col("_newest.rev_id").alias("base_rev_id"),
        F.col("_others.rev_id").alias("restored_rev_id"))


def _with_texts(wiki: Wiki, user: str) -> DataFrame:
    found = pages_last_edited_by(wiki, user)
    named = wiki.wiki_page.select("page_id", full_title("page_namespace", "page_title").alias("title")).join(found, "page_id")
    ids = found.select(F.explode(F.array("base_rev_id", "restored_rev_id")).alias("rev_id"))
    texts = revision_texts(wiki, ids, "rev_id")
    old = texts.select(F.col("rev_id").alias("base_rev_id"), F.col("content").alias("old_content"))
    new = texts.select(F.col("rev_id").alias("restored_rev_id"), F.col("content").alias("new_content"))
    return named.join(old, "base_rev_id").join(new, "restored_rev_id")


def _edits(pages: DataFrame, user: str) -> DataFrame:
    return pages.filter(F.col("new_content").isNotNull()).select(
        "page_id", "title", "base_rev_id", "restored_rev_id", "old_content", "new_content",
        (~F.col("old_content").eqNullSafe(F.col("new_content"))).alias("changed"),
        F.concat(F.lit(f"Take back the last edits by {user}, restoring revision "),
                 F.col("restored_rev_id").cast("string")).alias("summary"), F.lit(True).alias("minor"))


def roll_back_user_edits(wiki: Wiki, user: str = MISFIRED_BOT) -> DataFrame:
    """Proposed edits that restore each page as it was before the last unbroken
    run of revisions by ``user``. Pages whose earlier text is hidden get none."""
    return _edits(_with_texts(wiki, user), user)


def publish_rollback(wiki: Wiki, out: str | None, user: str = MISFIRED_BOT) -> DataFrame:
    """Write the proposed edits to ``out/edits`` and the pages whose text to
    restore is hidden to ``out/hidden``; returns the edits. Without ``out`` nothing is written."""
    pages = _with_texts(wiki, user)
    stored(pages.filter(F.col("new_content").isNull()).select("page_id", "title", "restored_rev_id"), out, "hidden")
    return stored(_edits(pages, user), out, "edits")


# Reference SQL (DuckDB, tables as views) stating the expected rows but for the summary.
ROLL_BACK_USER_EDITS_SQL = """
WITH r AS (SELECT DISTINCT rev_id, rev_page, rev_timestamp, content, rev_actor IN
             (SELECT actor_id FROM wiki_actor WHERE actor_name = 'Tidyline Bot') AS own FROM page_revision),
o AS (SELECT *, row_number() OVER (PARTITION BY rev_page ORDER BY rev_timestamp DESC, rev_id DESC) AS k FROM r),
f AS (SELECT rev_page, min(k) FILTER (NOT own) AS k FROM o GROUP BY rev_page)
SELECT p.page_id, CASE p.page_namespace WHEN 0 THEN '' WHEN 1 THEN 'Talk:' WHEN 2 THEN 'User:'
            WHEN 3 THEN 'User talk:' WHEN 4 THEN 'Wikipedia:' WHEN 10 THEN 'Template:'
            WHEN 14 THEN 'Category:' WHEN 118 THEN 'Draft:'
            ELSE CAST(p.page_namespace AS VARCHAR) || ':' END || replace(p.page_title, '_', ' ') AS title,
       n.rev_id AS base_rev_id, b.rev_id AS restored_rev_id, n.content AS old_content, b.content AS new_content,
       n.content IS DISTINCT FROM b.content AS changed, true AS minor
FROM f JOIN o b ON b.rev_page = f.rev_page AND b.k = f.k JOIN o n ON n.rev_page = f.rev_page AND n.k = 1
JOIN wiki_page p ON p.page_id = f.rev_page
WHERE f.k > 1 AND b.content IS NOT NULL
"""
