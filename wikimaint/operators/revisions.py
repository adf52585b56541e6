"""Revision text lookups.

The revision dump repeats rows (copies are identical), so lookups
deduplicate after joining, on the much smaller joined result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikimaint.functions.titles import full_title
from wikimaint.sources.tables import Wiki


# Ids are marked in this many words of 64 bits, so what is sent to all tasks
# stays below some 64 MB, however many ids there are.
MARK_WORDS = 1 << 20


def _mark(rev_id: Column) -> tuple[Column, Column]:
    """The word and the bit in it that stand for a revision id."""
    mixed = F.xxhash64(rev_id)
    return F.pmod(mixed, F.lit(MARK_WORDS)), F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(mixed, 58).cast("int"))


def mark_revisions(revs: DataFrame, ids: DataFrame) -> DataFrame:
    """``revs`` with ``near``: true where ``rev_id`` is in the only column of
    ``ids`` and, as several ids share a mark, for a few other rows."""
    word, bit = _mark(F.col(ids.columns[0]).cast("long"))
    marks = ids.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    word, bit = _mark(F.col("rev_id"))
    near = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return revs.join(F.broadcast(marks), word == F.col("_word"), "left").select(*revs.columns, near.alias("near"))


def near_revisions(revs: DataFrame, ids: DataFrame) -> DataFrame:
    """``revs`` without most rows whose ``rev_id`` is not in the only column of ``ids``.

    No row that is in ``ids`` is lost, but a few others stay: an exact join has
    to follow. It then shuffles the texts of the wanted revisions instead of all.
    """
    return mark_revisions(revs, ids).filter("near").drop("near")


def current_text(wiki: Wiki, pages: DataFrame | None = None) -> DataFrame:
    """Current revision of ``pages`` (default: all pages).

    Returns the page columns plus ``rev_id`` (= ``page_latest``) and
    ``content`` (null when hidden). Pages whose latest revision is absent
    from the dump get no row. The join leaves rows partitioned by revision,
    so dropping its copies needs no further shuffle of the texts.
    """
    revs = wiki.page_revision.select("rev_id", "content")
    if pages is None:
        pages = wiki.wiki_page
    else:
        revs = near_revisions(revs, pages.select("page_latest"))
    return pages.join(revs, pages.page_latest == revs.rev_id).dropDuplicates(["page_id", "rev_id"])


def page_text(wiki: Wiki, namespace: int, title: str) -> DataFrame:
    """Current ``content`` of the page with this namespace and stored title."""
    page = wiki.wiki_page.filter((F.col("page_namespace") == namespace)
                                 & (F.col("page_title") == title))
    return current_text(wiki, page).select("page_id", "content")


def current_page_text(wiki: Wiki, pages: DataFrame | None = None) -> DataFrame:
    """Current wikitext of ``pages`` (default: all) with full title and revision id."""
    return titled_text(current_text(wiki, pages))


def titled_text(texts: DataFrame) -> DataFrame:
    """Rows of :func:`current_text` with the full title of their page."""
    return texts.select("page_id", F.col("page_namespace").alias("namespace"),
                        full_title("page_namespace", "page_title").alias("full_title"),
                        "rev_id", "content")


def revision_texts(wiki: Wiki, rev_ids: DataFrame, id_col: str) -> DataFrame:
    """``(rev_id, content)`` of the revisions named in ``rev_ids[id_col]``, once each."""
    wanted = rev_ids.select(F.col(id_col).alias("_want")).distinct()
    revs = wiki.page_revision.select("rev_id", "content")
    return revs.join(wanted, revs.rev_id == wanted._want, "left_semi").dropDuplicates(["rev_id"])


# Reference SQL (DuckDB, tables as views) stating the expected rows.
CURRENT_PAGE_TEXT_SQL = """
SELECT DISTINCT p.page_id, p.page_namespace AS namespace,
       CASE p.page_namespace WHEN 0 THEN '' WHEN 1 THEN 'Talk:' WHEN 2 THEN 'User:'
            WHEN 3 THEN 'User talk:' WHEN 4 THEN 'Wikipedia:' WHEN 10 THEN 'Template:'
            WHEN 14 THEN 'Category:' WHEN 118 THEN 'Draft:'
            ELSE CAST(p.page_namespace AS VARCHAR) || ':' END
         || replace(p.page_title, '_', ' ') AS full_title,
       p.page_latest AS rev_id, r.content
FROM wiki_page p JOIN page_revision r ON r.rev_id = p.page_latest
"""
