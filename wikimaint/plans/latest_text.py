"""A latest-text table per page, maintained by merging revision batches.

The table keeps, per page, the revision with the greatest
``(rev_timestamp, rev_id)``. Each batch adds only its own newest revisions as a
small part; which of them is the latest is settled when the table is read or
compacted. Merging is commutative, associative and idempotent, so batches may
arrive in any order, late or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikimaint.sources.parts import PartTable
from wikimaint.sources.tables import Wiki

LATEST_COLUMNS = ["page_id", "rev_id", "rev_timestamp", "content"]


def latest_per_page(revisions: DataFrame) -> DataFrame:
    """Newest revision of each page among ``revisions`` (page_revision rows or
    rows of a latest-text table), with its text.

    The newest are found without their texts; only texts of revisions that win
    are then looked up.
    """
    if "rev_page" in revisions.columns:
        revisions = revisions.withColumnRenamed("rev_page", "page_id")
    newest = revisions.groupBy("page_id").agg(F.max(F.struct("rev_timestamp", "rev_id")).alias("_newest"))
    wins = newest.select(F.col("_newest.rev_id").alias("rev_id"))
    return revisions.select(*LATEST_COLUMNS).join(wins, "rev_id", "left_semi").dropDuplicates(["rev_id"]).select(
        *LATEST_COLUMNS)


def upsert_batch(spark: SparkSession, target: str, batch: DataFrame) -> None:
    """Merge one batch of revisions into the table at ``target``.

    Writes the batch's own rows only, whatever the size of the table.
    """
    PartTable(spark, target).append(latest_per_page(batch))


def read_latest_table(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest-text table at ``target``; None before its first batch."""
    rows = PartTable(spark, target).read()
    return None if rows is None else latest_per_page(rows)


def compact_latest_table(spark: SparkSession, target: str) -> None:
    """Merge the parts of the table at ``target`` into one, so that reading
    stays cheap. Can run at any time beside writers and readers."""
    PartTable(spark, target).compact(latest_per_page)


def upsert_current_text(wiki: Wiki, target: str) -> DataFrame:
    """Merge the whole revision dump into the table at ``target`` and read it."""
    upsert_batch(wiki.spark, target, wiki.page_revision)
    return read_latest_table(wiki.spark, target)


# Reference SQL (DuckDB, tables as views) stating the expected rows.
UPSERT_CURRENT_TEXT_SQL = """
WITH r AS (SELECT DISTINCT rev_id, rev_page, rev_timestamp, content FROM page_revision),
o AS (SELECT *, row_number() OVER (PARTITION BY rev_page
                                   ORDER BY rev_timestamp DESC, rev_id DESC) AS k FROM r)
SELECT rev_page AS page_id, rev_id, rev_timestamp, content FROM o WHERE k = 1
"""
