"""Revision history with every distinct text stored once.

``texts`` holds each text under its SHA-256; ``revisions`` holds all revisions
with the digest in place of the text. Later dumps add only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikimaint.sources.parts import PartTable
from wikimaint.sources.tables import Wiki


def with_digest(revisions: DataFrame) -> DataFrame:
    """Revisions with ``text_sha256`` (null for hidden texts)."""
    return revisions.withColumn("text_sha256", F.sha2(F.col("content").cast("binary"), 256))


def distinct_texts(wiki: Wiki) -> DataFrame:
    """One row per distinct text: its digest, size and the revisions that have it.

    Texts stay out of all shuffles, and rows are counted per page before they
    meet by text, so one text on very many revisions is spread.
    """
    size = F.octet_length(F.col("content").cast("binary")).cast("long")
    rows = with_digest(wiki.page_revision.filter(F.col("content").isNotNull())).select(
        "rev_id", "rev_page", "rev_timestamp", "text_sha256", size.alias("bytes")).dropDuplicates(["rev_id"])
    pages = rows.groupBy("text_sha256", "rev_page").agg(
        F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("revisions"),
        F.min(F.struct("rev_timestamp", "rev_id")).alias("_first"))
    return pages.groupBy("text_sha256").agg(
        F.max("bytes").alias("bytes"), F.sum("revisions").alias("revisions"), F.count(F.lit(1)).alias("pages"),
        F.min("_first").alias("_first")).select(
        "text_sha256", "bytes", "revisions", "pages", F.col("_first.rev_id").alias("first_rev_id"))


def add_revisions(wiki: Wiki, store: str) -> None:
    """Add a dump to the store: texts and revisions that it does not hold yet.

    Texts are written before the revisions that name them, so a run that dies
    midway leaves nothing unreadable and can be repeated.
    """
    texts, revisions = PartTable(wiki.spark, f"{store}/texts"), PartTable(wiki.spark, f"{store}/revisions")
    rows = with_digest(wiki.page_revision)
    wanted = rows.filter(F.col("content").isNotNull()).select("text_sha256", "content")
    stored = texts.read()
    if stored is not None:
        wanted = wanted.join(stored.select("text_sha256"), "text_sha256", "left_anti")
    texts.append(wanted.dropDuplicates(["text_sha256"]))
    new = rows.drop("content").dropDuplicates(["rev_id"])
    known = revisions.read()
    revisions.append(new if known is None else new.join(known.select("rev_id"), "rev_id", "left_anti"))


def read_revisions(spark: SparkSession, store: str) -> DataFrame:
    """All stored revisions with their texts, in the columns of ``page_revision``.
    Hidden texts are null. Runs that overlapped may have stored a row twice; it
    comes back once."""
    revisions = PartTable(spark, f"{store}/revisions").read().dropDuplicates(["rev_id"])
    texts = PartTable(spark, f"{store}/texts").read().dropDuplicates(["text_sha256"])
    return revisions.join(texts, "text_sha256", "left").drop("text_sha256")


def store_revision_texts(wiki: Wiki, store: str | None) -> DataFrame:
    """Add the dump to ``store`` and describe its distinct texts. Without
    ``store`` nothing is written."""
    if store is not None:
        add_revisions(wiki, store)
    return distinct_texts(wiki)


# Reference SQL (DuckDB, tables as views) stating the expected rows.
STORE_REVISION_TEXTS_SQL = """
SELECT sha256(content) AS text_sha256, octet_length(encode(any_value(content))) AS bytes,
       count(DISTINCT rev_id) AS revisions, count(DISTINCT rev_page) AS pages,
       arg_min(rev_id, (rev_timestamp, rev_id)) AS first_rev_id
FROM page_revision WHERE content IS NOT NULL GROUP BY 1
"""
