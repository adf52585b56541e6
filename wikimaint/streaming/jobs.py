"""Streaming jobs: patrol, pending-change acceptance, latest text, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikimaint.functions.redirects import patrol_reason, target_from_snippet
from wikimaint.functions.titles import NS_ARTICLE, display_title
from wikimaint.plans.latest_text import upsert_batch
from wikimaint.plans.pending import text_digests
from wikimaint.plans.redirects import SNIPPET_TAG, autopatrol_allowlist
from wikimaint.sources.tables import Wiki
from wikimaint.streaming.sources import read_stream


def patrollable_stream(wiki: Wiki, triage_stream: DataFrame) -> DataFrame:
    """Patrollable redirects among streamed review rows, one row per page
    across all batches. Each batch meets the static tables as they are;
    repeated rows are dropped from the small joined result."""
    unreviewed = triage_stream.filter(F.col("ptrp_reviewed") == 0).select("ptrp_page_id")
    pages = wiki.wiki_page.filter((F.col("page_namespace") == NS_ARTICLE)
                                  & (F.col("page_is_redirect") == 1)).select(
        "page_id", "page_title", "page_latest")
    tags = wiki.triage_tag.filter(F.col("ptrpt_tag_id") == SNIPPET_TAG).select(
        "ptrpt_page_id", "ptrpt_value")
    revs = wiki.page_revision.select("rev_id", "rev_actor")
    actors = wiki.wiki_actor.select("actor_id", "actor_name")
    listed = autopatrol_allowlist(wiki).select(F.col("user").alias("_listed"))
    cand = (unreviewed.join(pages, unreviewed.ptrp_page_id == pages.page_id)
            .join(tags, F.col("page_id") == tags.ptrpt_page_id)
            .join(revs, F.col("page_latest") == revs.rev_id)
            .join(actors, F.col("rev_actor") == actors.actor_id)
            .select(F.col("page_id").alias("pageid"),
                    display_title("page_title").alias("title"),
                    target_from_snippet(F.col("ptrpt_value")).alias("target"),
                    F.col("actor_name").alias("user")))
    flagged = cand.join(listed, cand.user == listed._listed, "left")
    reason = patrol_reason(F.col("title"), F.col("target"), F.col("_listed").isNotNull())
    return (flagged.select("pageid", "title", "target", "user", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()).dropDuplicates(["pageid"]))


def start_patrol_stream(spark: SparkSession, location: str, output: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True):
    """Start the patrol stream: triage rows in, patrollable redirects appended
    exactly once to the Parquet table at ``output``."""
    wiki = Wiki(spark, location)
    stream = read_stream(spark, location, "triage_page", files_per_batch)
    writer = (patrollable_stream(wiki, stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def null_pending_stream(wiki: Wiki, queue_stream: DataFrame) -> DataFrame:
    """Streamed queue entries whose two revision texts exist and are equal,
    each pair once across all batches."""
    pairs = queue_stream.select(F.col("pr_stable_revid").alias("stable_revid"),
                                F.col("pr_revid").alias("revid"))
    texts = text_digests(wiki)
    s = texts.select(F.col("rev_id").alias("_s"), F.col("digest").alias("_sc"))
    p = texts.select(F.col("rev_id").alias("_p"), F.col("digest").alias("_pc"))
    joined = pairs.join(s, pairs.stable_revid == s._s).join(p, F.col("revid") == p._p)
    return (joined.filter(F.col("_sc") == F.col("_pc")).select("stable_revid", "revid")
            .dropDuplicates(["stable_revid", "revid"]))


def start_null_pending_stream(spark: SparkSession, location: str, output: str,
                              checkpoint: str, files_per_batch: int | None = None,
                              available_now: bool = True):
    """Start the acceptance stream: queue rows in, unchanged pairs appended once."""
    wiki = Wiki(spark, location)
    stream = read_stream(spark, location, "pending_review", files_per_batch)
    writer = (null_pending_stream(wiki, stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def start_latest_text_stream(spark: SparkSession, location: str, target: str,
                             checkpoint: str, files_per_batch: int | None = None,
                             available_now: bool = True):
    """Start the latest-text stream: each batch of revisions adds its newest
    ones to the table at ``target``. A batch replayed after a restart is merged
    again, which changes nothing. Run :func:`compact_latest_table` now and then
    beside a stream that goes on."""
    stream = read_stream(spark, location, "page_revision", files_per_batch)

    def merge(batch: DataFrame, _: int) -> None:
        upsert_batch(batch.sparkSession, target, batch)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def activity_stream(wiki: Wiki, revision_stream: DataFrame) -> DataFrame:
    """Hourly revisions and distinct editors per namespace, updated as
    revisions arrive, however late. Repeated revisions count once."""
    revs = revision_stream.select("rev_id", "rev_page", "rev_actor", "rev_timestamp") \
        .dropDuplicates(["rev_id"])
    pages = wiki.wiki_page.select(F.col("page_id").alias("_pid"),
                                  F.col("page_namespace").alias("namespace"))
    joined = revs.join(pages, revs.rev_page == pages._pid, "left")
    return joined.groupBy(F.window("rev_timestamp", "1 hour").start.alias("window_start"),
                          "namespace").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.size(F.collect_set("rev_actor")).cast("long").alias("editors"))


def start_activity_stream(spark: SparkSession, location: str, output: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Start the activity stream; each batch's updated windows are written as
    ``batch=<id>`` under ``output``, see :func:`read_activity`."""
    wiki = Wiki(spark, location)
    stream = read_stream(spark, location, "page_revision", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output}/batch={batch_id:09d}")

    writer = (activity_stream(wiki, stream).writeStream.outputMode("update")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_activity(spark: SparkSession, output: str) -> DataFrame:
    """Current value of every window: the row from its latest batch."""
    rows = spark.read.parquet(output)
    latest = rows.groupBy("window_start", "namespace").agg(
        F.max(F.struct("batch", "revisions", "editors")).alias("_l"))
    return latest.select("window_start", "namespace", F.col("_l.revisions").alias("revisions"),
                         F.col("_l.editors").alias("editors"))


# Reference SQL (DuckDB, tables as views) for the final state of the activity stream.
REVISION_ACTIVITY_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT rev_id, rev_page, rev_actor, rev_timestamp FROM page_revision)
SELECT date_trunc('hour', r.rev_timestamp) AS window_start, p.page_namespace AS namespace,
       COUNT(DISTINCT r.rev_id) AS revisions, COUNT(DISTINCT r.rev_actor) AS editors
FROM r LEFT JOIN wiki_page p ON p.page_id = r.rev_page
GROUP BY 1, 2
"""
