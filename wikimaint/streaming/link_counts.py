"""Incoming article links per title, kept current from the revision stream.

Two streams follow each other. The first keeps, per page, the links of its newest
revision and writes a signed change for every link that an edit adds (+1) or
removes (-1). The second sums the changes per title and publishes the new counts
of the titles that changed. Neither reads anything again that it has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wikimaint.functions.titles import NS_ARTICLE
from wikimaint.sources.tables import Wiki
from wikimaint.streaming.sources import read_stream

CHANGES = "title string, change long"
# The newest revision seen of a page, and the titles that it links to.
NEWEST = "rev_time long, rev_id long, titles array<string>"


def linked_titles(text: Column) -> Column:
    """Distinct titles that a text links to: of each ``[[...]]`` without further
    brackets or line feeds, the part before any ``|`` or ``#``. Null links to nothing."""
    inner = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\[\[([^\[\]\n]*)\]\]"), 1)
    titles = F.transform(inner, lambda link: F.translate(F.trim(F.regexp_extract(link, r"\A[^|#]*", 0)), " ", "_"))
    return F.array_distinct(F.filter(titles, lambda t: t != ""))


def article_links(wiki: Wiki, revisions: DataFrame) -> DataFrame:
    """``page_id, rev_time, rev_id, titles`` of revisions of articles that are no redirects."""
    sources = wiki.wiki_page.filter((F.col("page_namespace") == NS_ARTICLE) & (F.col("page_is_redirect") == 0)).select(
        "page_id")
    return revisions.join(sources, revisions.rev_page == sources.page_id).select(
        "page_id", F.unix_micros("rev_timestamp").alias("rev_time"), "rev_id", linked_titles(F.col("content")).alias("titles"))


def _changes(page: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes in one page's links; revisions older than the newest one change nothing."""
    old = state.get if state.exists else (-(1 << 63), 0, [])
    new = old
    for batch in batches:
        for row in zip(batch["rev_time"], batch["rev_id"], batch["titles"]):
            if row[:2] > tuple(new[:2]):
                new = row
    if new is not old:
        titles = [str(t) for t in new[2]]
        state.update((int(new[0]), int(new[1]), titles))
        added, gone = set(titles) - set(old[2]), set(old[2]) - set(titles)
        yield pd.DataFrame({"title": [*added, *gone], "change": [1] * len(added) + [-1] * len(gone)})


def start_link_change_stream(spark: SparkSession, location: str, output: str, checkpoint: str,
                             files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the first stream: revisions in, signed link changes appended once to ``output``."""
    revisions = read_stream(spark, location, "page_revision", files_per_batch)
    changes = article_links(Wiki(spark, location), revisions).groupBy("page_id").applyInPandasWithState(
        _changes, CHANGES, NEWEST, "append", GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def start_link_count_stream(spark: SparkSession, changes: str, output: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start the second stream over the ``changes`` folder of the first. After each
    batch, the counts that changed are written to ``batch=<id>`` under ``output``."""
    counts = (spark.readStream.schema(CHANGES).parquet(changes)
              .groupBy("title").agg(F.sum("change").alias("pages")))

    def publish(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={number:09d}")

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_link_counts(spark: SparkSession, output: str) -> DataFrame:
    """``title, pages``: the latest count of every title that is still linked to."""
    newest = spark.read.parquet(output).groupBy("title").agg(F.max_by("pages", "batch").alias("pages"))
    return newest.filter(F.col("pages") > 0)


# Reference SQL (DuckDB, tables as views) for the final counts.
LINK_COUNTS_SQL = r"""
WITH newest AS (
  SELECT rev_page, arg_max(coalesce(content, ''), (rev_timestamp, rev_id)) AS content
  FROM page_revision JOIN wiki_page ON page_id = rev_page
  WHERE page_namespace = 0 AND page_is_redirect = 0 GROUP BY rev_page),
links AS (SELECT rev_page, unnest(regexp_extract_all(content, '\[\[([^\[\]\n]*)\]\]', 1)) AS link FROM newest),
titles AS (SELECT DISTINCT rev_page,
                  replace(trim(split_part(split_part(link, '|', 1), '#', 1), ' '), ' ', '_') AS title FROM links)
SELECT title, count(*) AS pages FROM titles WHERE title <> '' GROUP BY title
"""
