"""One run that publishes every cleaned table, the pending queue, the proposed
edits and the edited page text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikimaint.operators.revisions import current_page_text
from wikimaint.plans import ingest, pending, rewrites
from wikimaint.sources.sinks import write_table, write_with_quarantine
from wikimaint.sources.tables import Wiki

# Tables with rows set aside lie in ``clean`` and ``quarantine`` below their folder.
CHECKED = ("page", "revision", "pending", "page_text")
PLAIN = ("category_link", "page_link", "template_link", "triage", "page_edit")


def _summary(published: dict[str, DataFrame], aside: dict[str, DataFrame]) -> DataFrame:
    """``table_name, published, quarantined`` from the rows of each table."""
    n, none = F.count(F.lit(1)), F.lit(0).cast("long")
    counts = [rows.agg(F.lit(name).alias("table_name"), n.alias("published"), none.alias("quarantined"))
              for name, rows in published.items()]
    counts += [rows.agg(F.lit(name).alias("table_name"), none.alias("published"), n.alias("quarantined"))
               for name, rows in aside.items()]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum("published").alias("published"), F.sum("quarantined").alias("quarantined"))


def preview_wiki_tables(wiki: Wiki) -> DataFrame:
    """What :func:`publish_wiki_tables` would count; writes nothing."""
    revisions, queue = ingest.revision_rows(wiki), pending.checked_pending_queue(wiki)
    published = {
        "page": ingest.ingest_wiki_pages(wiki), "revision": revisions.filter("known"), "pending": queue.filter("valid"),
        "page_text": current_page_text(wiki), "triage": ingest.ingest_triage_state(wiki),
        "page_edit": rewrites.all_page_edits(wiki),
        **{name: ingest.deduplicated_links(wiki, name) for name in ("category_link", "page_link", "template_link")}}
    return _summary(published, {
        "page": ingest.page_rejections(wiki).filter(F.col("reason").isNotNull()),
        "revision": revisions.filter("not known"), "pending": queue.filter("not valid"),
        "page_text": rewrites.apply_page_edits(wiki).filter(F.col("status") == "conflict")})


def publish_wiki_tables(wiki: Wiki, out: str) -> DataFrame:
    """Publish nine tables below ``out``, replacing those of an earlier run.

    Returns ``table_name, published, quarantined``, counted from what was
    written. Edits whose page has changed since are set aside, not applied.
    """
    spark = wiki.spark
    ingest.publish_wiki_pages(wiki, f"{out}/page")
    ingest.publish_revision_dump(wiki, f"{out}/revision")
    ingest.publish_link_edges(wiki, out)
    ingest.publish_triage_state(wiki, f"{out}/triage")
    pending.publish_pending_queue(wiki, f"{out}/pending")
    write_table(rewrites.all_page_edits(wiki), f"{out}/page_edit")
    edits = spark.read.parquet(f"{out}/page_edit")
    edited = wiki.wiki_page.join(edits.select("page_id"), "page_id", "left_semi")
    outcomes = rewrites.apply_edits(current_page_text(wiki, edited), edits)
    write_with_quarantine(
        rewrites.updated_page_text(wiki, outcomes),
        outcomes.filter(F.col("status") == "conflict").withColumn("reason", F.lit("page_changed_since")),
        f"{out}/page_text")

    def read(path: str) -> DataFrame:
        return spark.read.parquet(f"{out}/{path}")

    return _summary({n: read(f"{n}/clean") for n in CHECKED} | {n: read(n) for n in PLAIN},
                    {n: read(f"{n}/quarantine") for n in CHECKED})
