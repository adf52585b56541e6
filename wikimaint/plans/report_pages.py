"""All report pages as ordered lines, for reports too large to hold as one text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikimaint.operators.report import json_lines, wikitable_lines
from wikimaint.plans import categories, orphans, redirects, review
from wikimaint.sources.tables import Wiki


def report_pages(wiki: Wiki) -> dict[str, DataFrame]:
    """``line_no, line`` of each report, by name."""
    def by_category(rows: DataFrame, count: str, intro: str) -> DataFrame:
        return wikitable_lines(rows, "category", ("Category", count), intro, ":Category:")

    return {
        "draft_polluted_categories_report": by_category(
            categories.draft_polluted_categories(wiki), "Drafts", categories.DRAFT_REPORT_INTRO),
        "container_categories_report": by_category(
            categories.container_categories_with_pages(wiki), "Pages", categories.CONTAINER_REPORT_INTRO),
        "disambiguation_categories_report": by_category(
            categories.disambiguation_categories_with_pages(wiki), "Pages", categories.DISAMBIGUATION_REPORT_INTRO),
        "linked_orphans_report": wikitable_lines(
            orphans.linked_orphans(wiki), "page", ("Page", "Links"), orphans.ORPHAN_REPORT_INTRO),
        "redirect_patrol_report": json_lines(
            redirects.patrollable_redirects(wiki), redirects.PATROL_FIELDS, ["pageid"]),
        "unreview_report": json_lines(review.pages_to_unreview(wiki), review.UNREVIEW_FIELDS, ["pageid"]),
    }


def publish_report_lines(wiki: Wiki, out: str | None) -> DataFrame:
    """Write each report to ``out/<report>`` as text files that give its lines
    when read in name order, and return ``report, line_no, line`` of all.
    Without ``out`` nothing is written."""
    pages = report_pages(wiki)
    for name, lines in pages.items() if out is not None else ():
        (lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line")
         .write.mode("overwrite").text(f"{out}/{name}"))
    return reduce(DataFrame.unionByName, [
        lines.select(F.lit(name).alias("report"), "line_no", "line") for name, lines in pages.items()])
