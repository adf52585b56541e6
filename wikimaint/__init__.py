"""Wiki maintenance analytics on Spark.

Reports, review-queue selections, reminder schedules and bulk wikitext
rewrites computed from relational dumps of a wiki (pages, links,
categories, revisions, review state and user rights). Every job is a
function from DataFrames to a DataFrame built from built-in Spark
expressions; results are reports and tables of proposed actions.
"""

from wikimaint.sources.tables import Wiki, load_wiki

__all__ = ["Wiki", "load_wiki"]
