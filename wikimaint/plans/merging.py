"""Merges refused edits into what others have made of their pages since."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wikimaint.functions.line_merge import merge
from wikimaint.sources.sinks import stored
from wikimaint.sources.tables import Wiki


@F.pandas_udf(StringType())
def merged_text(base: pd.Series, edited: pd.Series, current: pd.Series) -> pd.Series:
    """The merged text of each row; null where changes clash or a text is null."""
    return pd.Series([None if a is None or b is None or c is None else merge(a, b, c)
                      for a, b, c in zip(base, edited, current)], dtype=object)


def merge_edit_conflicts(wiki: Wiki) -> DataFrame:
    """``ec_id, page_id, status, content`` of every refused edit.

    ``applied`` edits carry the merged text, ``unchanged`` ones were made by
    others meanwhile, and a ``conflict`` keeps the page's current text.
    """
    new, now = F.col("_merged"), F.col("ec_current")
    status = F.when(new.isNull(), "conflict").when(new == now, "unchanged").otherwise("applied")
    return wiki.edit_conflict.withColumn("_merged", merged_text("ec_base", "ec_edited", "ec_current")).select(
        "ec_id", F.col("ec_page_id").alias("page_id"), status.alias("status"), F.coalesce(new, now).alias("content"))


def publish_merged_edits(wiki: Wiki, out: str | None) -> DataFrame:
    """Write all outcomes to ``out/outcomes``, the edits for the next run to
    ``out/edits`` and the remaining conflicts to ``out/conflicts``; returns the
    outcomes. Without ``out`` nothing is written."""
    outcomes = stored(merge_edit_conflicts(wiki), out, "outcomes")
    stored(outcomes.filter(F.col("status") == "applied").drop("status"), out, "edits")
    stored(outcomes.filter(F.col("status") == "conflict").select("ec_id", "page_id"), out, "conflicts")
    return outcomes
