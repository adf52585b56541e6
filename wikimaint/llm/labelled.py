"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikimaint.llm.text import held_out

# Labelled rows that a classifier is fitted on at most, chosen by a hash of
# their id. At 12 bytes a row the sample is small enough to broadcast.
SAMPLE_ROWS = 40_000


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, folds: int, fold: int,
                   rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents outside
    the held-out ``fold`` of ``folds``. Rows without id or label are left out,
    and so are ids with repeated or contradicting labels beyond the first."""
    chosen = (labels.select("doc_id", F.col(column).cast("int").alias("label"))
              .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
                      & ~held_out(F.col("doc_id"), folds, fold))
              .groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
