"""Toxicity scores from character n-grams weighted by naive Bayes ratios.

A text is the set of its character n-grams of several lengths, hashed into
buckets. Each bucket's presence is scaled by the log ratio of its smoothed
document frequencies among toxic and other labelled texts, and a logistic
regression on the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikimaint.llm.labelled import labelled_texts
from wikimaint.llm.text import arrow_map, held_out, load, mix, written

# Characters of an n-gram; a short word is met by the shorter ones.
GRAM_SIZES = (3, 5, 7)
BUCKETS = 1 << 20
# Smoothing of document frequencies, in documents, shared out by class size:
# an unseen n-gram has ratio 0, a rare one a small ratio.
SMOOTHING = 10.0
# Buckets whose log ratio is within this many standard errors of 0 carry no weight;
# otherwise the many chance n-grams of a long text would drown the few that matter.
LEAST_ERRORS = 2.0
PENALTY = 1e-3
FOLDS, HELD_OUT_FOLD = 5, 0
# Texts whose features a task holds at once.
ROWS_AT_ONCE = 500


def gram_buckets(texts: pa.Array, among: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram buckets of each text (null: empty), only those
    marked in ``among`` if given. Letters count as lower case and a run of white
    space as one space; a space is put at either end."""
    for text in texts:
        plain = " ".join((text.as_py() or "").lower().split())
        own = np.frombuffer(f" {plain} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
        gram, found = np.zeros(len(own) + 1, np.uint64), []
        for k in range(min(GRAM_SIZES[-1], len(own))):
            gram = gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[k:] + np.uint64(1)
            if k + 1 in GRAM_SIZES:
                bucket = (mix(gram) >> np.uint64(44)).astype(np.uint32)
                found.append(bucket if among is None else bucket[among[bucket]])
        gram = np.sort(np.concatenate(found or [np.zeros(0, np.uint32)]))
        yield gram[np.append(True, gram[1:] != gram[:-1])] if len(gram) else gram


def log_count_ratios(texts: DataFrame) -> np.ndarray:
    """Naive Bayes log ratio of each bucket over labelled ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for label, own in zip(batch.column("label").to_numpy(), gram_buckets(batch.column("text"))):
                seen[label, own] += 1
                seen[label, BUCKETS] += 1  # documents
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])], ["bucket", "clean", "toxic"])

    totals = (texts.mapInArrow(count, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .toArrow())  # at most one row a bucket
    seen = np.zeros((2, BUCKETS + 1))
    seen[:, totals.column("bucket").to_numpy()] = [totals.column(c).to_numpy() for c in ("clean", "toxic")]
    docs = np.maximum(seen[:, -1:], 1)
    smooth = seen[:, :-1] + SMOOTHING * docs / docs.sum()
    ratio = np.log(smooth[1] / docs[1]) - np.log(smooth[0] / docs[0])
    ratio[np.abs(ratio) < LEAST_ERRORS * np.sqrt((1 / smooth).sum(0))] = 0
    return ratio


def sparse_vectors(places: pa.ListArray, scale: np.ndarray) -> pa.StructArray:
    """Sparse vectors, in the layout of Spark's vector type, with ``scale[i]`` at each of a row's ``places``."""
    n, flat = len(places), places.flatten()
    offsets = pa.array(np.append(0, np.cumsum(places.value_lengths().to_numpy())), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, len(scale), np.int32)),
         pa.ListArray.from_arrays(offsets, flat), pa.ListArray.from_arrays(offsets, pa.array(scale[flat.to_numpy()]))],
        ["type", "size", "indices", "values"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = FOLDS,
                 fold: int = HELD_OUT_FOLD) -> tuple[np.ndarray, float]:
    """Bucket weights and intercept learned from ``labels.toxic``.

    Learns from a bounded sample of labelled rows outside the held-out fold
    (see :mod:`wikimaint.llm.labelled`). Both classes weigh the same, so that the
    rare one is not missed. The texts and their n-grams stay in Spark, which sums
    the gradients; only bucket totals and weights come to the driver. Without
    labelled rows of both classes every text scores 0.5.
    """
    spark = docs.sparkSession
    texts = labelled_texts(docs, labels, "toxic", folds, fold)
    ratio = log_count_ratios(texts)
    kept = ratio != 0
    used = np.flatnonzero(kept)
    weights = np.zeros(BUCKETS, np.float32)

    def informative(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(first, ROWS_AT_ONCE)
            own = [np.searchsorted(used, g).astype(np.int32) for g in gram_buckets(part.column("text"), kept)]
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(own, pa.list_(pa.int32()))], ["label", "places"])

    rows = written(arrow_map(texts.select("label", "text"), "label int, places array<int>", informative),
                   "toxicity-features")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2 or len(used) == 0:
        return weights, 0.0
    scale = spark.sparkContext.broadcast(ratio[used])  # at most 8 MB

    def scaled(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(first, ROWS_AT_ONCE)
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), sparse_vectors(part.column("places"), scale.value)], ["label", "features"])

    share = F.when(F.col("label") == 1, sum(sizes.values()) / sizes[1]).otherwise(sum(sizes.values()) / sizes[0])
    features = T.StructType([T.StructField("label", T.IntegerType()), T.StructField("features", VectorUDT())])
    model = LogisticRegression(regParam=PENALTY, standardization=False, weightCol="share", maxIter=50).fit(
        arrow_map(rows, features, scaled).withColumn("share", share))
    weights[used] = model.coefficients.toArray() * ratio[used]
    return weights, float(model.intercept)


def toxicity_score(spark: SparkSession, model: tuple[np.ndarray, float], text: Column) -> Column:
    """Probability that ``text`` (null: empty) is toxic."""
    shared = spark.sparkContext.broadcast(model)  # 4 MB, whatever the corpus

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, intercept = shared.value
        margin = np.array([weights[own].sum(dtype=float) for own in gram_buckets(texts, weights != 0)]) + intercept
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs``.

    ``docs`` needs ``doc_id, text`` and ``labels`` needs ``doc_id, toxic``;
    other columns are ignored. Null and empty texts score like texts without
    any known n-gram. A null id counts as not held out.
    """
    model = fit_toxicity(docs, labels)
    return docs.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD), F.lit(False)).alias("held_out"),
        toxicity_score(docs.sparkSession, model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxic_documents(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return score_documents(load(spark, location, "documents"), load(spark, location, "labels"))
