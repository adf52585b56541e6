"""Document quality by random Fourier features, ridge regression and isotonic
calibration.

Each text is summed up in a few statistics (shares of kinds of bytes, word and
line lengths, repetition). Random Fourier features of the standardised
statistics approximate a Gaussian kernel, ridge regression on them is solved
from normal equations summed over partitions, and an isotonic curve fitted on
labelled rows that the regression did not see turns its output into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikimaint.llm.labelled import labelled_texts
from wikimaint.llm.text import byte_slices, held_out, load, word_hashes

FOLDS, HELD_OUT_FOLD = 3, 1
FEATURES = 256
# Kernel width in standard deviations over all statistics, ridge penalty per row.
KERNEL_WIDTH = 6.0
PENALTY = 1e-4

# Kinds of bytes: other punctuation, lower case, upper case, digits, blanks,
# line feeds, sentence marks, quotes and brackets, and bytes of non-ASCII characters.
KINDS = 9
_KIND = np.zeros(256, np.int64)
for _k, _bytes in enumerate([bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b" \t\r\v\f",
                             b"\n", b".,;:?", b"\"'()[]-", bytes(range(128, 256))], 1):
    _KIND[list(_bytes)] = _k


class QualityModel(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    frequency: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    output: np.ndarray  # calibration curve: regression output ...
    score: np.ndarray   # ... and the score it stands for


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; null texts count as empty."""
    rows = []
    for _, data, offsets in byte_slices(texts):
        n = len(offsets) - 1
        length = np.diff(offsets)
        size = np.maximum(length, 1)
        kind = _KIND[data]
        row = np.repeat(np.arange(n), length)
        shares = np.bincount(row * KINDS + kind, minlength=n * KINDS).reshape(n, KINDS) / size[:, None]
        # Doubled marks such as "!!" or "||" within a text.
        twice = (data[1:] == data[:-1]) & (kind[1:] == 0) & (row[1:] == row[:-1])
        twice = np.bincount(row[1:][twice], minlength=n) / size
        words, bounds = word_hashes(data, offsets)
        count = np.diff(bounds)
        per = np.maximum(count, 1)
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
        letters = (shares[:, 1] + shares[:, 2] + shares[:, 8]) * size
        lines = shares[:, 5] * size + 1
        rows.append(np.column_stack([
            np.sqrt(shares), np.sqrt(twice), np.log1p(length), np.log1p(letters / per),
            distinct / per, np.log1p(count / lines), np.sqrt(shares[:, 0] * size / per)]))
    return np.concatenate(rows) if rows else np.zeros((0, KINDS + 6))


def fourier_features(x: np.ndarray, model: QualityModel) -> np.ndarray:
    """Cosine features with a constant one in front."""
    z = np.clip((x - model.mean) / model.spread, -8, 8)
    z = np.cos(z @ model.frequency + model.phase) * np.sqrt(2 / FEATURES)
    return np.column_stack([np.ones(len(z)), z])


def isotonic(output: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Increasing curve of least squares through ``label`` by pooling adjacent
    violators; points are the pools' mean outputs."""
    pools: list[list[float]] = []  # mean label, weight, mean output
    for i in np.argsort(output, kind="stable"):
        pools.append([label[i], weight[i], output[i]])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            y, w, x = pools.pop()
            p = pools[-1]
            total = p[1] + w
            pools[-1] = [(p[0] * p[1] + y * w) / total, total, (p[2] * p[1] + x * w) / total]
    points = np.array(pools)
    return points[:, 2], points[:, 0]


def summed(rows: DataFrame, size: int, fn) -> np.ndarray:
    """Sum over partitions of the vectors that ``fn(batch)`` returns."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += fn(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "part"])

    parts = (rows.mapInArrow(partial, "at long, part double").groupBy("at")
             .agg(F.sum("part").alias("total")).toArrow())
    out = np.zeros(size)
    out[parts.column("at").to_numpy()] = parts.column("total").to_numpy()
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = FOLDS,
                fold: int = HELD_OUT_FOLD) -> QualityModel:
    """Learn ``labels.quality`` from a bounded sample of labelled rows outside
    the held-out fold (see :mod:`wikimaint.llm.labelled`). Without any labelled
    row every text scores 0.5."""
    sample = labelled_texts(docs, labels, "quality", folds, fold)
    width = KINDS + 6

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    # A fifth of the sample is kept for the calibration curve.
    rows = sample.select("label", (F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(5)) == 0).alias("held"),
                         measured("text").alias("x")).persist()

    def matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = batch.column("x").flatten().to_numpy().reshape(-1, width)
        return x, batch.column("label").to_numpy().astype(float), \
            batch.column("held").to_numpy(zero_copy_only=False)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x, _, _ = matrix(batch)
        return np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])

    m = summed(rows, 1 + 2 * width, moments)
    count = max(m[0], 1)
    mean = m[1:1 + width] / count
    spread = np.sqrt(np.maximum(m[1 + width:] / count - mean ** 2, 1e-6))
    rng = np.random.default_rng(1)
    empty = QualityModel(mean, spread, rng.normal(size=(width, FEATURES)) / KERNEL_WIDTH,
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1),
                         np.zeros(1), np.full(1, 0.5))
    if m[0] == 0:
        rows.unpersist()
        return empty
    side = FEATURES + 1

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        x, y, held = matrix(batch)
        z = fourier_features(x[~held], empty)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y[~held], [len(z)]])

    e = summed(rows, side * side + side + 1, equations)
    gram = e[:side * side].reshape(side, side) + np.eye(side) * PENALTY * max(e[-1], 1)
    model = empty._replace(weights=np.linalg.solve(gram, e[side * side:-1]))

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, held = matrix(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(fourier_features(x[held], model) @ model.weights), pa.array(y[held])], ["output", "label"])

    # Bounded by the sample; a few labelled rows of either class pin the ends.
    curve = rows.mapInArrow(outputs, "output double, label double").toArrow()
    rows.unpersist()
    output = np.append(curve.column("output").to_numpy(), [-0.5, 1.5])
    label = np.append(curve.column("label").to_numpy(), [0.0, 1.0])
    x, y = isotonic(output, label, np.ones(len(output)))
    return model._replace(output=x, score=y)


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Probability that ``text`` (null: empty) is of good quality."""
    shared = spark.sparkContext.broadcast(model)  # under 100 KB

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        m = shared.value
        out = fourier_features(statistics(texts), m) @ m.weights
        return pa.array(np.interp(out, m.output, m.score))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs``.

    ``docs`` needs ``doc_id, text`` and ``labels`` needs ``doc_id, quality``;
    other columns are ignored. Null texts score as empty ones. A null id counts
    as not held out.
    """
    model = fit_quality(docs, labels)
    return docs.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD), F.lit(False)).alias("held_out"),
        quality_score(docs.sparkSession, model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return score_documents(load(spark, location, "documents"), load(spark, location, "labels"))
