"""Log-likelihood of documents under a gated recurrent language model.

The output softmax is factored by classes: from all tokens before it, a recurrent
network gives the probability of a token's class, and then that of the token
among those of its class. The most frequent words are classes of their own; other
words are grouped by their last two bytes, so that unseen words have a class as
well. Words too rare to learn from share one leaf of their class, which the corpus
counts divide. A text's tokens are its words and one end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikimaint.llm import gru
from wikimaint.llm.text import (LOWER, byte_slices, held_out, load, span_hashes, word_spans, written)

FOLDS, HELD_OUT_FOLD = 5, 1
# Classes of single words and of word endings.
WORD_CLASSES, ENDING_CLASSES = 24, 40
# Words that the network tells apart within their classes: the most frequent, if
# seen so often.
LEAF_WORDS, LEAF_COUNT = 4000, 50
# Most words whose counts are sent to every task (12 bytes each); the counts of
# all others are joined.
FREQUENT_WORDS = 500_000
# Bytes of text that run through the network together.
RUN_BYTES = 1 << 23
# Documents that the network first learns from, before all partitions train it.
FIRST_DOCUMENTS = 1000
END = np.uint64(0xE0D)  # stands for the end token among word hashes
END_KEY = 65536         # and among word endings


class Vocabulary(NamedTuple):
    tokens: int               # all training tokens
    types: int                # distinct ones
    words: np.ndarray         # hashes of frequent words, sorted
    logs: np.ndarray          # log10 of their counts plus a half
    single: np.ndarray        # hashes of words with a leaf of their own, sorted
    leaf: np.ndarray          # the leaf of each
    ending_leaf: np.ndarray   # leaf of the other words of each two-byte ending
    first: np.ndarray         # first leaf of each class, and the number of leaves
    share: np.ndarray         # log10 of each leaf's smoothed size


def tokens(texts: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, hashes, endings, bounds)`` of the tokens of runs of texts."""
    for first, data, offsets in byte_slices(texts, limit):
        starts, ends, bounds = word_spans(data, offsets)
        last, other = (LOWER[data[ends - k]].astype(np.int64) for k in (1, 2))
        ending = last | np.where(ends - starts > 1, other, 0) << 8
        # One end token after the words of each text.
        yield (first, np.insert(span_hashes(data, starts, ends), bounds[1:], END),
               np.insert(ending, bounds[1:], END_KEY), bounds + np.arange(len(bounds)))


def token_counts(texts: DataFrame) -> DataFrame:
    """``word, ending, count`` over all tokens of ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, endings, _ in tokens(batch.column("text"), RUN_BYTES):
                own, at, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.view(np.int64)), pa.array(endings[at]), pa.array(n)], ["word", "ending", "count"])

    return (texts.select("text").mapInArrow(count, "word long, ending long, count long")
            .groupBy("word", "ending").agg(F.sum("count").alias("count")))


def build_vocabulary(counts: DataFrame) -> tuple[Vocabulary, int]:
    """The vocabulary of ``counts``, and the count below which words are not in it."""
    endings = counts.groupBy("ending").agg(  # at most one row for each two bytes
        F.sum("count").alias("n"), F.count(F.lit(1)).alias("types")).toArrow().to_pandas()
    total, types = int(endings.n.sum()), int(endings.types.sum())
    # The lowest count of which all words still fit, from the number of words of each count.
    by_count = counts.groupBy(F.least("count", F.lit(1_000_000)).alias("count")).agg(
        F.count(F.lit(1)).alias("types")).toArrow().to_pandas().sort_values("count", ascending=False)
    fits = by_count["count"][by_count.types.cumsum() <= FREQUENT_WORDS]
    cutoff = int(fits.min()) if len(fits) else 1 << 62
    frequent = counts.filter(F.col("count") >= cutoff).toArrow()
    words = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, n, ending = words[order], *(frequent.column(c).to_numpy()[order] for c in ("count", "ending"))
    ranked = np.lexsort((words, -n))
    ranked = ranked[ending[ranked] != END_KEY]
    top, told = np.sort(ranked[:WORD_CLASSES - 1]), ranked[WORD_CLASSES - 1:][:LEAF_WORDS]
    told = told[n[told] >= LEAF_COUNT]
    end = np.searchsorted(words, END)
    own = np.sort(np.append(top, end)) if len(words) > end and words[end] == END else top
    size = np.zeros(65536 + 1)
    kinds = np.zeros(65536 + 1)
    size[endings.ending], kinds[endings.ending] = endings.n, endings.types
    np.subtract.at(size, ending[own], n[own])
    np.subtract.at(kinds, ending[own], 1)
    # Endings in order of their last byte, cut into classes of like size.
    byte_order = np.argsort((np.arange(65536) & 255) << 8 | np.arange(65536) >> 8, kind="stable")
    reached = np.cumsum(size[byte_order] + 1e-9)
    ending_class = np.zeros(65536 + 1, np.int64)
    ending_class[byte_order] = WORD_CLASSES + np.minimum(
        reached / reached[-1] * ENDING_CLASSES, ENDING_CLASSES - 1).astype(np.int64)
    classes = WORD_CLASSES + ENDING_CLASSES
    # Each class has a leaf for its other words, or its only one, and then those told apart.
    told = told[np.argsort(ending_class[ending[told]], kind="stable")]
    owner = ending_class[ending[told]]
    first = np.append(0, np.cumsum(1 + np.bincount(owner, minlength=classes)))
    told_leaf = np.arange(len(told)) + owner + 1
    np.subtract.at(size, ending[told], n[told])
    np.subtract.at(kinds, ending[told], 1)
    class_size = np.bincount(ending_class, size, classes) + 0.5 * (np.bincount(ending_class, kinds, classes) + 1)
    class_size[:len(own)] = n[own] + 0.5  # a word alone in its class has all of it
    share = np.empty(first[-1])
    share[first[:-1]], share[told_leaf] = class_size, n[told] + 0.5
    single, leaf = np.append(own, told), np.append(first[:len(own)], told_leaf)
    order = np.argsort(single)
    return Vocabulary(total, types, words, np.log10(n + 0.5), words[single[order]], leaf[order], first[ending_class],
                      first, np.log10(share)), cutoff


def leaves(v: Vocabulary, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Leaf of each token."""
    out = v.ending_leaf[endings]
    if len(v.single):
        at = np.searchsorted(v.single, words).clip(max=len(v.single) - 1)
        out = np.where(v.single[at] == words, v.leaf[at], out)
    return out


def train_network(texts: DataFrame, v: Vocabulary, shared) -> gru.Weights:
    """Network weights learned from all ``texts``.

    A first fit on a few documents gives common weights. From these every
    partition trains on all its documents, and the results are averaged by the
    number of tokens behind them.
    """
    end = int(leaves(v, np.array([END]), np.array([END_KEY]))[0])
    weights = gru.initial_weights(WORD_CLASSES + ENDING_CLASSES)
    # Start from overall shares, which few documents may not teach.
    weights["words"] = np.zeros((len(v.share), gru.HIDDEN), np.float32)
    weights["word_bias"] = (v.share * np.log(10)).astype(np.float32)
    sizes = np.add.reduceat(10.0 ** v.share, v.first[:-1])
    weights["bias"] = np.log(sizes / sizes.sum()).astype(np.float32)
    few = texts.select("text").limit(FIRST_DOCUMENTS).toArrow()
    warm = gru.Trainer(weights, 0.02)
    warm.learn(((leaves(v, words, endings), bounds) for _ in range(3)
                for _, words, endings, bounds in tokens(few.column("text"), RUN_BYTES // 4)), end, v.first)
    start = texts.sparkSession.sparkContext.broadcast(warm.w)
    names = sorted(weights)
    size = sum(weights[k].size for k in names)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = gru.Trainer(start.value, 0.004), 0

        def runs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal seen
            for batch in batches:
                for _, words, endings, bounds in tokens(batch.column("text"), RUN_BYTES // 2):
                    seen += len(words)
                    yield leaves(shared.value, words, endings), bounds

        own.learn(runs(), end, shared.value.first)
        flat = np.concatenate([own.w[k].ravel() for k in names]).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(flat * seen, seen), pa.float64()),
                                          pa.array(np.arange(size + 1))], ["part", "at"])

    total = np.zeros(size + 1)
    parts = (texts.select("text").mapInArrow(train, "part double, at long").groupBy("at")
             .agg(F.sum("part").alias("total")).toArrow())
    total[parts.column("at").to_numpy()] = parts.column("total").to_numpy()
    if not total[-1]:
        return warm.w
    out, at = {}, 0
    for k in names:
        out[k] = (total[at:at + weights[k].size] / total[-1]).reshape(weights[k].shape).astype(np.float32)
        at += weights[k].size
    return out


def score_texts(docs: DataFrame, folds: int = FOLDS, fold: int = HELD_OUT_FOLD) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``; other columns are ignored).

    Learns from all rows outside the held-out fold. Returns ``doc_id, held_out,
    n_tokens, n_known`` (tokens seen in training), ``train_tokens, base_score``
    (log10 probability under smoothed token counts) and ``score`` (that under
    the model). Null texts count as empty: one end token. A null id counts as not
    held out.
    """
    spark = docs.sparkSession
    out = F.coalesce(held_out(F.col("doc_id"), folds, fold), F.lit(False))
    rows = docs.select("doc_id", "text", out.alias("held_out"))
    training = rows.filter(~F.col("held_out"))
    counts = written(token_counts(training), "token-counts")
    v, cutoff = build_vocabulary(counts)
    shared = spark.sparkContext.broadcast(v)
    network = spark.sparkContext.broadcast(train_network(training, v, shared))
    end = int(leaves(v, np.array([END]), np.array([END_KEY]))[0])
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        for batch in batches:
            columns: list[tuple] = []

            def runs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for _, words, endings, bounds in tokens(batch.column("text"), RUN_BYTES):
                    code = leaves(v, words, endings)
                    at = np.searchsorted(v.words, words).clip(max=max(len(v.words) - 1, 0))
                    known = v.words[at] == words if len(v.words) else np.zeros(len(words), bool)
                    logs = np.where(known, v.logs[at] if len(v.words) else 0, np.log10(0.5))
                    rare = np.flatnonzero(~known)
                    # Sums over each text; every text has its end token.
                    columns.append((np.diff(bounds), *(np.add.reduceat(x, bounds[:-1]) for x in (
                        known.astype(np.int64), logs, v.share[code])), np.diff(np.searchsorted(rare, bounds)), words[rare]))
                    yield code, bounds

            network_score = gru.document_scores(network.value, runs(), batch.num_rows, end, v.first) / np.log(10)
            if not columns:
                continue
            size, known, logs, shares, rare_size, rare = (np.concatenate(c) for c in zip(*columns))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("row", "doc_id", "held_out")]
                + [pa.array(size), pa.array(known), pa.array(logs), pa.array(network_score - shares),
                   pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare_size)).astype(np.int32)),
                                            pa.array(rare.view(np.int64)))],
                ["row", "doc_id", "held_out", "n_tokens", "known", "logs", "given", "rare"])

    parts = written(rows.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", "held_out", "text").mapInArrow(
        score, f"row long, doc_id {kind}, held_out boolean, n_tokens long, known long, logs double, given double,"
        " rare array<long>"), "token-scores")
    # Words without a place in the vocabulary: unseen ones count a half already.
    rare = (parts.select("row", F.explode("rare").alias("word"))
            .join(counts.filter(F.col("count") < cutoff).select("word", "count"), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"),
                                F.sum(F.log10(F.col("count") + 0.5) - F.log10(F.lit(0.5))).alias("gain")))
    logs = F.col("logs") + F.coalesce("gain", F.lit(0.0))
    smooth = float(np.log10(v.tokens + 0.5 * (v.types + 1)))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * smooth).alias("base_score"), (logs + F.col("given")).alias("score"))


def document_likelihoods(spark: SparkSession, location: str) -> DataFrame:
    """Log-likelihood of every document, learned from those not held out."""
    return score_texts(load(spark, location, "documents"))
