"""Benchmark passages inside documents, by size-partitioned MinHash containment.

Items are partitioned by the size of their shingle sets. Each keeps its
smallest hashes as a MinHash sample, as many as its partition needs for any
document that contains enough of the item to contain one of them, whatever the
document's own size. Documents that meet a sample are compared with the item's
whole shingle set.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikimaint.llm.text import arrow_map, byte_slices, load, mix, word_hashes

# Shingles of benchmark items that one pass over the documents searches for, at
# 8 to 12 bytes each; a larger benchmark takes more passes.
BLOCK_SHINGLES = 1 << 21


class ItemIndex(NamedTuple):
    """Shingles of one block of items, sorted, with those of the samples apart."""
    ids: np.ndarray          # item id of each item
    sizes: np.ndarray        # its number of distinct shingles
    widths: np.ndarray       # its words per shingle
    sampled: np.ndarray      # sampled shingles, distinct and sorted
    shingles: np.ndarray     # all shingles, sorted
    owners: np.ndarray       # the item of each


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words."""
    count = max(len(words) - width + 1, 0)
    out = np.full(count, width, np.uint64)
    for k in range(width if count else 0):
        out = mix(out + words[k:k + count]) + np.uint64(k)
    return out


def sample_size(size: int, percent: int) -> int:
    """Hashes kept of a set of ``size``: one more than the largest set of its
    partition (sizes up to a power of two) can miss."""
    largest = 1 << int(size - 1).bit_length() if size > 1 else 1
    return min(size, largest * (100 - percent) // 100 + 1)


def index_items(ids: list, texts: list[str], width: int, percent: int) -> ItemIndex:
    """Index of items; those of fewer than ``width`` words are one shingle of
    all their words, and those without words are left out."""
    kept, sizes, widths, sampled, shingles, owners = [], [], [], [], [], []
    for _, data, offsets in byte_slices(pa.array(texts, pa.string())):
        words, bounds = word_hashes(data, offsets)
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = np.unique(runs(words[a:b], min(width, b - a))) if b > a else words[:0]
            kept.append(b > a)
            if b > a:
                owners.append(np.full(len(own), len(sizes)))
                sizes.append(len(own))
                widths.append(min(width, b - a))
                shingles.append(own)
                sampled.append(own[:sample_size(len(own), percent)])
    none = np.zeros(0, np.uint64)
    every = np.concatenate(shingles or [none])
    order = np.argsort(every, kind="stable")
    return ItemIndex(np.array(ids, np.int64)[np.array(kept, bool)], np.array(sizes, np.int64),
                     np.array(widths, np.int64), np.unique(np.concatenate(sampled or [none])), every[order],
                     np.concatenate(owners or [none]).astype(np.int64)[order])


def contained_items(index: ItemIndex, texts: pa.Array, percent: int) -> list[list[dict]]:
    """The items that each text contains ``percent`` of a hundred of, or more."""
    out: list[list[dict]] = []
    # A bitmap of hash prefixes lets most shingles pass without a search.
    maybe = np.zeros(1 << 20, bool)
    maybe[index.sampled >> np.uint64(44)] = True
    for _, data, offsets in byte_slices(texts):
        words, bounds = word_hashes(data, offsets)
        found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
        for width in np.unique(index.widths).tolist():
            own = runs(words, width)
            at = np.flatnonzero(maybe[own >> np.uint64(44)])
            near = np.searchsorted(index.sampled, own[at]).clip(max=max(len(index.sampled) - 1, 0))
            at = at[index.sampled[near] == own[at]] if len(index.sampled) else at[:0]
            rows = np.unique(np.searchsorted(bounds, at, "right") - 1)
            for row in rows.tolist():
                whole = np.unique(own[bounds[row]:max(bounds[row + 1] - width + 1, bounds[row])])
                first = np.searchsorted(index.shingles, whole)
                last = np.searchsorted(index.shingles, whole, "right")
                hit = np.flatnonzero(last > first)
                owners = [index.owners[first[h]:last[h]] for h in hit]
                if owners:
                    items, shared = np.unique(np.concatenate(owners), return_counts=True)
                    good = (index.widths[items] == width) & (100 * shared >= percent * index.sizes[items])
                    found[row] += [{"item_id": int(index.ids[i]), "n_shared": int(s), "n_shingles": int(index.sizes[i])}
                                   for i, s in zip(items[good], shared[good])]
        out += found
    return out


def item_blocks(items: DataFrame, width: int, percent: int) -> Iterator[ItemIndex]:
    """Indexes of all ``items`` (``item_id, text``), each of bounded size and built when its turn comes."""
    items = items.select(F.col("item_id").cast("long"), "text").filter("item_id is not null and text is not null").distinct()
    letters = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-letters // (4 * BLOCK_SHINGLES)))
    placed = items.withColumn("_block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    for k in range(blocks):
        rows = placed.filter(F.col("_block") == k).toArrow()
        yield index_items(rows.column("item_id").to_pylist(), rows.column("text").to_pylist(), width, percent)


def clean_documents(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose ``text`` contains none of ``items``; all columns stay."""
    for index in item_blocks(items, width, percent):
        docs = docs.filter(~_contains(docs.sparkSession, index, percent)(F.col("text")))
    return docs


def _contains(spark: SparkSession, index: ItemIndex, percent: int):
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("boolean")
    def contains(texts: pa.Array) -> pa.Array:
        return pa.array([bool(x) for x in contained_items(shared.value, texts, percent)], pa.bool_())

    return contains


def find_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles`` for every document that contains
    at least ``percent`` in a hundred of an item's distinct ``width``-word shingles.

    Null, empty and wordless texts contain nothing; items without id or words
    are found nowhere. Repeated rows of ``docs`` are each reported, and so are
    different texts of one item id.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = []
    for index in item_blocks(items, width, percent):
        shared = spark.sparkContext.broadcast(index)

        def search(batch: pa.RecordBatch, shared=shared):
            found = contained_items(shared.value, batch.column("text"), percent)
            rows = [(i, f) for i, own in enumerate(found) for f in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([i for i, _ in rows], pa.int64()))]
                + [pa.array([f[c] for _, f in rows], pa.int64()) for c in ("item_id", "n_shared", "n_shingles")],
                ["doc_id", "item_id", "n_shared", "n_shingles"])

        parts.append(arrow_map(docs.select("doc_id", "text"),
                               f"doc_id {kind}, item_id long, n_shared long, n_shingles long", search))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def leaked_items(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(load(spark, location, "documents"), load(spark, location, "benchmark"))
