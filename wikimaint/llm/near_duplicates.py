"""Near-duplicate documents by MinHash bands, odd sketches and exact sets.

A document is the set of its distinct word shingles. Documents with equal sets
are collapsed first. Sets that share a MinHash band are compared by odd
sketches: bitmaps holding the parity of the MinHash samples folded into them,
so that the number of ones in the XOR of two estimates their similarity. The
estimate only forms groups; links count when the full shingle sets confirm
them, and the result is the connected components of the confirmed links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikimaint.config import ensure_checkpoint_dir
from wikimaint.llm.text import (arrow_map, byte_slices, load, mix, shingle_hashes, sorted_groups,
                                spread_lookup, word_hashes, written)
from wikimaint.operators.graph import connected_components

# Bands of MinHash samples: two sets of similarity 0.8 share none of them with
# a probability below 0.002, of 0.85 below 0.0001 and of 0.9 below 1e-7.
BANDS, BAND_ROWS = 21, 6
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
# Estimates may fall this far below the threshold, about four deviations.
MARGIN = 0.13
# Sets, or shingles in sets, that one task compares at once; larger groups are
# split into blocks and every pair of blocks is compared.
BLOCK_SETS = 2048
BLOCK_SHINGLES = 1 << 18

_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def minhash(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``SAMPLES`` minima for each non-empty set (rows) of ``shingles``."""
    out = np.empty((len(bounds) - 1, SAMPLES), np.uint64)
    for j, seed in enumerate(_SEEDS):
        out[:, j] = np.minimum.reduceat(shingles * seed, bounds[:-1])
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps, ``SKETCH_BITS`` wide, of rows of MinHash samples."""
    bit = mix(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    cell = bit.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    counts = np.bincount(cell.ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((counts & 1).astype(bool).reshape(-1, SKETCH_BITS), axis=1)


def differing_bits(similarity: float) -> int:
    """Most bits in which odd sketches of such sets are expected to differ."""
    unshared = 2 * SAMPLES * (1 - similarity)
    return int(SKETCH_BITS / 2 * (1 - np.exp(-2 * unshared / SKETCH_BITS)))


def document_sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, sketch`` of every document."""
    def sketch(batch: pa.RecordBatch):
        for first, data, offsets in byte_slices(batch.column("text")):
            shingles, bounds = shingle_hashes(*word_hashes(data, offsets), width)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            keys = np.zeros(len(sizes), np.uint64)
            bands = np.zeros((len(sizes), BANDS), np.uint64)
            bits = np.zeros((len(sizes), SKETCH_BITS // 8), np.uint8)
            if len(full):
                at = np.append(bounds[:-1][full], bounds[-1])
                samples = minhash(shingles, at)
                keys[full] = mix(np.add.reduceat(mix(shingles), at[:-1]) + sizes[full].astype(np.uint64))
                rows = samples.reshape(len(full), BANDS, BAND_ROWS)
                own = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
                for r in range(BAND_ROWS):
                    own = mix(own * np.uint64(5) + rows[:, :, r])
                bands[full] = own
                bits[full] = odd_sketches(samples)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, len(sizes)).cast(pa.int64()),
                pa.array(sizes.astype(np.int64)),
                pa.array(keys.view(np.int64)),
                pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS)
                .cast(pa.list_(pa.int64())),
                pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(SKETCH_BITS // 8), len(bits), [None, pa.py_buffer(bits.tobytes())])
                .cast(pa.binary()),
            ], ["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return arrow_map(docs.select("doc_id", "text"),
                     "doc_id long, n_shingles long, set_key long, bands array<long>, sketch binary",
                     sketch)


def _stars(ids: np.ndarray, members: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Edges from every member of a component to the component's smallest id."""
    src = [ids[m] for m in members]
    return (np.concatenate(src), np.concatenate([np.full(len(s), s.min()) for s in src])) \
        if src else (ids[:0], ids[:0])


def _components(count: int, linked) -> list[np.ndarray]:
    """Components of more than one node, where ``linked(i, rest)`` marks the
    nodes of ``rest`` that node ``i`` links to. A node already reached is never
    compared again."""
    rest, found = np.arange(count), []
    while len(rest) > 1:
        queue, own, rest = [rest[0]], [rest[0]], rest[1:]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            queue += list(rest[hit])
            own += list(rest[hit])
            rest = rest[~hit]
        if len(own) > 1:
            found.append(np.array(own))
    return found


def _edge_table(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    src, dst = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, np.int64)]) for k in (0, 1))
    keep = src != dst
    return pa.table({"src": src[keep].astype(np.int64), "dst": dst[keep].astype(np.int64)})


def _in_blocks(members: DataFrame, blocks, item: str) -> DataFrame:
    """Split groups into ``blocks`` parts by ``item`` and copy each row to every
    pair of parts it belongs to (``pair``); one part gives one pair."""
    part = F.pmod(F.xxhash64(item), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    return (members.withColumn("_n", blocks).withColumn("_own", part)
            .withColumn("_other", other)
            .withColumn("pair", F.least("_own", "_other") * F.col("_n")
                        + F.greatest("_own", "_other"))
            .drop("_n", "_own", "_other"))


def sketch_links(sets: DataFrame, similarity: float) -> DataFrame:
    """``src, dst`` edges that connect all sets which share a band and whose
    odd sketches suggest at least ``similarity`` less :data:`MARGIN`."""
    most = differing_bits(similarity - MARGIN)
    exploded = sets.select("doc_id", F.explode("bands").alias("bucket"))
    shared = exploded.groupBy("bucket").agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    members = exploded.join(shared, "bucket")
    blocks = F.ceil(F.col("_size") / BLOCK_SETS)
    members = (_in_blocks(members, blocks, "doc_id").drop("_size")
               .join(sets.select("doc_id", "sketch"), "doc_id"))

    def link(rows: pa.Table, starts: np.ndarray) -> pa.Table:
        ids = rows.column("doc_id").to_numpy()
        bits = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64)
        bits = bits.reshape(len(ids), -1)
        sizes = np.diff(np.append(starts, len(ids)))
        two = starts[sizes == 2]
        close = np.bitwise_count(bits[two] ^ bits[two + 1]).sum(1, dtype=np.int64) <= most
        pairs = [(np.maximum(ids[two], ids[two + 1])[close], np.minimum(ids[two], ids[two + 1])[close])]
        for a, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            own = bits[a:a + n]

            def linked(i, rest, own=own):
                return np.bitwise_count(own[rest] ^ own[i]).sum(1, dtype=np.int64) <= most
            pairs.append(_stars(ids[a:a + n], _components(n, linked)))
        return _edge_table(pairs)

    return sorted_groups(members, ["bucket", "pair"], "src long, dst long", link).distinct()


def confirmed_links(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """``src, dst`` edges that connect, inside each group, all documents whose
    full shingle sets share at least ``percent`` in a hundred of their union.

    ``groups`` has ``doc_id, component, n_shingles``.
    """
    total = groups.groupBy("component").agg(F.sum("n_shingles").alias("_total"))
    blocks = F.ceil(F.col("_total") / BLOCK_SHINGLES)
    wanted = groups.join(total, "component").withColumn("_blocks", blocks).select(
        "doc_id", "component", "_blocks")
    texts = docs.select("doc_id", "text").join(wanted, "doc_id")

    def as_sets(batch: pa.RecordBatch):
        for first, data, offsets in byte_slices(batch.column("text")):
            shingles, bounds = shingle_hashes(*word_hashes(data, offsets), width)
            n = len(offsets) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(k).slice(first, n) for k in ("doc_id", "component", "_blocks")]
                + [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                            pa.array(shingles.view(np.int64)))],
                ["doc_id", "component", "_blocks", "shingles"])

    sets = arrow_map(texts, "doc_id long, component long, _blocks long, shingles array<long>", as_sets)

    def confirm(rows: pa.Table, starts: np.ndarray) -> pa.Table:
        ids = rows.column("doc_id").to_numpy()
        lists = rows.column("shingles").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        ends = np.append(starts[1:], len(ids))
        at = lists.offsets.to_numpy()
        values = lists.values.to_numpy()
        return _edge_table([_stars(ids[a:b], _components(b - a, _overlap(
            values[at[a]:at[b]], at[a:b + 1] - at[a], percent))) for a, b in zip(starts, ends) if b - a > 1])

    return sorted_groups(_in_blocks(sets, F.col("_blocks"), "doc_id").drop("_blocks"),
                         ["component", "pair"], "src long, dst long", confirm).distinct()


def _overlap(values: np.ndarray, at: np.ndarray, percent: int):
    """A link test on full sets: ``values[at[i]:at[i + 1]]`` is set ``i``."""
    names, codes = np.unique(values, return_inverse=True)
    sizes = np.diff(at)
    marked = np.zeros(len(names), bool)
    state = {"rest": np.arange(len(sizes)), "codes": codes, "at": at}

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        if 2 * len(rest) < len(state["rest"]):  # forget the sets already placed
            state["codes"] = np.concatenate([codes[at[r]:at[r + 1]] for r in rest])
            state["at"] = np.append(0, np.cumsum(sizes[rest]))
            state["rest"] = rest
        own = codes[at[i]:at[i + 1]]
        marked[own] = True
        both = np.add.reduceat(marked[state["codes"]], state["at"][:-1], dtype=np.int64)
        marked[own] = False
        both = both[np.searchsorted(state["rest"], rest)]
        return 100 * both >= percent * (sizes[i] + sizes[rest] - both)

    return linked


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets of ``percent`` similarity or more.

    Returns one row for each row of ``docs`` (``doc_id, text``; other columns
    are ignored): ``doc_id, n_shingles, component_id`` (the smallest reachable
    ``doc_id``) and ``kept`` (whether the document is that one). Texts that are
    null, empty or without words have no shingles and link with nothing. Rows
    without an id also stay alone: ``component_id`` is null and ``kept`` true.
    Rows that repeat an id each get that id's group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketches = written(document_sketches(docs, width), "sketches")
    linkable = sketches.filter("n_shingles > 0 and doc_id is not null")
    sets = written(linkable.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands", "sketch")).alias("_set"),
        F.count(F.lit(1)).alias("copies")).select("set_key", "copies", "_set.*"), "sets")
    close = sketch_links(sets, percent / 100).checkpoint()
    groups = _labelled(close).join(sets.select("doc_id", "n_shingles"), "doc_id")
    labels = _labelled(confirmed_links(docs, groups, width, percent).checkpoint())
    shared = (sets.select("set_key", "copies", "doc_id").join(labels, "doc_id", "left")
              .filter("copies > 1 or component is not null")
              .select("set_key", F.coalesce("component", "doc_id").alias("_first")))
    rows = sketches.select("doc_id", "n_shingles", F.expr(
        "if(n_shingles > 0 and doc_id is not null, set_key, null)").alias("set_key"))
    out = spread_lookup(rows, shared, "set_key", F.col("doc_id"))
    first = F.coalesce("_first", "doc_id")
    return out.select("doc_id", "n_shingles", first.alias("component_id"),
                      F.coalesce(first == F.col("doc_id"), F.lit(True)).alias("kept"))


def _labelled(edges: DataFrame) -> DataFrame:
    """``doc_id, component`` of all ends of ``edges``."""
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    return connected_components(nodes, edges).withColumnRenamed("node", "doc_id")


def document_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share 85% or more of their three-word shingles."""
    return near_duplicate_groups(load(spark, location, "documents"), width=3, percent=85)


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate group; all
    columns stay. Of rows that repeat an id one stays; rows without an id all stay."""
    groups = near_duplicate_groups(docs, width, percent).filter("doc_id is not null").groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    marked = written(groups.filter("not kept or rows > 1"), "duplicates")
    repeated = docs.join(marked.filter("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(marked.select("doc_id"), "doc_id", "left_anti").unionByName(repeated).select(docs.columns)
