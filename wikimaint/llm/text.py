"""Vectorised word and shingle hashing over Arrow text columns.

Words are maximal runs of bytes outside ``0x20, 0x09-0x0D``, with A-Z
lower-cased. A whole slice of texts is hashed at once: each byte is mapped to
a random 64-bit value, a prefix polynomial over those values is built, and a
word's hash is the difference of two prefix values, brought to a common power.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wikimaint.config import run_folder

# Bytes of text hashed at once; keeps the working arrays small.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_BYTE_VALUES = _BYTE_VALUES[LOWER]


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of runs of rows of about ``limit`` bytes.

    A longer text comes alone and whole. Nulls count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of every text, and each text's bounds among them."""
    solid = ~SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = solid
    after[offsets] = False
    starts = np.flatnonzero(solid & ~before[:-1])
    ends = np.flatnonzero(solid & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of ``data``, A-Z as a-z. Spans are in order and apart."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # as many spans at once as fit in a slice
        base = int(starts[first])
        last = max(int(np.searchsorted(ends, base + SLICE_BYTES, "right")), first + 1)
        part = data[base:ends[last - 1]]
        up, down = _powers(1 << max(20, len(part).bit_length()))
        prefix = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[:len(part)], out=prefix[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (prefix[b] - prefix[a]) * down[a] + (b - a).astype(np.uint64)
        first = last
    return mix(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and each text's bounds in that array."""
    starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(data, starts, ends), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``width``-word shingles of each text, sorted per
    text, and each text's bounds. A text of fewer words has one shingle, the
    whole sequence; a text without words has none."""
    count = len(words) - width + 1
    joined = np.zeros(max(count, 0), np.uint64)
    for k in range(width if count > 0 else 0):
        joined = mix(joined + words[k:k + count]) + np.uint64(k)
    parts, sizes = [], [0]
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            own = joined[a:b - width + 1]
            own = np.sort(own)
            own = own[np.append(True, own[1:] != own[:-1])]
        elif b > a:
            own = np.full(1, b - a, np.uint64)
            for w in words[a:b]:
                own = mix(own * np.uint64(3) + w)
        else:
            own = words[:0]
        parts.append(own)
        sizes.append(len(own))
    return (np.concatenate(parts) if parts else words[:0]), np.cumsum(sizes)


def arrow_map(df: DataFrame, schema: str | StructType, fn: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]
              ) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from fn(batch)
    return df.mapInArrow(run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the cluster's shared folder and read again."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load(spark: SparkSession, location: str, table: str) -> DataFrame:
    """The table ``<location>/<table>.parquet``."""
    return spark.read.parquet(f"{location}/{table}.parquet")


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``key`` as text leaves ``fold`` modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold


# Copies of a lookup row that frequent keys are spread over.
SPREAD = 32


def spread_lookup(rows: DataFrame, lookup: DataFrame, key: str, scatter: Column, keep_copy: bool = False) -> DataFrame:
    """Left join of ``rows`` with ``lookup`` (unique ``key``) that splits
    frequent keys: each lookup row is copied :data:`SPREAD` times and every row
    picks one copy by its ``scatter`` value. With ``keep_copy`` its number stays
    as ``_copy``; windows over ``key`` and ``_copy`` then need no other shuffle."""
    copies = lookup.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    picked = rows.withColumn("_copy", F.pmod(F.xxhash64(scatter), F.lit(SPREAD)).cast("int"))
    found = picked.join(copies, [key, "_copy"], "left")
    return found if keep_copy else found.drop("_copy")


def sorted_groups(df: DataFrame, keys: list[str], schema: str,
                  fn: Callable[[pa.Table, np.ndarray], pa.Table]) -> DataFrame:
    """Apply ``fn(rows, starts)`` to runs of whole groups of ``df``.

    Rows are shuffled and sorted by the 64-bit integer ``keys``; ``starts``
    holds the first row of each group in ``rows``. Many small groups share one
    call, and a group is held whole, so callers bound its size by ``keys``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            new = np.zeros(batch.num_rows, bool)
            for c in cols:
                new[1:] |= c[1:] != c[:-1]
            new[0] = last is not None and tuple(c[0] for c in cols) != last
            last = tuple(c[-1] for c in cols)
            cuts = np.flatnonzero(new)
            if len(cuts):
                held.append(batch.slice(0, cuts[-1]))
                yield from apply(held)
                held = [batch.slice(cuts[-1])]
            else:
                held.append(batch)
        if held:
            yield from apply(held)

    def apply(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        if rows.num_rows:
            new = np.zeros(rows.num_rows, bool)
            new[0] = True
            for k in keys:
                c = rows.column(k).to_numpy()
                new[1:] |= c[1:] != c[:-1]
            yield from fn(rows, np.flatnonzero(new)).to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
