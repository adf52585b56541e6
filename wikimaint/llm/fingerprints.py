"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text answers the hash of any span in constant time, so
two spans compare in constant time and the longest common extension from two
positions is found by binary search. A fingerprint keeps the hash of the whole
text, those of its beginnings and endings at geometrically growing lengths, and
the smallest hashes of its short spans. Two fingerprints therefore tell how far
their texts agree from either end, and about how much they share anywhere.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from wikimaint.llm.text import mix

# Two primes 2^31 - c, so that products fit in 64 bits, and their bases. As 2^31
# equals c there, a product shrinks to its low 31 bits plus c times the rest.
REST = np.array([[1], [19]], np.uint64)
PRIMES = np.uint64(1 << 31) - REST
BASES = (1_000_003_217, 1_234_567_891)
# Hex digits kept of the hash of each beginning and ending.
DIGITS = 6
# Code points of the spans that are sampled, and the most that are kept of a text.
SPAN, SAMPLE = 16, 64


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the bases and of their inverses, up to ``size`` of them."""
    out = []
    for inverse in (False, True):
        own = np.ones((2, 1), np.uint64)
        step = [pow(b, -1 if inverse else 1, int(p)) for b, p in zip(BASES, PRIMES[:, 0])]
        factor = np.array(step, np.uint64)[:, None]
        while own.shape[1] < size:  # double the known powers
            own = np.concatenate([own, own * factor % PRIMES], axis=1)
            factor = factor * factor % PRIMES
        out.append(own)
    return out[0], out[1]


def _scattered(points: np.ndarray) -> np.ndarray:
    return (mix(points + np.uint64(1)) >> np.uint64(34)) + np.uint64(1)


_COMMON = _scattered(np.arange(1 << 14, dtype=np.uint64))


def _values(points: np.ndarray) -> np.ndarray:
    """A scattered 30-bit value for each code point, by a table for low ones."""
    if len(points) and points.max() >= len(_COMMON):
        return _scattered(points.astype(np.uint64))
    return _COMMON[points]


class PrefixHashes:
    """Prefix polynomial hashes of a text's code points, modulo two primes."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.size = len(points)
        self.up, self.down = _powers(1 << max(12, self.size.bit_length()))
        terms = _values(points) * self.up[:, :self.size]
        terms = (terms & np.uint64((1 << 31) - 1)) + (terms >> np.uint64(31)) * REST
        # Sums stay below 2^63 up to 2^27 code points and are reduced when used.
        self.prefix = np.zeros((2, self.size + 1), np.uint64)
        np.cumsum(terms, axis=1, out=self.prefix[:, 1:])

    def span(self, start, end) -> np.ndarray:
        """62-bit hash of the span (or spans) from ``start`` to ``end``."""
        own = self.prefix[:, end] - self.prefix[:, start]
        primes = PRIMES.reshape(2, *[1] * np.ndim(start))
        own = own % primes * self.down[:, start] % primes
        return own[0] << np.uint64(31) | own[1]

    def common_extension(self, at: int, other: PrefixHashes, other_at: int) -> int:
        """How many code points agree from ``at`` here and ``other_at`` there on."""
        low, high = 0, min(self.size - at, other.size - other_at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(at, at + middle) == other.span(other_at, other_at + middle):
                low = middle
            else:
                high = middle - 1
        return low


@lru_cache(maxsize=64)
def lengths(bits: int) -> np.ndarray:
    """Span lengths below ``2 ** bits``, each about a fifth above the one before."""
    return np.unique((2 ** (np.arange(4 * bits) / 4)).astype(np.int64))


def span_sample(hashes: PrefixHashes) -> np.ndarray:
    """The smallest distinct hashes of all spans of :data:`SPAN` code points; a
    shorter text is one span."""
    size = min(SPAN, hashes.size)
    count = hashes.size - size + 1 if size else 0
    prime = PRIMES[0, 0]
    own = (hashes.prefix[0, size:size + count] - hashes.prefix[0, :count]) % prime * hashes.down[0, :count] % prime
    few = 4 * SAMPLE
    if count > few:
        least = np.unique(np.partition(own, few)[:few])
        if len(least) >= SAMPLE:
            return least[:SAMPLE]
    return np.unique(own)[:SAMPLE]


def text_fingerprint(text: str) -> str:
    """Length, whole hash, hashes of beginnings and endings, and sampled spans, in hex."""
    hashes = PrefixHashes(text)
    n = hashes.size
    sizes = lengths(max(n.bit_length(), 1))
    sizes = sizes[sizes < n]
    ends = [hashes.span(np.zeros(len(sizes), np.int64), sizes), hashes.span(n - sizes, np.full(len(sizes), n))]
    short = ["".join([f"{h:0{DIGITS}x}" for h in (mix(e) >> np.uint64(64 - 4 * DIGITS)).tolist()]) for e in ends]
    return f"{n:x}-{int(hashes.span(0, n)):016x}-{short[0]}-{short[1]}-" + "".join(
        [f"{h:08x}" for h in span_sample(hashes).tolist()])


def _agreement(a: str, b: str, sizes: np.ndarray, most: int) -> float:
    """About how many code points agree, by binary search over hashed lengths."""
    low, high = 0, min(len(a), len(b)) // DIGITS
    top = high
    while low < high:
        middle = (low + high + 1) // 2
        cut = slice((middle - 1) * DIGITS, middle * DIGITS)
        low, high = (middle, high) if a[cut] == b[cut] else (low, middle - 1)
    if low == 0:
        return 0.0
    return (int(sizes[low - 1]) + (int(sizes[low]) if low < top else most)) / 2


def _overlap(a: str, b: str) -> float:
    """About which share of all spans of two texts both have, from their samples."""
    one, other = ({s[i:i + 8] for i in range(0, len(s), 8)} for s in (a, b))
    least = sorted(one | other)[:SAMPLE]
    return len(one.intersection(least) & other) / max(len(least), 1)


def fingerprint_likeness(a: str, b: str) -> float:
    """Share of the longer of two texts that the other has as well, from 0 to 1; 1 for
    equal texts only. It is estimated from the sampled spans, and is no less than
    what agrees from the ends."""
    if a == b:
        return 1.0
    (n, _, front, back, spans), (m, _, other_front, other_back, other_spans) = a.split("-"), b.split("-")
    n, m = int(n, 16), int(m, 16)
    sizes = lengths(max(n, m, 1).bit_length())
    both = sum(_agreement(x, y, sizes, min(n, m)) for x, y in ((front, other_front), (back, other_back)))
    overlap = _overlap(spans, other_spans)
    both = max(both, overlap * (n + m) / (1 + overlap))
    return min(both, max(n, m) - 1.0, float(min(n, m))) / max(n, m)


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([text_fingerprint(t.as_py() or "") for t in texts], pa.string())


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([None if x is None or y is None else fingerprint_likeness(x, y)
                     for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; null counts as the empty text."""
    return _fingerprints(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns, null where either is null."""
    return _likeness(a, b)
