"""Byte-pair encoding and decoding with word ends.

Reads a tokenizer file whose texts are put in NFC and lower case, cut into runs
of letters, single digits and runs of other marks, mapped to byte characters
and merged pair by pair, the last character carrying the word-end suffix.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from wikimaint.llm.text import arrow_map, load

# Words a worker remembers; beyond this it starts anew.
REMEMBERED_WORDS = 400_000
# Pieces of more bytes than this are merged with a heap instead of repeated scans.
SHORT_PIECE = 48
NO_RANK = np.int32(1 << 30)

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Python's split() also cuts at these separators, which are no white space here.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_characters() -> list[str]:
    """A printable character for each byte: printable Latin-1 bytes stand for
    themselves, the others for the characters from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in own else next(rest)) for b in range(256)]


class PairRanks:
    """Merge ranks of pairs of token ids, for whole arrays of pairs at once.

    A hash table in which each pair has two possible slots.
    """

    SLOT_BITS = 20

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.keys = np.full(1 << self.SLOT_BITS, -1, np.int64)
        self.ranks = np.full(1 << self.SLOT_BITS, NO_RANK, np.int32)
        keys = left.astype(np.int64) << 32 | right
        for rank, (key, *slots) in enumerate(zip(keys.tolist(), *(s.tolist() for s in self._slots(keys)))):
            turn = 0
            while True:
                slot = slots[turn]
                if self.keys[slot] < 0:
                    self.keys[slot], self.ranks[slot] = key, rank
                    break
                # Take the slot; its former pair moves to its other one.
                key, self.keys[slot] = int(self.keys[slot]), key
                rank, self.ranks[slot] = int(self.ranks[slot]), rank
                slots = [int(s[0]) for s in self._slots(np.array([key]))]
                turn = int(slots[0] == slot)

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD1342543DE82EF95)
        return ((mixed >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64),
                (mixed >> np.uint64(20) & np.uint64((1 << self.SLOT_BITS) - 1)).astype(np.int64))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; :data:`NO_RANK` where it never merges or ``right`` is negative."""
        keys = left.astype(np.int64) << 32 | right
        a, b = self._slots(keys)
        return np.where(self.keys[a] == keys, self.ranks[a],
                        np.where(self.keys[b] == keys, self.ranks[b], NO_RANK))


class Tokenizer:
    """Encodes texts to token ids and back, from the JSON text of a tokenizer file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        suffix = model["end_of_word_suffix"] or ""
        ids: dict[str, int] = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, self.merged = (np.array(x, np.int64) for x in zip(
            *[(ids[a], ids[b], ids[a + b]) for a, b in pairs]))
        self.pair_ranks = PairRanks(left, right)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile(
            "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.numbers = [str(i) for i in range(len(self.tokens))]
        self.inner = np.array([ids[c] for c in byte_characters()])
        self.last = np.array([ids[c + suffix] for c in byte_characters()])
        self.remembered: dict[str, list[int]] = {}

    def merge_short(self, data: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """``(piece, ids)`` of many short pieces, whose bytes follow each other in ``data``.

        ``parts`` holds the parts of each piece side by side and ``ranks`` the
        ranks of adjacent parts. Each turn finds every piece's lowest rank,
        leftmost first, deletes the boundary there and refreshes the ranks on
        either side.
        """
        count, width = len(sizes), int(sizes.max()) + 1
        column = np.arange(width)
        parts = np.full((count, width), -1, np.int64)
        parts[column < sizes[:, None]] = self.inner[data]
        parts[np.arange(count), sizes - 1] = self.last[data[np.cumsum(sizes) - 1]]
        ranks = self.pair_ranks(parts[:, :-1], parts[:, 1:])
        piece = np.arange(count)
        while len(piece):
            at = ranks.argmin(1)
            least = ranks[np.arange(len(at)), at]
            done = least == NO_RANK
            if done.any():
                for i, own in zip(piece[done].tolist(), parts[done].tolist()):
                    yield i, own[:own.index(-1)]
                piece, parts, ranks, at, least = (x[~done] for x in (piece, parts, ranks, at, least))
                if not len(piece):
                    break
            row = np.arange(len(at))
            parts[:, :-1] = np.where(column[:-1] > at[:, None], parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(column[:-2] >= at[:, None], ranks[:, 1:], ranks[:, :-1])
            parts[row, at] = self.merged[least]
            ranks[row, at] = self.pair_ranks(parts[row, at], parts[row, at + 1])
            inside = at > 0
            row, at = row[inside], at[inside]
            ranks[row, at - 1] = self.pair_ranks(parts[row, at - 1], parts[row, at])

    def merge_long(self, data: bytes) -> list[int]:
        """Ids of one piece of any length, in near-linear time."""
        parts = [*self.inner[list(data[:-1])].tolist(), int(self.last[data[-1]])] if len(data) > 1 \
            else [int(self.last[data[-1]])]
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        first = self.pair_ranks(np.array(parts[:-1], np.int64), np.array(parts[1:], np.int64)).tolist()
        queue = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(first) if r != NO_RANK]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if j < 0 or parts[i] != left or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and (b := after[a]) >= 0:
                    r = int(self.pair_ranks(np.array([parts[a]]), np.array([parts[b]]))[0])
                    if r != NO_RANK:
                        heapq.heappush(queue, (r, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of runs of text without white space, and of special tokens."""
        out: dict[str, list[int]] = {w: [] for w in words}
        pieces, owner = [], []
        for k, word in enumerate(words):
            if word[0] == _SPECIAL:
                out[word] = [self.special[word[1:]]]
            elif word.isalpha():
                pieces.append(word.encode())
                owner.append(k)
            else:
                own = _PIECES.findall(word)
                pieces += [p.encode() for p in own]
                owner += [k] * len(own)
        ids: list[list[int]] = [[]] * len(pieces)
        sizes = np.array([len(p) for p in pieces], np.int64)
        # Pieces of like length are merged together.
        for low, high in ((0, 8), (8, 14), (14, 24), (24, SHORT_PIECE)):
            own = np.flatnonzero((sizes > low) & (sizes <= high))
            for at in range(0, len(own), 4096):
                some = own[at:at + 4096].tolist()
                data = np.frombuffer(b"".join([pieces[i] for i in some]), np.uint8)
                for i, found in self.merge_short(data, sizes[some]):
                    ids[some[i]] = found
        for i in np.flatnonzero(sizes > SHORT_PIECE):
            ids[i] = self.merge_long(pieces[i])
        for k, found in zip(owner, ids):
            word = words[k]
            out[word] = out[word] + found if out[word] else found
        return out

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text; special tokens written in a text count as such."""
        known = self.remembered.get
        split, missing = [], set()
        for text in texts:
            words = self._words(text)
            ids = list(map(known, words))
            if None in ids:
                missing.update([w for w, i in zip(words, ids) if i is None])
            split.append((words, ids))
        new = self.encode_words(list(missing)) if missing else {}
        if len(self.remembered) + len(new) > REMEMBERED_WORDS:
            self.remembered.clear()
        self.remembered.update((w, i) for w, i in new.items() if len(w) <= SHORT_PIECE)
        for words, ids in split:
            yield list(chain.from_iterable([i if i is not None else new[w] for w, i in zip(words, ids)]))

    def _words(self, text: str) -> list[str]:
        out: list[str] = []
        at = 0
        for m in self.special_pattern.finditer(text) if "<" in text else ():
            out += [*_plain_words(text[at:m.start()]), _SPECIAL + m[0]]
            at = m.end()
        return out + _plain_words(text[at:]) if at else _plain_words(text)

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` joined by single spaces, special ones included."""
        return " ".join(map(self.tokens.__getitem__, ids))


# Marks the words that stand for special tokens; no other word holds white space.
_SPECIAL = " "


def _plain_words(text: str) -> list[str]:
    if not text.isascii():
        # One character at a time: a final sigma is lowered like any other.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
    text = text.lower()
    return [w for w in _BLANKS.split(text) if w] if _SEPARATORS.search(text) else text.split()


@lru_cache(maxsize=2)
def _tokenizer(source: str) -> Tokenizer:
    return Tokenizer(source)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` for each row of ``docs``: the token ids of the
    whole text and the text they decode to. Null texts count as empty; other
    columns are ignored."""
    source = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(source.value)
        for part in _few_rows(batch):
            ids = list(tokenizer.encode([t or "" for t in part.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())),
                 pa.array([tokenizer.decode(i) for i in ids], pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return arrow_map(docs.select("doc_id", "text"), f"doc_id {kind}, ids array<int>, decoded string", encode)


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for each row of ``docs``.

    The digests are taken where the texts are encoded, so neither ids nor
    decoded texts leave the task.
    """
    source = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def digest(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(source.value)
        for part in _few_rows(batch):
            counts, ids_digest, decoded_digest = [], [], []
            for ids in tokenizer.encode([t or "" for t in part.column("text").to_pylist()]):
                counts.append(len(ids))
                numbers = " ".join(map(tokenizer.numbers.__getitem__, ids))
                ids_digest.append(hashlib.sha256(numbers.encode()).hexdigest())
                decoded_digest.append(hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digest, pa.string()),
                 pa.array(decoded_digest, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return arrow_map(docs.select("doc_id", "text"),
                     f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _few_rows(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_path() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded text of every document."""
    return encoding_digests(load(spark, location, "documents"), tokenizer_path())
