"""Byte-level byte-pair encoding and decoding over token prefixes.

Texts are cut into words by a split pattern and each word is encoded by dynamic
programming: for every prefix of its bytes, exactly one token can end the
prefix's encoding, and that token is all that is stored. Appended bytes
therefore cost only their own positions, and after an edit the positions are
computed anew only until they agree with the old ones again.

Two neighbouring tokens are valid when merging their joint bytes would give the
same two tokens; an encoding is right when all its neighbours are valid.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from wikimaint.llm.text import arrow_map, load

# The split pattern that the rank files were made for. White space is spelled
# as the Unicode property; \s also takes four separators in Python.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Words that a worker remembers, and a quarter of the token pairs; beyond this it starts anew.
REMEMBERED = 400_000
# Longer words are not remembered.
LONG_WORD = 64


class ByteTokenizer:
    """Encodes texts to token ids and back, from the lines of a rank file
    (``<base64 of the token's bytes> <rank>``)."""

    def __init__(self, source: bytes, words: str = WORDS):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, source.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.numbers = {rank: str(rank) for rank in self.tokens}
        self.find_words = regex.compile(words).findall
        self.sizes = {rank: len(token) for rank, token in self.tokens.items()}
        self.longest = max(self.sizes.values())
        self.matches = ahocorasick.Automaton()  # every token that ends at each byte, longest first
        for rank, token in self.tokens.items():
            self.matches.add_word(token.decode("latin-1"), rank)
        self.matches.make_automaton()
        self.known_pairs: dict[int, bool] = {}
        self.known_edges: dict[tuple[int, int], list[int]] = {}
        self.remembered: dict[str, list[int]] = {}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into ``token``; None for a single byte."""
        data = self.tokens[token]
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def edge(self, token: int, side: int) -> list[int]:
        """The tokens that held the first (``side`` 0) or last (1) byte of
        ``token`` while it was merged, from that byte to ``token``."""
        found = self.known_edges.get((token, side))
        if found is None:
            halves = self.halves(token)
            found = (self.edge(halves[side], side) if halves else []) + [token]
            self.known_edges[token, side] = found
        return found

    def valid(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens never joins across their border.

        Merges happen by rising rank. So the parts at the border are followed
        as they grow; they join if their joint token comes before the next
        merge on either side, or at the same rank as the one to the right.
        """
        a, b = self.edge(left, 1), self.edge(right, 0)
        never = len(self.tokens) + 1
        i = j = 0
        while True:
            next_a = a[i + 1] if i + 1 < len(a) else never
            next_b = b[j + 1] if j + 1 < len(b) else never
            joint = self.ranks.get(self.tokens[a[i]] + self.tokens[b[j]], never)
            if joint < next_a and joint <= next_b and joint != never:
                return False
            if next_a == next_b == never:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, which is never merged with its neighbours."""
        data = word.encode()
        whole = self.ranks.get(data)
        return [whole] if whole is not None else Prefixes(self, data).ids()

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``; strings that name special tokens are ordinary text."""
        words = self.find_words(text)
        ids = list(map(self.remembered.get, words))
        if None in ids:
            if len(self.remembered) > REMEMBERED:
                self.remembered.clear()
            for i, word in enumerate(words):
                if ids[i] is None:
                    ids[i] = self.remembered.get(word) or self.encode_word(word)
                    if len(word) <= LONG_WORD:
                        self.remembered[word] = ids[i]
        return list(chain.from_iterable(ids))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


class Prefixes:
    """The encodings of all prefixes of some bytes, as each one's last token."""

    def __init__(self, tokenizer: ByteTokenizer, data: bytes = b""):
        self.tokenizer = tokenizer
        self.data = b""
        self.last = [-1]  # last[i]: the token that ends the encoding of data[:i]
        self.append(data)

    def _last_tokens(self, start: int) -> Iterator[int]:
        """The last token of each prefix longer than ``start``, in order. The
        caller stores each one before it takes the next."""
        tokenizer, last = self.tokenizer, self.last
        sizes, known = tokenizer.sizes, tokenizer.known_pairs
        base = max(0, start - tokenizer.longest)
        done = start
        for end, token in tokenizer.matches.iter(self.data[base:].decode("latin-1")):
            end += base + 1
            if end <= done:
                continue
            before = end - sizes[token]
            if before:
                pair = last[before] << 32 | token
                valid = known.get(pair)
                if valid is None:
                    if len(known) >= 4 * REMEMBERED:
                        known.clear()
                    valid = known[pair] = tokenizer.valid(last[before], token)
                if not valid:
                    continue
            done = end
            yield token

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored for shorter prefixes stays."""
        start = len(self.data)
        self.data += data
        for token in self._last_tokens(start):
            self.last.append(token)

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``stop``.

        Returns how many positions were computed. A position depends only on
        as many before it as the longest token has bytes, so once that many in
        a row are as before, all later ones are.
        """
        old, shift = self.last, len(data) - (stop - start)
        self.data = self.data[:start] + data + self.data[stop:]
        self.last = old[:start + 1]
        agreed = 0
        for end, token in enumerate(self._last_tokens(start), start + 1):
            self.last.append(token)
            if end >= start + len(data):
                agreed = agreed + 1 if self.last[end] == old[end - shift] else 0
                if agreed == self.tokenizer.longest:
                    self.last += old[end - shift + 1:]
                    return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The encoding of all bytes, read back from its last token."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= self.tokenizer.sizes[self.last[end]]
        return out[::-1]


@lru_cache(maxsize=2)
def _tokenizer(source: bytes) -> ByteTokenizer:
    return ByteTokenizer(source)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def ranks_path() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs``. Null texts count as empty and
    have no ids; repeated rows stay repeated, other columns are ignored."""
    source = docs.sparkSession.sparkContext.broadcast(_read(ranks_file))

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(source.value).encode
        ids = [encode(t or "") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))],
                                         ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return arrow_map(docs.select("doc_id", "text"), f"doc_id {kind}, ids array<int>", encode)


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, data`` (the bytes) for each row of ``encoded``; null ids give no bytes."""
    source = encoded.sparkSession.sparkContext.broadcast(_read(ranks_file))

    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        decode = _tokenizer(source.value).decode
        data = [decode(i or []) for i in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, pa.binary())], ["doc_id", "data"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return arrow_map(encoded.select("doc_id", "ids"), f"doc_id {kind}, data binary", decode)


def byte_encoding_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for each row of ``docs``.

    The digests of the ids (decimal, joined by one space) and of the decoded
    bytes are taken where a text is encoded, so neither leaves the task. Null
    texts count as empty, repeated rows stay repeated, and an empty table gives
    an empty one.
    """
    source = docs.sparkSession.sparkContext.broadcast(_read(ranks_file))

    def digest(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(source.value)
        counts, encoded, decoded = [], [], []
        for text in batch.column("text"):
            ids = tokenizer.encode(text.as_py() or "")
            counts.append(len(ids))
            encoded.append(hashlib.sha256(" ".join(map(tokenizer.numbers.__getitem__, ids)).encode()).hexdigest())
            decoded.append(hashlib.sha256(tokenizer.decode(ids)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
             pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return arrow_map(docs.select("doc_id", "text"),
                     f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def document_byte_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Token counts and digests of every document under the byte-level ranks."""
    return byte_encoding_digests(load(spark, location, "documents"), ranks_path())
