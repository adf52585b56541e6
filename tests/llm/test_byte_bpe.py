"""Byte-level tokens against another implementation, and edits against a fresh encoding."""

import hashlib
import random

import pytest
import tiktoken

from wikimaint.llm.byte_bpe import (
    ByteTokenizer, Prefixes, byte_encoding_digests, decode_ids, encode_texts, ranks_path)

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ALPHABETS = ["aabbc eE'st  \n\t", "the and ing  'll re", "".join(map(chr, range(32, 127))),
             "\x1c\x1d\x85\xa0  ab1\u3000é漢字кир\U0001f600\u0301\u200b", "   \n a0"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(ranks_path(), "rb") as f:
        return ByteTokenizer(f.read())


@pytest.fixture(scope="module")
def other(tokenizer):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=tokenizer.ranks, special_tokens={})


def test_ids_equal_those_of_another_implementation(tokenizer, other):
    draw = random.Random(1)
    texts = ["", "a" * 3000, "<|endoftext|>", " " * 500 + "x"]
    for _ in range(3000):
        alphabet = draw.choice(ALPHABETS)
        texts.append("".join(draw.choice(alphabet) for _ in range(draw.randint(0, 40))))
        texts.append("".join(tokenizer.tokens[draw.randrange(50_000)].decode("utf-8", "ignore") for _ in range(4)))
    for text in texts:
        ids = tokenizer.encode(text)
        assert ids == other.encode_ordinary(text), text
        assert tokenizer.decode(ids).decode() == text


def test_appends_and_edits_give_the_encoding_of_the_new_bytes(tokenizer):
    draw = random.Random(2)
    for _ in range(60):
        word = Prefixes(tokenizer, bytes(draw.choice(b"theaneriontiio") for _ in range(draw.randint(0, 500))))
        for _ in range(4):
            start = draw.randint(0, len(word.data))
            stop = draw.randint(start, min(len(word.data), start + 5))
            new = bytes(draw.choice(b"theanerion") for _ in range(draw.randint(0, 6)))
            want = word.data[:start] + new + word.data[stop:]
            word.replace(start, stop, new)
            assert word.data == want and word.last == Prefixes(tokenizer, want).last
        word.append(b"ing")
        assert word.last == Prefixes(tokenizer, want + b"ing").last


def test_edits_compute_few_positions(tokenizer):
    word = Prefixes(tokenizer, b"thequickbrownfoxjumps" * 500)
    assert word.replace(100, 101, b"x") < 2 * tokenizer.longest


def test_tables_with_odd_rows(spark, tokenizer, other):
    rows = [(1, "Hello world", "x"), (1, "Hello world", "x"), (2, None, "x"), (None, "", "x"), (3, "été " * 5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(map(tuple, byte_encoding_digests(docs, ranks_path()).collect()), key=repr)
    want = []
    for doc_id, text, _ in rows:
        ids = other.encode_ordinary(text or "")
        want.append((doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want, key=repr)
    encoded = encode_texts(docs, ranks_path())
    decoded = {r.doc_id: bytes(r.data).decode() for r in decode_ids(encoded, ranks_path()).collect()}
    assert decoded == {1: "Hello world", 2: "", None: "", 3: "été " * 5000}
    assert byte_encoding_digests(docs.limit(0), ranks_path()).collect() == []
