"""Training-data operators on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wikimaint.config import run_folder
from wikimaint.llm import (bpe, decontamination, fingerprints, gru, language_model, main_text,
                           near_duplicates, quality, toxicity, url_rules, warc)

WORDS = [f"w{i:03d}" for i in range(400)]


def text(seed: int, n: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def shingles(t: str | None, width: int) -> set:
    w = re.findall("[^ \t-\r]+", (t or "").lower())
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def test_near_duplicates_match_all_pairs(spark):
    base = text(1)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, base), (7, base.upper()), (8, text(2))]
    rows += [(10 + k, " ".join(base.split()[:110 - 3 * k] + text(50 + k, 3).split())) for k in range(12)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, 3, 85).collect()}
    sets = {i: shingles(t, 3) for i, t in rows}
    label = {i: i for i in sets}
    for _ in sets:  # spread the smallest id along all links
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == \
        {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_one_row_stays_for_a_group_and_for_a_repeated_id(spark):
    docs = spark.createDataFrame([(1, text(1)), (1, text(1)), (2, text(1)), (None, text(1)), (3, None)],
                                 "doc_id long, text string")
    left = near_duplicates.one_of_each_group(docs)
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 3]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_items_are_found_inside_long_texts(spark):
    item = text(3, 30)
    docs = spark.createDataFrame([(1, text(4, 3000) + " " + item + " " + text(5, 3000)), (2, text(6, 500)), (3, None),
                                  (4, " ".join(item.split()[:15]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_items(docs, items).collect()] == [(1, 7, 26, 26)]
    assert {r.doc_id for r in decontamination.clean_documents(docs, items).collect()} == {2, 3, 4}


@pytest.mark.parametrize("letters", [1 << 21, 60])
def test_items_match_a_plain_search(spark, monkeypatch, letters):
    # In one block or in many; one item id has two texts.
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", letters)
    items = [(i % 19, text(i, 3 + 2 * i)) for i in range(20)]
    docs = {100 + i: " ".join([text(i + 50, 40), *t.split()[i % 3:], "x"]) for i, (_, t) in enumerate(items)}
    docs |= {1: None, 2: "", 3: " ".join(t for _, t in items)}

    def contained(t, item):
        width = min(5, len(item.split()))
        own = shingles(item, width)
        both = len(own & shingles(t, width))
        return (both, len(own)) if 100 * both >= 80 * len(own) else None
    want = sorted((d, i, *found) for d, t in docs.items() if t for i, own in items if (found := contained(t, own)))
    got = decontamination.find_items(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_prefix_hashes_find_the_longest_common_extension():
    a, b = "the same start, then Ünlike", "XX the same start, then alike"
    got = fingerprints.PrefixHashes(a).common_extension(0, fingerprints.PrefixHashes(b), 3)
    assert got == len(os.path.commonprefix([a, b[3:]]))
    one, two = fingerprints.text_fingerprint(a * 9), fingerprints.text_fingerprint(a * 9 + "!")
    assert fingerprints.fingerprint_likeness(one, one) == 1 > fingerprints.fingerprint_likeness(one, two) > 0.5
    assert fingerprints.fingerprint_likeness(fingerprints.text_fingerprint(""), one) == 0


def test_fingerprints_see_what_texts_share_between_their_ends():
    base, other = text(1, 2000), text(2, 2000)
    prints = [fingerprints.text_fingerprint(t) for t in (base, "A" + base[1:-1] + "Z", "A" + other[1:-1] + "Q")]
    assert fingerprints.fingerprint_likeness(*prints[:2]) > 0.9
    assert fingerprints.fingerprint_likeness(*prints[1:]) < 0.1


def test_archives_give_back_what_was_written(spark):
    # A payload that looks like a record itself, long enough for several segments.
    tricky = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc é" * 2000
    pages = {1: None, 2: "", 3: tricky, 4: tricky, 5: "short", 6: "short", 7: "é" * 500, 8: "é" * 500}
    path = run_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([(i, "http://a/\r\nb", h) for i, h in pages.items()],
                                              "page_id long, url string, html string"), path)
    got = {r.page_id: tuple(r)[1:] for r in warc.page_records(warc.read_archives(spark, path)).collect()}
    first = {3: 4, 7: 8}
    assert got == {i: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                       "revisit" if i in first else "response", first.get(i)) for i, h in pages.items()}


def test_archives_keep_repeated_rows(spark):
    # Made-up pages: one row twice, in several segments, and the same id with other content.
    long, other = "one page " * 9000, "another page " * 9000
    rows = [(5, "http://a/", long), (5, "http://a/", long), (5, "http://b/", other), (4, "http://c/", long)]
    path = run_folder(spark, "test-archives-repeated")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    records = warc.read_archives(spark, path)
    got = sorted(tuple(r) for r in warc.page_records(records).select("page_id", "payload_bytes", "record_type", "refers_to")
                 .fillna(0).collect())
    assert got == [(4, len(long), "revisit", 5), *[(5, len(long), "response", 0)] * 2, (5, len(other), "response", 0)]
    ids = {r.record_id: r.payload for r in records.collect()}
    target = records.filter("record_type = 'revisit'").first().refers_to
    assert len(ids) == 4 and ids[target].decode() == long


def test_longest_rule_decides(spark):
    urls = ["http://www.Example.com/en/x", "http://example.com/en/", "http://a.net/es/?q", "http://a.org/", "x", None,
            "http://example.com", "ftp://notexample.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "rule string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("net/es/", "block"), (None, "allow"),
        (None, "allow"), (None, "allow"), (None, "allow"), ("com/", "allow")]


def test_main_text_leaves_out_page_furniture():
    page = """<title>no</title><nav><a href=x>Home</a></nav><div class="ad">Buy</div><article><h1>Head &amp; line</h1>
        <p>One<br>two <b>three</b><p>Four<aside>no</aside><div class="comments"><p>I agree</div></article><footer>no"""
    assert main_text.main_text(page) == "Head & line\n\nOne two three\n\nFour"
    assert main_text.main_text(None) == main_text.main_text("<script>x</script>") == ""


def test_class_names_do_not_leave_out_the_article():
    wrapped = """<div class="content has-sidebar"><article class="post no-comments"><h1>Head</h1><p>Some text
        <div class="comments"><article class="comment">I agree</article></div><p>More</article></div>
        <div class="related"><article>Other</article></div>"""
    # The second article has no such class itself, but the first holds most of the text.
    assert main_text.main_text(wrapped.replace("Some text", "Some text " * 9)).startswith("Head\n\nSome text")
    assert main_text.main_text(wrapped.replace(" no-comments", "")) == "Head\n\nSome text\n\nMore"
    assert main_text.main_text("<div id=with-sidebar><p>All of it</div><div class=share>Tell</div>") == "All of it"
    assert main_text.main_text("<div role=main>One<div class=ad>Buy</div>Two</div>") == "One\n\nTwo"


def test_lines_of_links_stay_inside_the_main_text():
    links = "".join(f"<li><a href=x>Source {i}</a></li>" for i in range(4))
    page = f"<nav>Menu</nav><p>{'Long paragraph. ' * 40}</p><h2><a href=x>Linked</a></h2><ul>{links}</ul><p>Bye.</p>"
    assert main_text.main_text(page).split("\n\n")[1:] == ["Linked", *[f"Source {i}" for i in range(4)], "Bye."]


def test_text_surges_and_dives_between_plain_parts():
    # A made-up page that declares no article.
    long = "Some long paragraph of the story, told at length. " * 6
    story = [long.strip(), "A linked line", long.strip()]
    apart = "<h1>Head</h1>" + "".join(f"<div>{t}</div>" for t in story).replace("A linked line", "<a href=x>A linked line</a>")
    page = "<div>Log in or register</div>{}<div>Copyright 2020 Acme</div>"
    assert main_text.main_text(page.format(apart)).split("\n\n") == ["Head", *story]
    together = "<div><p>By us.</p>" + "".join(f"<p>{t}</p>" for t in story) + "<p>Bye.</p></div>"
    assert main_text.main_text(page.format(together)).split("\n\n") == ["By us.", *story, "Bye."]
    poem = [f"Line {i} of a poem" for i in range(12)]
    assert main_text.main_text("".join(f"<div>{t}</div>" for t in poem)).split("\n\n") == poem


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer
    path = bpe.tokenizer_path()
    reference, own = Tokenizer.from_file(path), bpe.Tokenizer(open(path, encoding="utf-8").read())
    texts = ["", "Don't  stop 123!!", "<|endoftext|>x", "ΟΔΟΣ İ é", "abc" * 200, "a\x1cb\x85c", text(1), "it's" * 40]
    for t, ids in zip(texts, own.encode(texts)):
        want = reference.encode(t, add_special_tokens=False).ids
        assert ids == want and own.decode(ids) == reference.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("module, column", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_rank_held_out_texts(spark, module, column):
    # Invented texts: those of label 1 hold a made-up slur, or differ in case and marks.
    def one(i):
        return text(i, 40) + " zorgblat" if column == "toxic" else text(i, 40)

    def zero(i):
        return text(i, 40) if column == "toxic" else text(i, 40).upper().replace(" ", "!! ")
    docs = spark.createDataFrame([(i, one(i) if i % 2 else zero(i)) for i in range(400)] + [(400, None), (None, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (5, None)], f"doc_id long, {column} int")
    rows = module.score_documents(docs, labels).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.95
    assert {r.score for r in module.score_documents(docs, labels.limit(0)).collect()} == {0.5}


def test_toxicity_features_become_sparse_vectors(spark):
    places = pa.array([[9], [0, 2], [], [1]], pa.list_(pa.int32()))[1:]
    got = toxicity.sparse_vectors(places, np.array([0.5, 1.5, -2.0])).to_pylist()
    assert got == [{"type": 0, "size": 3, "indices": i, "values": v}
                   for i, v in (([0, 2], [0.5, -2.0]), ([], []), ([1], [1.5]))]


def test_toxicity_sees_short_words_in_any_script(spark):
    # "zorg" and "зорг" are made-up slurs.
    docs = [(i, text(i, 40) + (" zorg" if i % 4 == 1 else " Зорг" if i % 4 == 3 else "")) for i in range(400)]
    odd = {1000: "ZORG", 1001: "зорг", 1002: "", 1003: None, 1004: text(7, 200_000), 1005: text(7, 200_000) + "\tzorg "}
    docs = spark.createDataFrame(docs + list(odd.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_documents(docs, labels).collect()}
    assert score[1000] > 0.5 > score[1002] == score[1003] and score[1001] > 0.5
    assert score[1005] > score[1004]


def test_character_ngrams_match_a_plain_search():
    def grams(t):
        t = re.sub(r"\s+", " ", f" {t or ''} ").lower()
        return {t[i:i + k] for k in toxicity.GRAM_SIZES for i in range(len(t) - k + 1)}
    texts = [None, "", "a", "AB\tab ab", "é😀é😀é", text(1, 9)]
    got = [own.tolist() for own in toxicity.gram_buckets(pa.array(texts))]
    assert [len(own) for own in got] == [len(grams(t)) for t in texts]
    for a, own in zip(texts, got):
        for b, other in zip(texts, got):
            assert len(grams(a) & grams(b)) == len(set(own) & set(other))


def test_language_model_counts_and_learns(spark):
    # Two made-up languages that never mix within a text.
    docs = [(i, " ".join(np.random.default_rng(i).choice([f"{a}{'xy'[i % 2]}" for a in "abcdefgh"], 400))) for i in range(200)]
    docs += [(200, None), (201, "New words")]
    rows = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    counts = Counter()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in docs}
    for i, own in tokens.items():
        if not rows[i].held_out:
            counts.update(own)
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, own in tokens.items():
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / total) for t in own))
        assert rows[i].n_known == sum(counts[t] > 0 for t in own)
    held = [r for r in rows.values() if r.held_out and r.doc_id < 200]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_tells_words_of_a_class_apart(spark):
    # Two made-up sets of words with the same ending that never mix within a text.
    docs = [(i, " ".join(np.random.default_rng(i).choice([f"{'ab'[i % 2]}{k}ing" for k in range(40)], 400)))
            for i in range(200)]
    rows = language_model.score_texts(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    held = [r for r in rows if r.held_out]
    # Knowing the set saves log10(2) a word; classes alone give a part of that.
    assert sum(r.score - r.base_score for r in held) > 0.2 * sum(r.n_tokens for r in held)


def test_word_gradients():
    rng = np.random.default_rng(0)
    first = np.array([0, 1, 4, 9])
    w = {k: v.astype(float) for k, v in gru.initial_weights(3).items()}
    w |= {"words": rng.normal(size=(9, gru.HIDDEN)), "word_bias": rng.normal(size=9)}
    words = rng.integers(0, 9, (5, 3))
    args = (rng.normal(size=(3, gru.HIDDEN)), rng.integers(0, 3, (5, 3)), np.searchsorted(first, words, "right") - 1,
            rng.random((5, 3)) < 0.2, words, first)
    g = gru.gradients(w, *args)[0]
    for k in w:
        at = tuple(rng.integers(0, n) for n in w[k].shape)
        losses = []
        for step in (1e-5, -1e-5):
            w[k][at] += step
            losses.append(gru.gradients(w, *args)[2])
            w[k][at] -= step
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(g[k][at], abs=1e-6)


def test_network_gradients():
    rng = np.random.default_rng(0)
    w = {k: v.astype(float) for k, v in gru.initial_weights(7).items()}
    args = (rng.normal(size=(3, gru.HIDDEN)), rng.integers(0, 7, (5, 3)), rng.integers(0, 7, (5, 3)), rng.random((5, 3)) < 0.2)
    g = gru.gradients(w, *args)[0]
    for k in w:
        at = tuple(rng.integers(0, n) for n in w[k].shape)
        losses = []
        for step in (1e-5, -1e-5):
            w[k][at] += step
            losses.append(gru.gradients(w, *args)[2])
            w[k][at] -= step
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(g[k][at], abs=1e-6)


def test_windows_pass_every_token_once_and_in_order(monkeypatch):
    rng = np.random.default_rng(3)
    sizes = [rng.integers(1, 40, 30), np.array([700, 1, 2]), rng.integers(1, 9, 400), np.zeros(0, int)]
    runs, want, at = [], [], 0
    for own in sizes:
        bounds = np.append(0, np.cumsum(own))
        runs.append((np.arange(at, at + bounds[-1]), bounds))
        want += [list(range(at + a, at + b)) for a, b in zip(bounds[:-1], bounds[1:])]
        at += int(bounds[-1])
    for most in (100, gru.MOST_HELD):
        monkeypatch.setattr(gru, "MOST_HELD", most)
        got, last = [[] for _ in want], [None] * 8
        for lanes, before, codes, fresh, documents in gru.windows(runs, -5, 8):
            assert len(codes) <= gru.WINDOW
            for t in range(len(codes)):
                for k, b, c, f, d in zip(lanes, before[t], codes[t], fresh[t], documents[t]):
                    assert f == (not got[d]) and b == (-5 if f else got[d][-1]) and (f or last[k] == d)
                    got[d].append(c)
                    last[k] = d
        assert got == want


@pytest.mark.parametrize("message,body", [
    (b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2;x=1\r\nde\r\n0\r\n\r\n", b"abcde"),
    (b"HTTP/1.1 200 OK\r\ntransfer-encoding:CHUNKED\r\n\r\n1\r\na\r\n0\r\n\r\n", b"a"),
    (b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nplain text", b"plain text"),
    (b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n9\r\nshort\r\n", b"9\r\nshort\r\n"),
    (b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n", b""),
    (b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc", b"3\r\nabc"),
])
def test_bodies_with_and_without_chunks(message, body):
    assert warc.decode_body(message) == body
