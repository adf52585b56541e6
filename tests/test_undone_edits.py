"""The revision that undoes a bot edit, against a direct search."""

from __future__ import annotations

import random

from wikimaint.plans import pending


def test_first_undoing_revision_on_random_histories(spark):
    rng = random.Random(3)
    rows, want = [], set()
    for page in range(120):
        kinds = rng.choice([2, 5, 30])
        texts = [rng.choice([None, *range(kinds)]) for _ in range(rng.randint(1, 60))]
        for i, text in enumerate(texts):
            by_bot = rng.random() < 0.4
            rows.append((page, i + 1, None if text is None else texts.index(text) + 1, by_bot, len(texts)))
            if by_bot and text is not None:
                want |= {(page, i + 1, j + 1) for j in range(i + 1, len(texts))
                         if texts[j] not in (None, text) and texts[j] in texts[:i]
                         and not any(t not in (None, text) and t in texts[:i] for t in texts[i + 1:j])}
    history = spark.createDataFrame(rows, "page_id long, pos long, text long, by_bot boolean, last long")
    assert {tuple(r) for r in pending._first_undoing(history).collect()} == want
