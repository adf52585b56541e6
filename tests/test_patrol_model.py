"""The patrol model learns a planted signal and ranks held-out redirects."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.builders import T0, page, rev, wiki_of
from wikimaint.plans import patrol_model


def _wiki(spark, n=120):
    # Made-up redirects: accepted ones point at a trivial variant of their
    # title, rejected ones at an unrelated existing page.
    pages, revs, triage, tags = [page(1, 0, "Unrelated_topic", latest=11)], [rev(11, 1, "x")], [], []
    for i in range(2, n + 2):
        accepted = i % 2 == 0
        title = f"Item {i}" + ("s" if accepted else "")
        target = f"Item {i}" if accepted else "Unrelated topic"
        pages.append(page(i, 0, title.replace(" ", "_"), 1, latest=i * 10))
        revs.append(rev(i * 10, i, "#REDIRECT", actor=7))
        triage.append((i, 1 if accepted else 2, 5, T0, T0))
        tags.append((i, 9, f"REDIRECT {target}"))
    for i in range(n + 2, n + 12):
        pages.append(page(i, 0, f"New_{i}s", 1, latest=i * 10))
        revs.append(rev(i * 10, i, "#REDIRECT", actor=7))
        triage.append((i, 0, 0, T0, T0))
        tags.append((i, 9, f"REDIRECT New {i}"))
    return wiki_of(spark, wiki_page=pages, page_revision=revs, triage_page=triage,
                   triage_tag=tags, wiki_actor=[(7, 70, "Maker")])


def test_held_out_ranking(spark):
    rows = patrol_model.reviewed_redirects(_wiki(spark)).filter("label is not null").withColumn("accepted", F.col("label"))
    hidden = rows.withColumn("label", F.when(F.col("pageid") % 10 < 7, F.col("label")))
    scored = patrol_model.scored_undecided(hidden)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="accepted").evaluate(scored)
    assert auc > 0.95


def test_creators_matter_beyond_the_title_rules(spark):
    # Made-up reviews: no title rule matches, outcomes follow the creator alone.
    rows = [(i, f"Title_{i}", "Elsewhere", i % 6, T0 if i < 150 else patrol_model.QUALITY_CUTOFF, i % 2)
            for i in range(200)] + [(900, None, None, None, T0, 1)]
    reviews = wiki_of(spark, redirect_review=rows).redirect_review
    quality = patrol_model.ranking_quality(patrol_model.held_out_scores(reviews)).collect()
    assert [(r.part, r.redirects, r.accepted, r.rules_quality) for r in quality] == [
        ("all", 50, 25, 0.5), ("no_rule", 50, 25, 0.5)]
    assert all(r.model_quality > 0.95 for r in quality)
    empty = patrol_model.ranking_quality(patrol_model.held_out_scores(reviews.limit(0))).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, 0, None, None)] * 2


def test_scores_every_unreviewed_redirect(spark):
    out = patrol_model.redirect_patrol_model(_wiki(spark))
    rows = out.collect()
    assert len(rows) == 10
    assert all(0.5 < r.score <= 1.0 and r.reason == "Rule C" for r in rows)


def test_redirects_are_computed_once(spark):
    # Made-up reviews; each row counts how often it is computed.
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(title):
        seen.add(1)
        return title

    rows = patrol_model.reviewed_redirects(_wiki(spark, 20))
    n = rows.count()
    scored = patrol_model.scored_undecided(rows.withColumn("title", counted("title")))
    assert scored.count() == 10 and scored.filter("score > 0.5").count() > 0
    assert seen.value == n == 30
