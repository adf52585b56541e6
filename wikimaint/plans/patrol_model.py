"""A learned acceptance score for new redirects.

Past review outcomes are the labels. The title rule that matches, the distance
between title and target, words that only the title has, and how often reviewers
accepted the creator's other redirects are the features of a logistic regression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikimaint.config import ensure_checkpoint_dir
from wikimaint.functions.redirects import AUTOPATROL, RULE_LABELS, patrol_reason
from wikimaint.functions.titles import NS_ARTICLE
from wikimaint.plans.redirects import autopatrol_allowlist, classify_redirects, redirect_candidates
from wikimaint.sources.sinks import write_table
from wikimaint.sources.tables import Wiki

ACCEPTED, REJECTED, UNREVIEWED = 1, 2, 0
REASONS = (AUTOPATROL, *dict.fromkeys(RULE_LABELS))
# Reviews' worth of the average outcome mixed into each creator's acceptance rate.
CREATOR_SMOOTHING = 2.0
WORD_BUCKETS = 1 << 12
QUALITY_CUTOFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)

RULE_FEATURES = {f"rule_{i}": r for i, r in enumerate(REASONS)}
FEATURES = [*RULE_FEATURES, "no_rule", "no_target", "edit_share", "one_edit", "few_edits", "length_gap",
            "extra_signs", "creator_rate", "creator_unknown"]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def with_features(rows: DataFrame) -> DataFrame:
    """Add the model's features to ``title, target, user, reason, label``.

    ``label`` is 1 for accepted, 0 for refused and null for undecided redirects.
    A redirect's own outcome never counts towards its creator's rate.
    """
    creators = rows.filter(F.col("label").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_yes"))
    overall = F.coalesce(rows.agg(F.avg("label")).scalar(), F.lit(0.5))
    joined = rows.join(creators, "user", "left")
    n = F.coalesce("_n", F.lit(0)) - F.col("label").isNotNull().cast("int")
    yes = F.coalesce("_yes", F.lit(0.0)) - F.coalesce("label", F.lit(0.0))
    own_title, own_target = F.coalesce("title", F.lit("")), F.coalesce("target", F.lit(""))
    title, target = F.lower(own_title), F.lower(own_target)
    longest = F.greatest(F.length(title), F.length(target), F.lit(1))
    edits = F.levenshtein(title, target)
    signs = F.length(F.regexp_replace(own_title, r"[\p{L}\p{N} ]", "")) - F.length(
        F.regexp_replace(own_target, r"[\p{L}\p{N} ]", ""))
    values = {name: F.coalesce(F.col("reason") == rule, F.lit(False)) for name, rule in RULE_FEATURES.items()}
    values |= {
        "no_rule": F.col("reason").isNull(), "no_target": F.col("target").isNull(),
        "edit_share": edits / longest, "one_edit": edits <= 1, "few_edits": edits <= 3,
        "length_gap": F.abs(F.length(title) - F.length(target)) / longest,
        "extra_signs": F.greatest(F.least(signs, F.lit(5)), F.lit(-5)),
        "creator_rate": (yes + CREATOR_SMOOTHING * overall) / (n + CREATOR_SMOOTHING),
        "creator_unknown": n == 0,
    }
    return joined.select(*rows.columns, *[c.cast("double").alias(name) for name, c in values.items()],
                         F.array_except(_words(title), _words(target)).alias("extra_words"))


def labelled(features: DataFrame) -> DataFrame:
    """Redirects with a known outcome."""
    return features.filter(F.col("label").isNotNull())


def fit_patrol_model(training: DataFrame, reg: float = 0.001) -> PipelineModel:
    """Fit the logistic regression on labelled rows of :func:`with_features`."""
    words = HashingTF(inputCol="extra_words", outputCol="word_counts", numFeatures=WORD_BUCKETS)
    assembler = VectorAssembler(inputCols=[*FEATURES, "word_counts"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                            regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[words, assembler, lr]).fit(training)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``score``: the model's probability of acceptance."""
    scored = model.transform(rows)
    return scored.withColumn("score", vector_to_array("probability")[1].cast("double")) \
        .drop("word_counts", "features", "rawPrediction", "probability", "prediction")


def scored_undecided(rows: DataFrame) -> DataFrame:
    """Undecided redirects of ``rows`` (see :func:`with_features`) with their
    score, learned from the decided ones; 0.5 for all when none is decided."""
    # Both are read several times, by every pass of the fit among others.
    ensure_checkpoint_dir(rows.sparkSession)
    features = with_features(rows.checkpoint()).checkpoint()
    undecided = features.filter(F.col("label").isNull())
    known = labelled(features)
    if known.isEmpty():
        return undecided.withColumn("score", F.lit(0.5))
    return score(fit_patrol_model(known), undecided)


def reviewed_redirects(wiki: Wiki) -> DataFrame:
    """Every article redirect with a review row: ``pageid, title, target, user,
    reason, state, label``. Autopatrolled pages carry no human judgement."""
    pages = wiki.wiki_page.filter((F.col("page_namespace") == NS_ARTICLE)
                                  & (F.col("page_is_redirect") == 1)).select(
        "page_id", "page_title", "page_latest")
    cands = redirect_candidates(wiki, pages, wiki.triage_page, state=None)
    classified = classify_redirects(cands, autopatrol_allowlist(wiki))
    states = wiki.triage_page.select(F.col("ptrp_page_id").alias("pageid"),
                                     F.col("ptrp_reviewed").alias("state")).dropDuplicates(["pageid"])
    label = F.when(F.col("state") == ACCEPTED, 1.0).when(F.col("state") == REJECTED, 0.0)
    return classified.join(states, "pageid").withColumn("label", label)


def redirect_patrol_model(wiki: Wiki) -> DataFrame:
    """Acceptance score of every unreviewed article redirect.

    Columns ``pageid, title, target, user, reason, score``; ``reason`` is
    the fixed rule (or null) so the score can be read beside it.
    """
    return scored_undecided(reviewed_redirects(wiki)).filter(F.col("state") == UNREVIEWED).select(
        "pageid", "title", "target", "user", "reason", "score")


def held_out_scores(reviews: DataFrame, cutoff: dt.datetime = QUALITY_CUTOFF) -> DataFrame:
    """Redirects decided from ``cutoff`` on, scored by what was decided before:
    ``id, title, target, reason, score, accepted``."""
    title = F.translate("rr_title", "_", " ")
    accepted = F.col("rr_accepted").cast("double")
    rows = reviews.select(
        F.col("rr_id").alias("id"), title.alias("title"), F.col("rr_target").alias("target"),
        F.col("rr_actor").alias("user"), patrol_reason(title, F.col("rr_target"), F.lit(False)).alias("reason"),
        F.when(F.col("rr_decided") < F.lit(cutoff), accepted).alias("label"), accepted.alias("accepted"))
    return scored_undecided(rows).select("id", "title", "target", "reason", "score", "accepted")


def ranking_quality(scores: DataFrame) -> DataFrame:
    """How well scores rank accepted above refused redirects, over ``all`` of them
    and over those that ``no_rule`` accepts: the share of such pairs in order,
    ties counting half, for the model and for the title rules; null without pairs."""
    rows = scores.withColumn("by_rule", F.col("reason").isNotNull().cast("double"))
    out = []
    for part, own in (("all", rows), ("no_rule", rows.filter(F.col("reason").isNull()))):
        n, yes = own.agg(F.count(F.lit(1)), F.coalesce(F.sum("accepted"), F.lit(0)).cast("long")).first()
        quality = [BinaryClassificationEvaluator(rawPredictionCol=c, labelCol="accepted", numBins=0).evaluate(own)
                   if 0 < yes < n else None for c in ("score", "by_rule")]
        out.append((part, n, yes, *quality))
    return scores.sparkSession.createDataFrame(
        out, "part string, redirects long, accepted long, model_quality double, rules_quality double")


def publish_ranking_quality(wiki: Wiki, out: str, cutoff: dt.datetime = QUALITY_CUTOFF) -> DataFrame:
    """Write :func:`held_out_scores` to ``out`` and return their quality."""
    write_table(held_out_scores(wiki.redirect_review, cutoff), out)
    return ranking_quality(wiki.spark.read.parquet(out))
