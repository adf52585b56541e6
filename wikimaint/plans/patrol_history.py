"""Replays past redirect reviews through the patrol rules, each with the
autopatrol list that was in force when it was decided."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikimaint.functions.redirects import patrol_reason
from wikimaint.functions.titles import display_title
from wikimaint.sources.sinks import stored
from wikimaint.sources.tables import Wiki


def listed_periods(changes: DataFrame) -> DataFrame:
    """``al_user, since, until`` of every period on the autopatrol list.

    ``until`` is excluded, and null while the user is still listed. Changes that
    confirm the state before them start no new period, so a user has as few
    periods as possible. Of changes at the same time the greatest ``al_id``
    decides; the others' periods are empty and left out.
    """
    history = Window.partitionBy("al_user").orderBy("al_changed", "al_id")
    listed = F.col("al_listed") == 1
    turns = changes.withColumn("_before", F.lag(listed, 1, False).over(history)).filter(listed != F.col("_before"))
    periods = turns.withColumn("until", F.lead("al_changed").over(history)).filter(listed)
    return periods.select("al_user", F.col("al_changed").alias("since"), "until").filter(
        F.col("until").isNull() | (F.col("since") < F.col("until")))


def patrol_backtest(wiki: Wiki) -> DataFrame:
    """The reason that the patrol job would have had for each reviewed redirect,
    beside what the reviewer decided: ``rr_id, user, reason, accepted``."""
    reviews = wiki.redirect_review.select("rr_id", "rr_title", "rr_target", "rr_actor", "rr_decided", "rr_accepted")
    actors = wiki.wiki_actor.select("actor_id", F.col("actor_name").alias("user"))
    named = reviews.join(actors, reviews.rr_actor == actors.actor_id, "left")
    periods = listed_periods(wiki.allowlist_change)
    decided = F.col("rr_decided")
    judged = named.join(periods, (named.user == periods.al_user) & (decided >= periods.since)
                        & (periods.until.isNull() | (decided < periods.until)), "left")
    return judged.select(
        "rr_id", "user",
        patrol_reason(display_title("rr_title"), F.col("rr_target"), F.col("al_user").isNotNull()).alias("reason"),
        F.coalesce(F.col("rr_accepted") == 1, F.lit(False)).alias("accepted"))


def reason_outcomes(backtest: DataFrame) -> DataFrame:
    """Per reason, how many redirects reviewers accepted and refused."""
    return backtest.groupBy("reason").agg(F.count_if("accepted").alias("accepted"),
                                          F.count_if(~F.col("accepted")).alias("refused"))


def publish_patrol_backtest(wiki: Wiki, out: str | None) -> DataFrame:
    """Write the backtest to ``out/redirects`` and its outcomes by reason to
    ``out/reasons``; returns the former. Without ``out`` nothing is written."""
    rows = stored(patrol_backtest(wiki), out, "redirects")
    stored(reason_outcomes(rows), out, "reasons")
    return rows


# Reference SQL (DuckDB) for the redirects whose creator was listed at the time.
LISTED_AT_THE_TIME_SQL = """
WITH r AS (SELECT rr_id, actor_name AS "user", rr_decided, rr_accepted = 1 AS accepted
           FROM redirect_review JOIN wiki_actor ON actor_id = rr_actor),
last AS (SELECT r.rr_id, r."user", r.accepted, arg_max(al_listed, (al_changed, al_id)) AS listed
         FROM r JOIN allowlist_change ON al_user = r."user" AND al_changed <= rr_decided GROUP BY 1, 2, 3)
SELECT rr_id, "user", 'Autopatrol redirect' AS reason, accepted FROM last WHERE listed = 1
"""
