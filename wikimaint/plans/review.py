"""Review-state jobs: unreviewing pages autopatrolled by global rollbackers,
reviewer statistics and the new-page backlog.

Local and global accounts are linked by name: ``gu_name = actor_name``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikimaint.functions.titles import NS_ARTICLE, display_title
from wikimaint.operators.report import json_array_report, json_array_report_sql
from wikimaint.sources.tables import Wiki

GLOBAL_GROUP = "global-rollbacker"
TRUSTED_LOCAL_GROUPS = ("autoreviewer", "sysop")
AUTOPATROLLED = 3
UNREVIEW_FIELDS = ["pageid", "title", "user"]


def global_group_members(wiki: Wiki, group: str = GLOBAL_GROUP) -> DataFrame:
    """``(gu_id, gu_name)`` of global accounts in ``group`` (null lists hold nothing)."""
    return wiki.global_account.filter(F.array_contains(F.col("gu_groups"), group)).select(
        "gu_id", "gu_name")


def pages_reviewed_by_global_group(wiki: Wiki, group: str = GLOBAL_GROUP,
                                   state: int = AUTOPATROLLED) -> DataFrame:
    """Article pages in review ``state`` whose last reviewer is in global ``group``.

    Columns ``page_id, page_title, gu_name, actor_user``.
    """
    members = global_group_members(wiki, group)
    actors = wiki.wiki_actor.select("actor_user", "actor_name").filter(
        F.col("actor_user").isNotNull())
    reviewers = members.join(actors, members.gu_name == actors.actor_name).select(
        "gu_name", "actor_user")
    triage = wiki.triage_page.filter(F.col("ptrp_reviewed") == state).select(
        "ptrp_page_id", "ptrp_last_reviewed_by")
    pages = wiki.wiki_page.filter(F.col("page_namespace") == NS_ARTICLE).select(
        "page_id", "page_title")
    return (triage.join(reviewers, triage.ptrp_last_reviewed_by == reviewers.actor_user)
            .join(pages, F.col("ptrp_page_id") == pages.page_id)
            .select("page_id", "page_title", "gu_name", "actor_user"))


def without_local_groups(df: DataFrame, user_groups: DataFrame, user_col: str,
                         groups=TRUSTED_LOCAL_GROUPS) -> DataFrame:
    """Rows whose ``user_col`` holds none of the local ``groups`` (expiry ignored)."""
    held = user_groups.filter(F.col("ug_group").isin(*groups)).select("ug_user")
    return df.join(held, df[user_col] == held.ug_user, "left_anti")


def pages_to_unreview(wiki: Wiki, group: str = GLOBAL_GROUP,
                      trusted=TRUSTED_LOCAL_GROUPS) -> DataFrame:
    """Autopatrolled articles whose last reviewer is a global rollbacker
    without local autoreviewer or administrator rights."""
    pages = pages_reviewed_by_global_group(wiki, group, AUTOPATROLLED)
    kept = without_local_groups(pages, wiki.local_user_group, "actor_user", trusted)
    return kept.select(F.col("page_id").alias("pageid"),
                       display_title("page_title").alias("title"),
                       F.col("gu_name").alias("user")).dropDuplicates(["pageid"])


def unreview_report(wiki: Wiki) -> DataFrame:
    """The pages to unreview as one compact JSON array, by pageid."""
    return json_array_report(pages_to_unreview(wiki), UNREVIEW_FIELDS, ["pageid"])


def unreview_actions(wiki: Wiki) -> DataFrame:
    """One ``unreview`` action (back to unreviewed) per page to unreview."""
    return unreview_rows(pages_to_unreview(wiki))


def unreview_rows(pages: DataFrame) -> DataFrame:
    """``unreview`` actions for rows of :func:`pages_to_unreview`."""
    return pages.select(F.lit("unreview").alias("action"), "pageid",
                        F.lit(0).alias("reviewed"), "user")


def global_group_reviews(wiki: Wiki) -> DataFrame:
    """Article pages per global group of their last reviewer and review state."""
    accounts = wiki.global_account.select("gu_name", F.explode("gu_groups").alias("global_group"))
    actors = wiki.wiki_actor.select("actor_user", "actor_name").filter(
        F.col("actor_user").isNotNull())
    reviewer_groups = actors.join(accounts, actors.actor_name == accounts.gu_name).select(
        "actor_user", "global_group").distinct()
    triage = wiki.triage_page.filter(F.col("ptrp_last_reviewed_by") != 0).select(
        "ptrp_page_id", "ptrp_reviewed", "ptrp_last_reviewed_by")
    pages = wiki.wiki_page.filter(F.col("page_namespace") == NS_ARTICLE).select("page_id")
    art = triage.join(pages, triage.ptrp_page_id == pages.page_id, "left_semi")
    joined = art.join(reviewer_groups, art.ptrp_last_reviewed_by == reviewer_groups.actor_user)
    return joined.groupBy("global_group", F.col("ptrp_reviewed").alias("state")).agg(
        F.countDistinct("ptrp_page_id").alias("pages"))


def reviewer_rights_audit(wiki: Wiki, group: str = GLOBAL_GROUP,
                          trusted=TRUSTED_LOCAL_GROUPS) -> DataFrame:
    """Every global rollbacker with local presence, rights and autopatrolled pages."""
    members = global_group_members(wiki, group)
    actors = wiki.wiki_actor.select(F.col("actor_name"), F.col("actor_user"))
    local = (members.join(actors, members.gu_name == actors.actor_name, "left")
             .groupBy("gu_id", "gu_name").agg(F.min("actor_user").alias("local_user")))
    groups = (wiki.local_user_group.select("ug_user", "ug_group").distinct()
              .groupBy("ug_user").agg(F.array_sort(F.collect_set("ug_group")).alias("_groups")))
    triage = wiki.triage_page.filter(F.col("ptrp_reviewed") == AUTOPATROLLED).select(
        "ptrp_page_id", "ptrp_last_reviewed_by")
    pages = wiki.wiki_page.filter(F.col("page_namespace") == NS_ARTICLE).select("page_id")
    auto = (triage.join(pages, triage.ptrp_page_id == pages.page_id, "left_semi")
            .groupBy("ptrp_last_reviewed_by").agg(
                F.countDistinct("ptrp_page_id").alias("_auto")))
    out = (local.join(groups, local.local_user == groups.ug_user, "left")
           .join(auto, local.local_user == auto.ptrp_last_reviewed_by, "left"))
    local_groups = F.coalesce(F.col("_groups"), F.array().cast("array<string>"))
    n_auto = F.coalesce(F.col("_auto"), F.lit(0)).cast("long")
    trusted_held = F.exists(local_groups, lambda g: g.isin(*trusted))
    return out.select(
        "gu_id", F.col("gu_name").alias("user"), "local_user",
        local_groups.alias("local_groups"), n_auto.alias("autopatrolled_pages"),
        (F.col("local_user").isNotNull() & (n_auto > 0) & ~trusted_held).alias("flagged"))


def reviewer_activity(wiki: Wiki) -> DataFrame:
    """Pages each reviewer last acted on, split by review state."""
    states = {"reviewed": 1, "deletion": 2, "autopatrolled": 3, "unreviewed": 0}
    # One row per reviewer and page first, which also spreads busy reviewers.
    pages = (wiki.triage_page.filter(F.col("ptrp_last_reviewed_by") != 0)
             .groupBy(F.col("ptrp_last_reviewed_by").alias("user_id"), "ptrp_page_id")
             .agg(*(F.max((F.col("ptrp_reviewed") == n) & F.col("ptrp_page_id").isNotNull())
                    .alias(name) for name, n in states.items())))
    per_user = pages.groupBy("user_id").agg(
        *(F.count_if(name).alias(name) for name in states), F.count("ptrp_page_id").alias("pages"))
    names = wiki.wiki_actor.filter(F.col("actor_user").isNotNull()).groupBy("actor_user").agg(
        F.min("actor_name").alias("user"))
    return per_user.join(names, per_user.user_id == names.actor_user, "left").select(
        "user_id", "user", "reviewed", "deletion", "autopatrolled", "unreviewed", "pages")


DEFAULT_BACKLOG_TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def triage_backlog(wiki: Wiki, as_of: dt.datetime = DEFAULT_BACKLOG_TIME) -> DataFrame:
    """Unreviewed pages by namespace, redirect flag and age bucket at ``as_of``."""
    at = F.lit(as_of).cast("timestamp")
    triage = wiki.triage_page.filter((F.col("ptrp_reviewed") == 0)
                                     & (F.col("ptrp_created") <= at)).select(
        "ptrp_page_id", "ptrp_created")
    pages = wiki.wiki_page.select("page_id", "page_namespace", "page_is_redirect")
    joined = triage.join(pages, triage.ptrp_page_id == pages.page_id)
    seconds = F.unix_micros(at) - F.unix_micros(F.col("ptrp_created"))
    age = F.floor(seconds / F.lit(86_400_000_000))
    bucket = (F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90")
              .otherwise("91+"))
    return joined.groupBy(F.col("page_namespace").alias("namespace"),
                          F.col("page_is_redirect").alias("is_redirect"),
                          bucket.alias("age_bucket")).agg(
        F.countDistinct("ptrp_page_id").alias("pages"), F.min("ptrp_created").alias("oldest"))


# Reference SQL (DuckDB, tables as views) stating the expected rows.
PAGES_TO_UNREVIEW_SQL = """
SELECT DISTINCT p.page_id AS pageid, replace(p.page_title, '_', ' ') AS title, g.gu_name AS user
FROM global_account g
JOIN wiki_actor a ON a.actor_name = g.gu_name
JOIN triage_page t ON t.ptrp_last_reviewed_by = a.actor_user AND t.ptrp_reviewed = 3
JOIN wiki_page p ON p.page_id = t.ptrp_page_id AND p.page_namespace = 0
WHERE list_contains(g.gu_groups, 'global-rollbacker')
  AND NOT EXISTS (SELECT 1 FROM local_user_group u
                  WHERE u.ug_user = a.actor_user AND u.ug_group IN ('autoreviewer', 'sysop'))
"""

UNREVIEW_ACTIONS_SQL = f"""
SELECT 'unreview' AS action, pageid, 0 AS reviewed, user FROM ({PAGES_TO_UNREVIEW_SQL})
"""

GLOBAL_GROUP_REVIEWS_SQL = """
SELECT gg.global_group, t.ptrp_reviewed AS state, COUNT(DISTINCT t.ptrp_page_id) AS pages
FROM triage_page t
JOIN wiki_page p ON p.page_id = t.ptrp_page_id AND p.page_namespace = 0
JOIN wiki_actor a ON a.actor_user = t.ptrp_last_reviewed_by
JOIN (SELECT gu_name, unnest(gu_groups) AS global_group FROM global_account) gg
  ON gg.gu_name = a.actor_name
GROUP BY 1, 2
"""

REVIEWER_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT ptrp_page_id, ptrp_reviewed, ptrp_last_reviewed_by
           FROM triage_page WHERE ptrp_last_reviewed_by <> 0),
n AS (SELECT actor_user, min(actor_name) AS user FROM wiki_actor
      WHERE actor_user IS NOT NULL GROUP BY 1)
SELECT t.ptrp_last_reviewed_by AS user_id, n.user,
       COUNT(DISTINCT CASE WHEN ptrp_reviewed = 1 THEN ptrp_page_id END) AS reviewed,
       COUNT(DISTINCT CASE WHEN ptrp_reviewed = 2 THEN ptrp_page_id END) AS deletion,
       COUNT(DISTINCT CASE WHEN ptrp_reviewed = 3 THEN ptrp_page_id END) AS autopatrolled,
       COUNT(DISTINCT CASE WHEN ptrp_reviewed = 0 THEN ptrp_page_id END) AS unreviewed,
       COUNT(DISTINCT ptrp_page_id) AS pages
FROM t LEFT JOIN n ON n.actor_user = t.ptrp_last_reviewed_by
GROUP BY 1, 2
"""

TRIAGE_BACKLOG_SQL = """
WITH t AS (
  SELECT ptrp_page_id, ptrp_created,
         floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(ptrp_created))
               / 86400000000) AS age
  FROM triage_page
  WHERE ptrp_reviewed = 0 AND ptrp_created <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
SELECT p.page_namespace AS namespace, p.page_is_redirect AS is_redirect,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_bucket,
       COUNT(DISTINCT t.ptrp_page_id) AS pages, MIN(t.ptrp_created) AS oldest
FROM t JOIN wiki_page p ON p.page_id = t.ptrp_page_id
GROUP BY 1, 2, 3
"""

REVIEWER_RIGHTS_AUDIT_SQL = """
WITH g AS (SELECT gu_id, gu_name FROM global_account
           WHERE list_contains(gu_groups, 'global-rollbacker')),
l AS (SELECT g.gu_id, g.gu_name, MIN(a.actor_user) AS local_user
      FROM g LEFT JOIN wiki_actor a ON a.actor_name = g.gu_name GROUP BY 1, 2),
ug AS (SELECT ug_user, list_sort(list_distinct(list(ug_group))) AS groups
       FROM local_user_group GROUP BY 1),
ap AS (SELECT t.ptrp_last_reviewed_by AS u, COUNT(DISTINCT t.ptrp_page_id) AS n
       FROM triage_page t JOIN wiki_page p ON p.page_id = t.ptrp_page_id
       WHERE t.ptrp_reviewed = 3 AND p.page_namespace = 0 GROUP BY 1)
SELECT l.gu_id, l.gu_name AS user, l.local_user,
       COALESCE(ug.groups, []::VARCHAR[]) AS local_groups,
       COALESCE(ap.n, 0) AS autopatrolled_pages,
       (l.local_user IS NOT NULL AND COALESCE(ap.n, 0) > 0
        AND NOT list_has_any(COALESCE(ug.groups, []::VARCHAR[]), ['autoreviewer', 'sysop']))
         AS flagged
FROM l LEFT JOIN ug ON ug.ug_user = l.local_user LEFT JOIN ap ON ap.u = l.local_user
"""

UNREVIEW_REPORT_SQL = json_array_report_sql(PAGES_TO_UNREVIEW_SQL, UNREVIEW_FIELDS, "pageid")
