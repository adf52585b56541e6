"""Pending-changes jobs: accept revisions with no net change, validate the
queue, size the backlog and find reverts.

Texts are compared byte for byte; a missing or hidden text never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikimaint.operators.revisions import revision_texts
from wikimaint.sources.sinks import write_with_quarantine
from wikimaint.sources.tables import Wiki

BOT_NAME = "Tidyline Bot"
ACCEPT_COMMENT = "Task 65: Automatically accept, no net change"


def queue_pairs(wiki: Wiki, queue: DataFrame | None = None) -> DataFrame:
    """Distinct ``(stable_revid, revid)`` pairs of the whole queue."""
    queue = wiki.pending_review if queue is None else queue
    return queue.select(F.col("pr_stable_revid").alias("stable_revid"),
                        F.col("pr_revid").alias("revid")).distinct()


def text_digests(wiki: Wiki) -> DataFrame:
    """``rev_id, digest`` of every revision row with text; equal digests mean
    equal texts."""
    return wiki.page_revision.filter(F.col("content").isNotNull()).select(
        "rev_id", F.struct(F.octet_length("content").alias("bytes"),
                           F.sha2("content", 256).alias("sha256")).alias("digest"))


def unchanged_pairs(wiki: Wiki, pairs: DataFrame) -> DataFrame:
    """Pairs whose two revision texts exist, are not null and are equal.

    Texts are compared by length and SHA-256, taken where they are read, so no
    text is shuffled.
    """
    ids = (pairs.select(F.col("stable_revid").alias("_id"))
           .union(pairs.select(F.col("revid").alias("_id"))).distinct())
    revs = text_digests(wiki)
    # An inner join: a semi join would be moved below the digests.
    texts = revs.join(ids, revs.rev_id == ids._id).dropDuplicates(["rev_id"])
    stable = texts.select(F.col("rev_id").alias("_s"), F.col("digest").alias("_sc"))
    pending = texts.select(F.col("rev_id").alias("_p"), F.col("digest").alias("_pc"))
    joined = (pairs.join(stable, pairs.stable_revid == stable._s)
              .join(pending, pairs.revid == pending._p))
    return joined.filter(F.col("_sc") == F.col("_pc")).select("stable_revid", "revid")


def null_pending_changes(wiki: Wiki) -> DataFrame:
    """Pending revisions whose text equals the last accepted revision's text."""
    return unchanged_pairs(wiki, queue_pairs(wiki))


def accept_actions(pairs: DataFrame, comment: str = ACCEPT_COMMENT) -> DataFrame:
    """One ``accept`` action per distinct pending revision."""
    return pairs.select("revid").distinct().select(
        F.lit("accept").alias("action"), "revid", F.lit(comment).alias("comment"))


def pending_accept_actions(wiki: Wiki) -> DataFrame:
    """Proposed accept actions for pending revisions with no net change."""
    return accept_actions(null_pending_changes(wiki))


def checked_pending_queue(wiki: Wiki) -> DataFrame:
    """The queue collapsed to one row per entry, marked ``valid`` when both
    revisions belong to the page and the stable one is older, else with the
    ``reason`` it fails."""
    q = wiki.pending_review
    first = q.groupBy("pr_page_id", "pr_stable_revid", "pr_revid").agg(
        F.min(F.struct("pr_pending_since", "pr_size_diff")).alias("_first"))
    entries = first.select(
        F.col("pr_page_id").alias("page_id"), F.col("pr_stable_revid").alias("stable_revid"),
        F.col("pr_revid").alias("revid"), F.col("_first.pr_pending_since").alias("pending_since"),
        F.col("_first.pr_size_diff").alias("size_diff"))
    ids = (entries.select(F.col("stable_revid").alias("_id"))
           .union(entries.select(F.col("revid").alias("_id"))).distinct())
    revs = wiki.page_revision.select("rev_id", "rev_page")
    owners = revs.join(ids, revs.rev_id == ids._id, "left_semi").distinct()
    s = owners.select(F.col("rev_id").alias("_s"), F.col("rev_page").alias("_sp"))
    p = owners.select(F.col("rev_id").alias("_r"), F.col("rev_page").alias("_rp"))
    fits = (entries.join(s, (entries.stable_revid == s._s) & (entries.page_id == s._sp), "left")
            .join(p, (entries.revid == p._r) & (entries.page_id == p._rp), "left"))
    reason = (F.when(F.col("_s").isNull(), "stable_revision_not_on_page")
              .when(F.col("_r").isNull(), "pending_revision_not_on_page")
              .when(F.col("stable_revid") >= F.col("revid"), "pending_not_newer"))
    return fits.select("page_id", "stable_revid", "revid", "pending_since", "size_diff",
                       reason.isNull().alias("valid"), reason.alias("reason")
                       ).dropDuplicates(["page_id", "stable_revid", "revid"])


def load_pending_queue(wiki: Wiki) -> DataFrame:
    """The validated queue, one row per entry (see :func:`checked_pending_queue`)."""
    return checked_pending_queue(wiki).drop("reason")


def publish_pending_queue(wiki: Wiki, out: str) -> None:
    """Write valid entries to ``out/clean`` and invalid ones with their reason
    to ``out/quarantine``."""
    checked = checked_pending_queue(wiki)
    write_with_quarantine(checked.filter(F.col("valid")).drop("reason"),
                          checked.filter(~F.col("valid")), out)


def pending_backlog(wiki: Wiki) -> DataFrame:
    """Size and age of the pending-changes backlog per namespace."""
    q = wiki.pending_review
    pages = wiki.wiki_page.select("page_id", "page_namespace")
    joined = q.join(pages, q.pr_page_id == pages.page_id)
    return joined.groupBy(F.col("page_namespace").alias("namespace")).agg(
        F.countDistinct("pr_page_id").alias("pages"),
        F.countDistinct("pr_stable_revid", "pr_revid").alias("entries"),
        F.min("pr_pending_since").alias("oldest"), F.max("pr_pending_since").alias("newest"))


def identity_reverts(wiki: Wiki) -> DataFrame:
    """Revisions whose text restores an earlier revision of the same page.

    Texts are hashed first, so the window only orders fixed-size digests,
    and exact equality is confirmed on the candidates. ``kind`` is
    ``null_edit`` when the restored revision is the one just before.
    """
    digests = (wiki.page_revision.select(
        "rev_id", "rev_page", "rev_timestamp", F.sha2(F.col("content"), 256).alias("_h"))
        .dropDuplicates(["rev_id"]))
    order = Window.partitionBy("rev_page").orderBy("rev_timestamp", "rev_id")
    ranked = digests.withColumn("_pos", F.row_number().over(order))
    same_text = Window.partitionBy("rev_page", "_h").orderBy("_pos")
    prior = ranked.filter(F.col("_h").isNotNull()).select(
        "rev_id", "rev_page", "_pos",
        F.lag("rev_id").over(same_text).alias("restored_rev_id"),
        F.lag("_pos").over(same_text).alias("_prior_pos"))
    hits = prior.filter(F.col("restored_rev_id").isNotNull())
    ids = hits.select(F.col("rev_id").alias("_i")).union(
        hits.select(F.col("restored_rev_id").alias("_i")))
    texts = revision_texts(wiki, ids, "_i").select(F.col("rev_id").alias("_id"),
                                                   F.col("content").alias("_c"))
    mine = texts.select(F.col("_id").alias("_mid"), F.col("_c").alias("_mc"))
    confirmed = (hits.join(mine, hits.rev_id == mine._mid)
                 .join(texts, hits.restored_rev_id == texts._id)
                 .filter(F.col("_mc") == F.col("_c")))
    return confirmed.select(
        "rev_id", F.col("rev_page").alias("page_id"), "restored_rev_id",
        F.when(F.col("_prior_pos") == F.col("_pos") - 1, "null_edit").otherwise("revert")
        .alias("kind"))


def _first_undoing(history: DataFrame) -> DataFrame:
    """``page_id, pos, undone_pos``: for each bot edit that was undone, the
    position of the revision that undid it.

    ``pos`` orders a page's revisions, ``text`` is the position of the first one
    with the same text (null for hidden texts) and ``last`` the page's last
    position. A revision undoes the edits between the text that it restores and
    itself, unless they have this very text. That range is cut into blocks
    whose size is a power of two and which start at a multiple of it; an edit
    lies in one block of each size, so ranges and edits meet by equal blocks,
    however long a page's history is.
    """
    undoing = (history.filter(F.col("text") < F.col("pos") - 1)
               .select("page_id", "pos", "text",
                       F.explode(F.expr("sequence(0, length(bin(pos - text - 1)) - 1)")).alias("level"))
               .withColumn("_from", F.expr("-(-(text + 1) >> level)"))
               .withColumn("_to", F.expr("pos >> level"))
               .filter(F.col("_from") < F.col("_to"))
               .withColumn("block", F.explode(F.array_compact(F.array(
                   F.when(F.col("_from") % 2 == 1, F.col("_from")),
                   F.when(F.col("_to") % 2 == 1, F.col("_to") - 1)))))
               .groupBy("page_id", "level", "block", F.col("text").alias("restored"))
               .agg(F.min("pos").alias("undone_pos")))
    # An edit passes over one text at most, its own: two texts a block suffice.
    nearest = Window.partitionBy("page_id", "level", "block").orderBy("undone_pos")
    undoing = undoing.withColumn("_rank", F.row_number().over(nearest)).filter(F.col("_rank") <= 2)
    edits = (history.filter(F.col("by_bot") & F.col("text").isNotNull())
             .select("page_id", "pos", "text",
                     F.explode(F.expr("sequence(0, length(bin(last)) - 1)")).alias("level"))
             .withColumn("block", F.expr("pos >> level")))
    return (edits.join(undoing, ["page_id", "level", "block"])
            .filter(F.col("restored") != F.col("text"))
            .groupBy("page_id", "pos").agg(F.min("undone_pos").alias("undone_pos")))


def bot_edit_outcomes(wiki: Wiki, bot: str = BOT_NAME) -> DataFrame:
    """Whether each edit by ``bot`` was later undone, by which revision and whom.

    An edit is undone by the first later revision that brings back a text from
    before it. ``undone`` is null for edits whose own text is hidden. Texts are
    reduced to digests at the scan and to numbers before a page's history meets.
    """
    bots = wiki.wiki_actor.filter(F.col("actor_name") == bot).select(F.col("actor_id").alias("rev_actor")).distinct()
    revs = wiki.page_revision.select(
        "rev_id", F.col("rev_page").alias("page_id"), "rev_actor", "rev_timestamp",
        F.sha2("content", 256).alias("digest")).dropDuplicates(["rev_id"])
    revs = revs.join(bots.withColumn("_bot", F.lit(True)), "rev_actor", "left")
    history = Window.partitionBy("page_id").orderBy("rev_timestamp", "rev_id")
    ranked = revs.select("rev_id", "page_id", "rev_actor", "digest", F.coalesce("_bot", F.lit(False)).alias("by_bot"),
                         F.row_number().over(history).cast("long").alias("pos"))
    first = F.min("pos").over(Window.partitionBy("page_id", "digest"))
    undone = _first_undoing(ranked.select(
        "page_id", "pos", F.when(F.col("digest").isNotNull(), first).alias("text"), "by_bot",
        F.max("pos").over(Window.partitionBy("page_id")).alias("last")))
    names = wiki.wiki_actor.select(F.col("actor_id").alias("rev_actor"), "actor_name").dropDuplicates(["rev_actor"])
    undoing = (undone.join(ranked.select("page_id", F.col("pos").alias("undone_pos"), F.col("rev_id").alias("undone_rev_id"),
                                         "rev_actor"), ["page_id", "undone_pos"])
               .join(names, "rev_actor", "left")
               .select("page_id", "pos", "undone_rev_id", F.col("actor_name").alias("undone_by")))
    return ranked.filter("by_bot").join(undoing, ["page_id", "pos"], "left").select(
        "rev_id", "page_id", F.when(F.col("digest").isNotNull(), F.col("undone_rev_id").isNotNull()).alias("undone"),
        "undone_rev_id", "undone_by")


# Reference SQL (DuckDB, tables as views) stating the expected rows.
BOT_EDIT_OUTCOMES_SQL = f"""
WITH d AS (SELECT DISTINCT rev_id, rev_page, rev_actor, rev_timestamp, content FROM page_revision),
r AS (SELECT *, row_number() OVER (PARTITION BY rev_page ORDER BY rev_timestamp, rev_id) AS pos FROM d),
k AS (SELECT *, min(pos) OVER (PARTITION BY rev_page, content) AS seen FROM r WHERE content IS NOT NULL),
b AS (SELECT * FROM r WHERE rev_actor IN (SELECT actor_id FROM wiki_actor WHERE actor_name = '{BOT_NAME}')),
u AS (SELECT b.rev_id, arg_min(f.rev_id, f.pos) AS undone_rev_id, arg_min(f.rev_actor, f.pos) AS actor
      FROM b JOIN k f ON f.rev_page = b.rev_page AND f.pos > b.pos AND f.seen < b.pos AND f.content <> b.content
      GROUP BY 1)
SELECT b.rev_id, b.rev_page AS page_id,
       CASE WHEN b.content IS NOT NULL THEN u.rev_id IS NOT NULL END AS undone, u.undone_rev_id,
       a.actor_name AS undone_by
FROM b LEFT JOIN u ON u.rev_id = b.rev_id LEFT JOIN wiki_actor a ON a.actor_id = u.actor
"""

NULL_PENDING_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT rev_id, content FROM page_revision WHERE content IS NOT NULL)
SELECT DISTINCT q.pr_stable_revid AS stable_revid, q.pr_revid AS revid
FROM pending_review q
JOIN r s ON s.rev_id = q.pr_stable_revid
JOIN r p ON p.rev_id = q.pr_revid
WHERE s.content = p.content
"""

PENDING_ACCEPT_ACTIONS_SQL = f"""
SELECT DISTINCT 'accept' AS action, revid,
       'Task 65: Automatically accept, no net change' AS comment
FROM ({NULL_PENDING_CHANGES_SQL})
"""

PENDING_BACKLOG_SQL = """
WITH q AS (SELECT q.*, p.page_namespace FROM pending_review q
           JOIN wiki_page p ON p.page_id = q.pr_page_id),
e AS (SELECT page_namespace, COUNT(*) AS entries
      FROM (SELECT DISTINCT page_namespace, pr_stable_revid, pr_revid FROM q) GROUP BY 1)
SELECT q.page_namespace AS namespace, COUNT(DISTINCT q.pr_page_id) AS pages,
       ANY_VALUE(e.entries) AS entries,
       MIN(q.pr_pending_since) AS oldest, MAX(q.pr_pending_since) AS newest
FROM q JOIN e ON e.page_namespace = q.page_namespace
GROUP BY 1
"""

LOAD_PENDING_QUEUE_SQL = """
WITH g AS (
  SELECT pr_page_id, pr_stable_revid, pr_revid,
         arg_min(pr_pending_since, (pr_pending_since, pr_size_diff)) AS pending_since,
         arg_min(pr_size_diff, (pr_pending_since, pr_size_diff)) AS size_diff
  FROM pending_review GROUP BY 1, 2, 3),
r AS (SELECT DISTINCT rev_id, rev_page FROM page_revision)
SELECT pr_page_id AS page_id, pr_stable_revid AS stable_revid, pr_revid AS revid,
       pending_since, size_diff,
       (EXISTS (SELECT 1 FROM r WHERE r.rev_id = g.pr_stable_revid AND r.rev_page = g.pr_page_id)
        AND EXISTS (SELECT 1 FROM r WHERE r.rev_id = g.pr_revid AND r.rev_page = g.pr_page_id)
        AND pr_stable_revid < pr_revid) AS valid
FROM g
"""

IDENTITY_REVERTS_SQL = """
WITH r AS (SELECT DISTINCT rev_id, rev_page, rev_timestamp, content FROM page_revision),
o AS (SELECT *, row_number() OVER (PARTITION BY rev_page ORDER BY rev_timestamp, rev_id) AS pos
      FROM r),
m AS (SELECT a.rev_id, a.rev_page, b.rev_id AS restored, b.pos AS epos, a.pos,
             row_number() OVER (PARTITION BY a.rev_id ORDER BY b.pos DESC) AS k
      FROM o a JOIN o b
        ON a.rev_page = b.rev_page AND b.pos < a.pos AND a.content = b.content)
SELECT rev_id, rev_page AS page_id, restored AS restored_rev_id,
       CASE WHEN epos = pos - 1 THEN 'null_edit' ELSE 'revert' END AS kind
FROM m WHERE k = 1
"""
