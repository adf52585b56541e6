"""Category suggestions for drafts, learned from pages that have categories.

Every word speaks for the categories whose pages use it more often than other
pages do, by the logarithm of that ratio. A category's score is the sum over the
distinct words of the draft, plus a share of the logarithm of its size. Words that
occur everywhere add almost nothing, so none has to be dropped, and a draft whose
words say nothing still gets the largest categories.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wikimaint.functions.titles import NS_ARTICLE, NS_DRAFT
from wikimaint.operators.revisions import current_text
from wikimaint.plans.categories import exclude_substrings
from wikimaint.sources.sinks import write_table
from wikimaint.sources.tables import Wiki

TOP_CATEGORIES = 3
# Pages' worth of average behaviour mixed into each category's word shares.
SMOOTHING = 5.0
# Weight of the logarithm of a category's size beside the words.
PRIOR = 1.0
# Pages and categories that one task scores against each other. Scores of all pairs
# never leave their task; only each page's best categories do.
PAGES_AT_ONCE, CATEGORIES_AT_ONCE = 1 << 16, 1 << 14
# Pages of one category whose words one task counts, and lists that hold the words of all pages.
PAGES_COUNTED_AT_ONCE, WORD_PARTS = 10_000, 64
ACCURACY_CUTOFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
ACCURACY_RANKS = (1, 3, 5)


def distinct_words(text: Column) -> Column:
    """Distinct lower-case words of two or more letters; link targets of
    categories are left out, since they would give the answer away."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?i)\[\[:?category:[^\]]*\]\]", " ")
    return F.array_distinct(F.regexp_extract_all(F.lower(plain), F.lit(r"\p{L}{2,}"), 0))


def suggest_categories(pages: DataFrame, known: DataFrame, memberships: DataFrame,
                       top: int = TOP_CATEGORIES, smoothing: float = SMOOTHING,
                       prior: float = PRIOR) -> DataFrame:
    """The ``top`` likeliest categories of every page.

    ``pages`` and ``known`` hold ``page_id, text``; ``memberships`` holds the
    distinct ``page_id, category`` of known pages. Returns ``page_id, category,
    score, rank``; nothing when no known page has a category. Ties go to the
    larger category, then by name.
    """
    members = memberships.join(known.select("page_id"), "page_id", "left_semi")
    sizes = members.groupBy("category").agg(F.count(F.lit(1)).alias("size"))

    def counted(rows: DataFrame, *keys: str) -> DataFrame:
        """Words of ``rows`` and how many of them have each, as lists per ``keys``."""
        words = rows.select(*keys, F.explode(distinct_words(F.col("text"))).alias("word"))
        return (words.groupBy(*keys, F.xxhash64("word").alias("word")).agg(F.count(F.lit(1)).alias("uses"))
                .withColumn("part", F.col("part") if "part" in keys else F.pmod("word", F.lit(WORD_PARTS)).cast("int"))
                .groupBy(*[k for k in keys if k != "part"], "part")
                .agg(F.collect_list(F.struct("word", F.col("uses").cast("int").alias("uses"))).alias("words")))

    # Texts are moved to their categories and counted there, since they are far smaller
    # than their words; a large category is counted in several parts.
    parts = F.ceil(F.col("size") / PAGES_COUNTED_AT_ONCE)
    placed = members.join(sizes, "category").withColumn("part", F.pmod(F.xxhash64("page_id"), parts).cast("int"))
    filed = known.select("page_id", "text").join(placed, "page_id").select("category", "size", "part", "text")
    category_words = counted(filed.repartition("category", "part"), "category", "size", "part")
    all_words = counted(known).select(
        F.lit(None).cast("string").alias("category"), known.agg(F.count(F.lit(1))).scalar().alias("size"), "words")

    def blocks(rows: DataFrame, at_once: int) -> Column:
        return F.greatest(F.ceil(rows.agg(F.count(F.lit(1))).scalar() / at_once), F.lit(1)).cast("int")

    def block(key: str, count: Column) -> Column:
        return F.pmod(F.xxhash64(key), count).cast("int")

    def numbers(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    # Every block of pages meets every block of categories.
    page_blocks, category_blocks = blocks(pages, PAGES_AT_ONCE), blocks(sizes, CATEGORIES_AT_ONCE)
    asked = (pages.groupBy("page_id").agg(F.collect_list("text").alias("texts"))
             .select("page_id", F.transform(F.flatten(F.transform("texts", distinct_words)), lambda w: F.xxhash64(w))
                     .alias("words"), block("page_id", page_blocks).alias("page_block"))
             .withColumn("category_block", numbers(category_blocks)))
    # Categories are listed once more without words, for those whose pages have none.
    known_words = (category_words.drop("part").unionByName(sizes, allowMissingColumns=True)
                   .withColumn("category_block", block("category", category_blocks))
                   .unionByName(all_words.withColumn("category_block", numbers(category_blocks)))
                   .select("category", "size", "words.word", "words.uses", "category_block")
                   .withColumn("page_block", numbers(page_blocks)))
    schema = StructType([pages.schema["page_id"], *sizes.schema.fields]).add("score", "double")
    keys = ["page_block", "category_block"]
    best = asked.groupBy(*keys).cogroup(known_words.groupBy(*keys)).applyInArrow(
        lambda own, known: _best_of_block(own, known, top, smoothing, prior), schema)
    order = Window.partitionBy("page_id").orderBy(F.desc("score"), F.desc("size"), "category")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("page_id", "category", "score", "rank"))


def _best_of_block(pages: pa.Table, known: pa.Table, top: int, smoothing: float, prior: float) -> pa.Table:
    """``page_id, category, size, score`` of the ``top`` best categories of each of ``pages``.

    ``known`` has the words of each category in one or more rows, and those of all
    known pages in rows without a category.
    """
    def lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """All values of a column of lists, and how many each row has."""
        sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
        return pc.list_flatten(column).to_numpy(), sizes

    asked, sizes = lists(pages["words"])
    ends = np.cumsum(sizes)
    everywhere = known.filter(pc.is_null(known["category"]))
    known = known.filter(pc.is_valid(known["category"])).sort_by(
        [("size", "descending"), ("category", "ascending")])  # the order of ties
    names = known["category"].combine_chunks()
    new = np.ones(len(known), bool)
    new[1:] = pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)
    categories, count = known.select(["category", "size"]).filter(pa.array(new)), int(new.sum())

    # Uses of each word in each category, parts of a category summed up.
    words, lengths = lists(known["word"])
    uses, places = lists(known["uses"])[0], np.repeat(np.cumsum(new) - 1, lengths)
    wanted = np.isin(words, asked)
    words, uses, places = words[wanted], uses[wanted], places[wanted]
    order = np.lexsort((places, words))
    words, uses, places = words[order], uses[order], places[order]
    first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (places[1:] != places[:-1]))[:len(words)])
    uses = np.add.reduceat(uses, first, dtype=float) if len(first) else uses.astype(float)
    words, places = words[first], places[first]

    all_words, _ = lists(everywhere["word"])
    order = np.argsort(all_words)
    share = lists(everywhere["uses"])[0][order[np.searchsorted(all_words, words, sorter=order)]] / (
        everywhere["size"][0].as_py() if len(everywhere) else 1)
    weights = np.log((uses + smoothing * share) / (categories["size"].to_numpy()[places] + smoothing) / share)
    words, weights, places = words[weights > 0], weights[weights > 0], places[weights > 0]
    first, last = np.searchsorted(words, asked), np.searchsorted(words, asked, "right")
    by_size = prior * np.log(categories["size"].to_numpy())
    ranks = min(top, count)
    found, scores = np.zeros((len(pages), ranks), np.int64), np.zeros((len(pages), ranks))
    for page, (start, end) in enumerate(zip(ends - sizes, ends) if ranks else ()):
        spans = [slice(a, b) for a, b in zip(first[start:end], last[start:end]) if a < b]
        score = by_size.copy()
        if spans:
            score += np.bincount(np.concatenate([places[s] for s in spans]),
                                 np.concatenate([weights[s] for s in spans]), count)
        for rank in range(ranks):
            best = found[page, rank] = score.argmax()
            scores[page, rank] = score[best]
            score[best] = -np.inf
    chosen = categories.take(pa.array(found.ravel()))
    ids = pages["page_id"].take(pa.array(np.repeat(np.arange(len(pages)), ranks)))
    return pa.table({"page_id": ids, "category": chosen["category"], "size": chosen["size"], "score": scores.ravel()})


def article_categories(wiki: Wiki) -> DataFrame:
    """``page_id, category`` of article memberships, maintenance categories left out."""
    cl = exclude_substrings(wiki.category_link.select("cl_from", "cl_to"), "cl_to")
    return cl.select(F.col("cl_from").alias("page_id"), F.col("cl_to").alias("category")).distinct()


def _titled_text(title: Column, text: Column) -> Column:
    return F.concat_ws("\n", F.translate(title, "_", " "), text)


def draft_category_suggestion(wiki: Wiki, top: int = TOP_CATEGORIES) -> DataFrame:
    """Suggested article categories for every draft with text.

    Columns ``page_id, title, rank, category, score, already_listed`` (the
    draft is already filed there).
    """
    pages = wiki.wiki_page.filter(F.col("page_is_redirect") == 0)

    def texts(namespace: int) -> DataFrame:
        own = current_text(wiki, pages.filter(F.col("page_namespace") == namespace))
        return own.filter(F.col("content").isNotNull()).select(
            "page_id", "page_title", _titled_text(F.col("page_title"), F.col("content")).alias("text"))

    cats = article_categories(wiki)
    drafts = texts(NS_DRAFT)
    known = texts(NS_ARTICLE).join(cats, "page_id", "left_semi")
    best = suggest_categories(drafts, known, cats, top)
    own = cats.withColumn("_listed", F.lit(True))
    return (best.join(drafts.select("page_id", "page_title"), "page_id")
            .join(own, ["page_id", "category"], "left")
            .select("page_id", F.col("page_title").alias("title"), "rank", "category", "score",
                    F.coalesce("_listed", F.lit(False)).alias("already_listed")))


def held_out_suggestions(accepted: DataFrame, cutoff: dt.datetime = ACCURACY_CUTOFF,
                         top: int = max(ACCURACY_RANKS)) -> DataFrame:
    """Drafts accepted from ``cutoff`` on, with their own categories beside the
    suggested and the most common ones, learned from drafts accepted before.

    Columns ``page_id, own, suggested, largest``, the latter two in rank order.
    Drafts without text or categories are not scored.
    """
    own = F.array_distinct(F.filter(F.coalesce("ad_categories", F.array().cast("array<string>")),
                                    lambda c: c.isNotNull()))
    rows = accepted.select(F.col("ad_id").alias("page_id"), (F.col("ad_accepted") < F.lit(cutoff)).alias("old"),
                           F.col("ad_text").isNotNull().alias("has_text"), own.alias("own"),
                           _titled_text(F.col("ad_title"), F.col("ad_text")).alias("text"))
    known = rows.filter("old")
    asked = rows.filter(~F.col("old") & F.col("has_text") & (F.size("own") > 0))
    members = known.select("page_id", F.explode("own").alias("category"))
    best = suggest_categories(asked, known.filter(F.size("own") > 0), members, top)

    def in_order(rank: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct(rank, "category"))), lambda s: s["category"])

    # At most ``top`` rows each, so these lists are bounded.
    suggested = best.groupBy("page_id").agg(in_order("rank").alias("suggested"))
    common = (members.groupBy("category").agg((-F.count(F.lit(1))).alias("less"))
              .orderBy("less", "category").limit(top).withColumn("tie", F.struct("less", "category")))
    largest = common.agg(in_order("tie")).scalar()
    none = F.array().cast("array<string>")
    return asked.select("page_id", "own").join(suggested, "page_id", "left").select(
        "page_id", "own", F.coalesce("suggested", none).alias("suggested"), largest.alias("largest"))


def suggestion_accuracy(held_out: DataFrame, ranks: tuple[int, ...] = ACCURACY_RANKS) -> DataFrame:
    """Per ``k``: the share of rows of :func:`held_out_suggestions` with one of
    their own categories among the ``k`` best suggestions, and among the ``k``
    largest categories. Rates are null without rows."""
    def hit(column: str) -> Column:
        return F.avg(F.arrays_overlap("own", F.slice(column, 1, F.col("k"))).cast("int"))

    ks = F.array(*[F.lit(k) for k in ranks])
    rates = held_out.withColumn("k", F.explode(ks)).groupBy("k").agg(
        F.count(F.lit(1)).alias("articles"), hit("suggested").alias("hit_rate"),
        hit("largest").alias("baseline_hit_rate"))
    all_ks = held_out.sparkSession.range(1).select(F.explode(ks).alias("k"))
    return all_ks.join(rates, "k", "left").select(
        "k", F.coalesce("articles", F.lit(0)).cast("long").alias("articles"), "hit_rate", "baseline_hit_rate")


def publish_suggestion_accuracy(wiki: Wiki, out: str, cutoff: dt.datetime = ACCURACY_CUTOFF) -> DataFrame:
    """Write :func:`held_out_suggestions` to ``out`` and return their accuracy."""
    write_table(held_out_suggestions(wiki.accepted_draft, cutoff), out)
    return suggestion_accuracy(wiki.spark.read.parquet(out))
