"""Approximate summaries and near-duplicate detection.

Distinct counts use HyperLogLog sketches, quantiles use Greenwald-Khanna
summaries, both merged map-side. Near duplicates use MinHash with banding:
candidate pairs share a band, and every candidate is verified exactly.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikimaint.config import ensure_checkpoint_dir
from wikimaint.functions.patterns import SPACE
from wikimaint.functions.titles import NS_ARTICLE
from wikimaint.operators.revisions import current_text
from wikimaint.sources.tables import Wiki

# Log2 of the sketch's registers: its relative standard error is below 1%, so a
# 5% bound is five standard errors.
SKETCH_LOG_SIZE = 14
# Rank accuracy of the quantile summary (1/accuracy of the rank).
QUANTILE_ACCURACY = 10_000


def approx_distinct_linkers(wiki: Wiki, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct linking pages per link target. A sketch grows with
    its target's links, so the many targets with few links cost a few bytes."""
    return wiki.page_link.groupBy(F.col("pl_target_id").alias("lt_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("pl_from", log_size)).alias("sources"))


def approx_top_linked_targets(wiki: Wiki, k: int = 100) -> DataFrame:
    """The ``k`` most-linked targets with their link counts.

    Counts are exact (partial counts combine map-side, so a hot target
    costs one row per task) and the top ``k`` is taken per partition and
    merged, so no step holds more than ``k`` rows per task.
    """
    counts = wiki.page_link.select("pl_from", "pl_from_namespace", "pl_target_id").distinct() \
        .groupBy("pl_target_id").agg(F.count(F.lit(1)).alias("links"))
    top = counts.orderBy(F.col("links").desc(), F.col("pl_target_id").asc()).limit(k)
    lt = wiki.link_target.select("lt_id", "lt_namespace", "lt_title").dropDuplicates(["lt_id"])
    return top.join(lt, top.pl_target_id == lt.lt_id, "left").select(
        F.col("pl_target_id").alias("lt_id"), F.col("lt_namespace").alias("namespace"),
        F.col("lt_title").alias("title"), "links")


def approx_page_length_quantiles(wiki: Wiki, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of page length per namespace."""
    q = F.percentile_approx("page_len", [0.5, 0.9, 0.99], accuracy)
    agg = wiki.wiki_page.groupBy(F.col("page_namespace").alias("namespace")).agg(
        F.count(F.lit(1)).alias("pages"), q.alias("_q"))
    return agg.select("namespace", "pages", *[F.col("_q")[i].cast("long").alias(n)
                                              for i, n in enumerate(("p50", "p90", "p99"))])


# MinHash banding: 16 bands of 5 rows find a pair of similarity 0.8 with
# probability 1 - (1 - 0.8**5)**16 > 0.998.
BANDS, ROWS = 16, 5
SHINGLE_WORDS = 5


def shingle_sets(text) -> F.Column:
    """Distinct 5-word shingles of a text split on white space (the whole
    text is one shingle when it has fewer words)."""
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    n = F.size(words)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - SHINGLE_WORDS + 1, F.lit(1))),
                        lambda i: F.array_join(F.slice(words, i, SHINGLE_WORDS), " "))
    return F.array_sort(F.array_distinct(
        F.when(n >= SHINGLE_WORDS, grams).otherwise(F.array(F.array_join(words, " ")))))


def jaccard(a, b) -> F.Column:
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


def near_duplicate_pages(wiki: Wiki, threshold: float = 0.8, bands: int = BANDS,
                         rows: int = ROWS) -> DataFrame:
    """Pairs of articles whose shingle sets have Jaccard index >= ``threshold``.

    Identical texts are collapsed first, so each band bucket holds distinct
    texts only; candidate pairs of distinct texts are verified exactly on
    their shingle sets, then expanded back to the pages sharing each text.
    """
    articles = wiki.wiki_page.filter((F.col("page_namespace") == NS_ARTICLE)
                                     & (F.col("page_is_redirect") == 0)).select(
        "page_id", "page_latest")
    spark = wiki.spark
    ensure_checkpoint_dir(spark)
    parts = max(spark.sparkContext.defaultParallelism * 2,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Pages are keyed by a digest of their text, so identical texts are
    # shingled and compared once. Both inputs of the later joins are
    # checkpointed: each is read several times, and the text scan and the
    # CPU-bound shingling should run once.
    base = (current_text(wiki, articles).filter(F.col("content").isNotNull())
            .select("page_id", "content", F.sha2(F.col("content"), 256).alias("_set"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    docs = base.select("page_id", "_set").checkpoint()
    texts = (base.groupBy("_set").agg(F.first("content").alias("content"))
             .repartition(parts, "_set")
             .select("_set", shingle_sets(F.col("content")).alias("shingles"))).checkpoint()
    base.unpersist()
    # Signature: per text, the minimum of each of bands*rows seeded hashes
    # over its shingles, as one map-side-combined aggregate. The texts were
    # spread explicitly above: they are few rows but many shingles, and
    # adaptive coalescing would size partitions by the pre-explode bytes.
    shingle_hashes = texts.select(
        "_set", F.explode("shingles").alias("_s")).select(
        "_set", F.xxhash64("_s").alias("_h"))
    sig = shingle_hashes.groupBy("_set").agg(*[
        F.min(F.xxhash64(F.lit(i), F.col("_h"))).alias(f"_m{i}") for i in range(bands * rows)])
    keyed = sig.select("_set", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"_m{b * rows + j}") for j in range(rows)]).alias("key"))
        for b in range(bands)])).alias("_b")).select("_set", "_b.band", "_b.key")
    left = keyed.select(F.col("_set").alias("set_a"), "band", "key")
    right = keyed.select(F.col("_set").alias("set_b"), "band", "key")
    cands = (left.join(right, ["band", "key"]).filter(F.col("set_a") < F.col("set_b"))
             .select("set_a", "set_b").distinct())
    sa = texts.select(F.col("_set").alias("set_a"), F.col("shingles").alias("_sa"))
    sb = texts.select(F.col("_set").alias("set_b"), F.col("shingles").alias("_sb"))
    scored = (cands.join(sa, "set_a").join(sb, "set_b")
              .select("set_a", "set_b", jaccard(F.col("_sa"), F.col("_sb")).alias("similarity"))
              .filter(F.col("similarity") >= threshold))
    members = docs.select("_set", "page_id")
    ma = members.select(F.col("_set").alias("set_a"), F.col("page_id").alias("_pa"))
    mb = members.select(F.col("_set").alias("set_b"), F.col("page_id").alias("_pb"))
    across = scored.join(ma, "set_a").join(mb, "set_b").select(
        F.least("_pa", "_pb").alias("page_a"), F.greatest("_pa", "_pb").alias("page_b"),
        "similarity")
    same = (members.alias("x").join(members.alias("y"), "_set")
            .filter(F.col("x.page_id") < F.col("y.page_id"))
            .select(F.col("x.page_id").alias("page_a"), F.col("y.page_id").alias("page_b"),
                    F.lit(1.0).alias("similarity")))
    return across.unionByName(same)


# Reference SQL (DuckDB, tables as views) stating the expected rows; the top
# list is exact, with ties broken by link target id.
APPROX_TOP_LINKED_TARGETS_SQL = """
WITH c AS (SELECT pl_target_id, COUNT(*) AS links
           FROM (SELECT DISTINCT pl_from, pl_from_namespace, pl_target_id FROM page_link)
           GROUP BY 1 ORDER BY links DESC, pl_target_id LIMIT 100)
SELECT c.pl_target_id AS lt_id, lt.lt_namespace AS namespace, lt.lt_title AS title, c.links
FROM c LEFT JOIN link_target lt ON lt.lt_id = c.pl_target_id
"""
