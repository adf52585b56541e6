"""Verdicts on URLs by host and path rules, held in Bloom filter cascades.

A cascade answers exactly whether a key is listed, for every key of a known
universe: the first filter holds the listed keys, the second those keys of the
universe that the first takes for listed by mistake, the third the listed keys
that the second takes for mistakes, and so on until no mistake is left. URLs are
then judged without a join, by built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikimaint.config import ensure_checkpoint_dir
from wikimaint.llm.text import load

# Bits for each key of a filter, and bits set by a key.
BITS_PER_KEY, PROBES = 12, 6
WORD = 64

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1)).otherwise(F.lit(None))
    rest = F.coalesce(F.substring(url, F.char_length(rest) + 4, F.char_length(url)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _position(key: Column, level: int, probe: Column, bits: int) -> Column:
    """The ``probe``-th bit of ``key`` in the filter of a level, by double hashing."""
    a, b = F.xxhash64(key, F.lit(2 * level)), F.xxhash64(key, F.lit(2 * level + 1))
    return F.pmod(F.shiftright(a, 1) + F.shiftright(b, 8) * probe, F.lit(bits).cast("long"))


class BloomFilter:
    """Bits of a set of keys; their number is set by the keys', so the filter
    of a list takes ``BITS_PER_KEY`` bits a key."""

    def __init__(self, keys: DataFrame, level: int, count: int):
        words = max(16, -(-count * BITS_PER_KEY // WORD))
        self.level, self.bits = level, words * WORD
        spark = keys.sparkSession
        at = keys.select("key", F.explode(F.sequence(F.lit(0), F.lit(PROBES - 1))).alias("probe")).select(
            _position(F.col("key"), level, F.col("probe"), self.bits).alias("bit"))
        filled = at.groupBy(F.floor(F.col("bit") / WORD).alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(bit % {WORD} as int))")).alias("set"))
        empty = spark.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("set"))
        every = filled.unionByName(empty).groupBy("word").agg(F.bit_or("set").alias("set"))
        self.words = ",".join(str(r["set"]) for r in every.orderBy("word").collect())

    def might_contain(self, key: Column) -> Column:
        # The planner folds this into one literal array.
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")

        def is_set(probe: Column) -> Column:
            at = _position(key, self.level, probe, self.bits)
            return F.getbit(F.get(words, F.floor(at / WORD).cast("int")), (at % WORD).cast("int")) == 1

        return F.forall(F.sequence(F.lit(0), F.lit(PROBES - 1)), is_set)


def cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell the ``listed`` keys of ``universe`` (both have ``key``) exactly."""
    inside, outside = listed.select("key").distinct(), universe.select("key")
    filters: list[BloomFilter] = []
    count = inside.count()
    while count:
        filters.append(BloomFilter(inside, len(filters), count))
        # Keys of the other side that pass by mistake are the next level's.
        mistaken = outside.filter(filters[-1].might_contain(F.col("key"))).distinct()
        if len(filters) == 1:
            mistaken = mistaken.join(inside, "key", "left_anti")
        mistaken = mistaken.checkpoint()
        inside, outside, count = mistaken, inside, mistaken.count()
    return filters


def is_listed(filters: list[BloomFilter], key: Column) -> Column:
    """Whether a key of the universe is listed: it is, if the first filter that
    does not hold it is one of mistakes."""
    answer = F.lit(len(filters) % 2 == 1)
    for level in reversed(range(len(filters))):
        answer = F.when(~filters[level].might_contain(key), F.lit(level % 2 == 1)).otherwise(answer)
    return answer


def _candidates(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The rules that could fit a URL, one for each shape (labels of the host,
    characters of the path) that rules have; longest first, then by host."""
    labels = F.split(host, "[.]", -1)
    own = [F.when((F.size(labels) >= n) & (F.char_length(path) >= p),
                  F.concat(F.array_join(F.slice(labels, -n, n), "."), F.substring(path, 1, p)))
           for n, p in shapes]
    order = [F.struct((-F.char_length(c)).alias("size"), F.lit(-n).alias("labels"), c.alias("key"))
             for c, (n, _) in zip(own, shapes)]
    return F.transform(F.filter(F.array_sort(F.array(*order)), lambda x: x["key"].isNotNull()),
                       lambda x: x["key"])


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id, url``).

    ``rules`` has ``rule`` (a host, directly followed by the beginning of a path)
    and ``verdict`` (``allow`` or ``block``). A rule fits its host and all
    subdomains where the path starts as given; the longest one decides. URLs
    that fit no listed rule are allowed, with a null ``rule``. Rules without a
    path or with another verdict are ignored; of contradicting rules ``block`` wins.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rules = (rules.filter("rule like '%/%' and verdict in ('allow', 'block')")
             .groupBy(F.col("rule").alias("key")).agg(F.max("verdict").alias("verdict")))
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule_host = F.substring_index("key", "/", 1)
    shapes = [tuple(r) for r in rules.select(
        F.size(F.split(rule_host, "[.]", -1)), F.char_length("key") - F.char_length(rule_host)).distinct().collect()]
    if not shapes:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    urls = urls.withColumn("candidates", _candidates(F.col("host"), F.col("path"), shapes))
    universe = urls.select(F.explode("candidates").alias("key"))
    lists = {v: cascade(rules.filter(F.col("verdict") == v), universe) for v in ("allow", "block")}
    judged = F.transform("candidates", lambda c: F.struct(
        c.alias("rule"), F.when(is_listed(lists["block"], c), F.lit("block"))
        .when(is_listed(lists["allow"], c), F.lit("allow")).alias("verdict")))
    first = F.get(F.filter(judged, lambda x: x["verdict"].isNotNull()), F.lit(0))
    return urls.select("page_id", "host", "path", first.alias("hit")).select(
        "page_id", "host", "path", "hit.rule", F.coalesce("hit.verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Judge every page's URL by :data:`RULES`."""
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_urls(load(spark, location, "pages"), rules)
