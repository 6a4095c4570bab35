"""URL filters: rules by host and path, and exact membership of listed keys by a Bloom filter cascade.

A cascade answers, for every key of a known universe, whether it is listed.
Its first Bloom filter holds the listed keys, the next the unlisted keys that
pass the first by mistake, the next the listed keys that pass the second, and
so on until none is mistaken.  A key is listed if the first filter it fails
is one that holds unlisted keys.  Lookups read a few bits and join nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.llm import text as T

HASHES = 4
BITS_PER_KEY = 8
#: The largest filter that is sent to every task.
FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return T.ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The text and verdict of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<text:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass(frozen=True)
class Level:
    """One Bloom filter: a one-row frame with its bits in an array of longs, and their number."""

    words: DataFrame
    bits: int


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def _bloom(keys: DataFrame, level: int, count: int) -> Level:
    size = max(1, -(-count * BITS_PER_KEY // 64))
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), level, size * 64))).alias("p"))
    words = at.groupBy(F.shiftright("p", 6).alias("i")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("w"))
    every = words.unionByName(keys.sparkSession.range(size).select(F.col("id").alias("i"), F.lit(0).cast("long").alias("w")))
    packed = every.groupBy("i").agg(F.bit_or("w").alias("w")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("i", "w"))), lambda x: x["w"]).alias("words"))
    return Level(T.saved(packed, "bloom-level"), size * 64)


def _passes(key: Column, number: int, level: Level) -> Column:
    words = level.words.scalar()
    held = F.lit(True)
    for p in _positions(key, number, level.bits):
        held = held & (F.getbit(F.get(words, F.shiftright(p, 6).cast("int")), p.bitwiseAND(63).cast("int")) == 1)
    return held


def build_cascade(universe: DataFrame) -> list[Level]:
    """A cascade for ``universe``: ``key`` (unique, not null) and ``listed`` (boolean)."""
    held, others = universe.where("listed"), universe.where("not listed")
    count, levels = held.count(), []
    while count:
        level = _bloom(held, len(levels), count)
        mistaken = T.saved(others.where(_passes(F.col("key"), len(levels), level)), "bloom-mistaken")
        levels.append(level)
        held, others, count = mistaken, held, mistaken.count()
    return levels


def is_listed(key: Column, cascade: list[Level]) -> Column:
    """Whether a key of the cascade's universe is listed."""
    answer = F.lit(len(cascade) % 2 == 1)
    for number in reversed(range(len(cascade))):
        answer = F.when(_passes(key, number, cascade[number]), answer).otherwise(F.lit(number % 2 == 1))
    return answer


def with_listed(rows: DataFrame, key: str, universe: DataFrame) -> DataFrame:
    """``rows`` with ``listed``, looked up in a cascade.

    Keys too many for a filter that every task can hold are joined instead.
    """
    if universe.where("listed").count() * BITS_PER_KEY > FILTER_BYTES * 8:
        known = universe.withColumnRenamed("key", "_key")
        return rows.join(known, F.col(key) == F.col("_key"), "left").drop("_key")
    return rows.withColumn("listed", is_listed(F.col(key), build_cascade(universe)))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, tracked_share: float = 0.2) -> DataFrame:
    """Allow or block every page by its URL.

    Returns ``page_id, host, path, rule, verdict``.  The longest fitting rule
    decides.  Pages without one are blocked if their host is listed: a host is
    listed when at least ``tracked_share`` of its URLs carry a campaign tag
    (``utm_``), as links spread by feeds and adverts do.  A URL that is null
    or has no ``://`` has an empty host, which is never listed.
    """
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "url")
    tagged = F.coalesce(F.col("url").contains("utm_"), F.lit(False)).cast("double")
    universe = T.saved(parts.groupBy(F.col("host").alias("key")).agg(
        ((F.col("host") != "") & (F.avg(tagged) >= tracked_share)).alias("listed")), "url-hosts")
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    listed = F.when(F.col("listed"), "block").otherwise("allow")
    return with_listed(parts, "host", universe).withColumn("_rule", rule).select(
        "page_id", "host", "path", F.col("_rule.text").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), listed).alias("verdict"))
