"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash.  A source's budget is met by taking the
documents below a threshold, found from sums of tokens per source and hash
bucket.  The bucket in which the budget runs out is refined with the next
bits of the hash, so nothing is sorted and reruns take the same documents.
A source whose target exceeds its size is taken whole, and the rest of its
budget is met by a second, nested threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.llm import text as T

#: Bits of the hash a level of the histogram resolves, and the number of levels.
LEVEL_BITS, LEVELS = 12, 4
SOURCE_BYTES_LIMIT = 64 << 20


def with_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """``sources`` with ``weight`` dealt from ``cycle`` by source name, a null name last.

    One row per source is numbered in a single task; sources are names set by
    whoever collects the corpus, not by its size.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle)
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(c)) for c in cycle]), place))


def with_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` with the ``target`` of each: its weight's part of ``share`` times all sizes.

    No target exceeds ``most`` times its source's size; what is over goes to
    the other sources by weight until none is above.  A level per unit of
    weight describes every round, and one row per round reaches the driver.
    """
    limit = F.col("source_size") * most
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = F.col("weight") * level >= limit
        r = sources.agg(F.count_if(capped).alias("full"), F.sum(F.when(capped, limit)).alias("spent"),
                        F.sum(F.when(~capped, F.col("weight"))).alias("weight")).first()
        if r["full"] == full or not r["weight"]:
            break
        full, level = r["full"], (budget - (r["spent"] or 0.0)) / r["weight"]
    return sources.withColumn("target", F.least(F.col("weight") * level, limit).cast("double"))


def _joined(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with a struct ``_s`` of their source's columns; a small table of sources is broadcast.

    A larger one is joined by shuffle, where adaptive execution splits a hot source.
    """
    size = sources.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0
    side = sources.select(F.col("source").alias("_source"), F.struct("*").alias("_s"))
    side = F.broadcast(side) if size <= SOURCE_BYTES_LIMIT else side
    return rows.join(side, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _bucket(level: int) -> Column:
    """The bits of the hash that ``level`` of the histogram resolves."""
    return F.shiftrightunsigned("_hash", 64 - LEVEL_BITS * (level + 1)).bitwiseAND((1 << LEVEL_BITS) - 1)


def thresholds(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with ``cut``: documents whose leading hash bits lie below it meet the budget.

    Each level sums sizes by source and bucket, keeps the buckets that fit the
    budget, and passes the next one, with what is left, to the next level.
    The last bucket is taken if that brings the source nearer to its budget.
    """
    found = sources.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("cut"))
    for level in range(LEVELS):
        inside = docs if level == 0 else _joined(docs, found).where(
            F.shiftrightunsigned("_hash", 64 - LEVEL_BITS * level) == F.col("_s.cut"))
        sums = inside.groupBy("source", _bucket(level).alias("_b")).agg(F.sum("size").alias("_size"))
        upto = F.sum("_size").over(Window.partitionBy("source").orderBy("_b"))
        running = _joined(sums.withColumn("_upto", upto), found)
        fits = F.col("_upto") <= F.col("_s.left")
        if level == LEVELS - 1:
            fits = fits | (F.col("_upto") - F.col("_s.left") < F.col("_size") / 2)
        step = running.groupBy("source").agg(
            F.min(F.when(~fits, F.col("_b"))).alias("next"), F.max(F.when(fits, F.col("_upto"))).alias("used"))
        found = T.saved(_joined(found, step).select(
            "source", (F.col("left") - F.coalesce("_s.used", F.lit(0))).alias("left"),
            (F.shiftleft("cut", LEVEL_BITS) + F.coalesce("_s.next", F.lit(1 << LEVEL_BITS))).alias("cut")), "mixing-cuts")
    return found.select("source", "cut")


def _hashed(text: str) -> Column:
    return F.xxhash64("doc_id", text)


def _same() -> Column:
    """What rows equal in ``doc_id``, text and source share."""
    return F.xxhash64("_hash", "source")


def _told_apart(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with a ``_hash`` of its own for each copy of the ``repeated`` ones.

    Copies are numbered from 1 without gaps, so reruns give the same hashes.
    Each task numbers the copies it has, after those of the tasks before it.
    """
    if repeated.isEmpty():
        return rows
    marked = rows.withColumn("_same", _same())
    copies = T.saved(marked.join(repeated, "_same", "left_semi").withColumn("_task", F.spark_partition_id())
                     .withColumn("_at", F.monotonically_increasing_id()), "mixing-copies")
    counts = copies.groupBy("_same", "_task").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_same").orderBy("_task")) - F.col("_n")
    number = F.row_number().over(Window.partitionBy("_same", "_task").orderBy("_at"))
    numbered = copies.withColumn("_number", number).join(counts.withColumn("_before", before), ["_same", "_task"])
    own = numbered.withColumn("_hash", F.xxhash64("_hash", F.col("_before") + F.col("_number")))
    return marked.join(repeated, "_same", "left_anti").select(*rows.columns).unionByName(own.select(*rows.columns))


def plan(docs: DataFrame, cycle: tuple[float, ...], share: float, most: float, text: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The size and hash of every document, the target, passes and cut of every source, and which rows are repeated."""
    rows = T.saved(docs.select("doc_id", "source", T.word_count(F.col(text)).alias("size"), _hashed(text).alias("_hash")),
                   "mixing-sizes")
    repeated = T.saved(rows.groupBy(_same().alias("_same")).count().where("count > 1").select("_same"), "mixing-repeated")
    if not repeated.isEmpty():
        rows = T.saved(_told_apart(rows, repeated), "mixing-rows")
    sources = T.saved(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing-sources")
    sources = T.saved(with_targets(with_weights(sources, cycle), share, most), "mixing-targets")
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    sources = sources.withColumn("passes", passes).withColumn(
        "budget", F.col("target") - F.col("passes") * F.col("source_size"))
    return rows, T.saved(_joined(sources, thresholds(rows, sources)).select("*", "_s.cut").drop("_s"), "mixing-plan"), repeated


def _copies() -> Column:
    below = F.shiftrightunsigned("_hash", 64 - LEVEL_BITS * LEVELS) < F.col("_s.cut")
    return F.col("_s.passes") + below.cast("long")


def mix(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        text: str = "text") -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``doc_id, source, size, source_size, target, taken``: ``taken`` is
    0, ``size`` or, for a document repeated, twice that.  A source's taken
    words come as near its target as whole documents allow.  Repeated rows are
    taken as often as the target asks for.  A null text has no words, a null
    source is a source of its own, and an empty table gives an empty mix.
    """
    rows, sources, _ = plan(docs, cycle, share, most, text)
    return _joined(rows, sources).select(
        "doc_id", "source", "size", "_s.source_size", "_s.target", (F.col("size") * _copies()).cast("long").alias("taken"))


def mixed(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
          text: str = "text") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    _, sources, repeated = plan(docs, cycle, share, most, text)
    copies = F.array_repeat(F.lit(0), _copies().cast("int"))
    return _joined(_told_apart(docs.withColumn("_hash", _hashed(text)), repeated), sources).withColumn("_copy", F.explode(copies)).select(
        *[f"`{c}`" for c in docs.columns])
