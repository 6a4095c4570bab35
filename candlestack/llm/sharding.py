"""Sharding: a global shuffle of a corpus into output shards in two passes.

The first pass scatters the rows by seeded hashes into buckets small enough
for a task's memory.  The second shuffles each bucket in memory (Spark's
``shuffle`` is a Fisher-Yates shuffle) and writes it as a part of its shard.

A shard is chosen by the row's key alone: the shard number whose hash with
the key is greatest.  One more shard therefore takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from candlestack import session
from candlestack.llm import text as T

BUCKET_BYTES = 16 << 20
SEED = 7


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard from 0 to ``shards`` - 1 with the greatest hash for ``key``; a null key is a key of its own."""
    drawn = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(i)).alias("h"), F.lit(i).alias("i")) for i in range(shards)]
    return F.array_max(F.array(*drawn))["i"] if shards > 1 else F.lit(0)


def with_places(schema: StructType) -> StructType:
    """The columns of shards written from rows of ``schema``."""
    own = [f for f in schema.fields if f.name not in ("shard", "slot")]
    return StructType([*own, StructField("slot", LongType()), StructField("shard", IntegerType())])


def write_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", seed: int = SEED,
                 bucket_bytes: int = BUCKET_BYTES) -> str:
    """Write every row of ``docs`` to one of ``shards`` folders in random order; returns the path.

    The table there has the columns of ``docs`` (any named ``shard`` or
    ``slot`` are replaced), ``shard`` and ``slot``, the row's place in its
    shard, gapless from 0.  Nulls, repeated rows and empty texts are rows like
    others; an empty table gives an empty one.  ``bucket_bytes`` bounds the
    text a bucket holds on average.  The same rows and ``seed`` give the same
    places again.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 8)).first()[0] or 0
    parts = max(1, -(-total // (bucket_bytes * shards)))
    # Rows that share a key, or have none, spread over a shard's buckets by their text.
    dealt = docs.withColumn("_mixed", F.xxhash64(F.lit(seed), key, text)).withColumn(
        "_bucket", (shard_of(F.col(key), shards, seed) * parts + F.pmod("_mixed", F.lit(parts))).cast("int"))

    counts = T.saved(dealt.groupBy("_bucket").count(), "shard-counts")
    in_shard = Window.partitionBy(F.floor(F.col("_bucket") / parts)).orderBy("_bucket")
    before = F.sum("count").over(in_shard) - F.col("count")
    offsets = counts.select(F.col("_bucket").alias("_b"), before.alias("_offset"))

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    # One bucket a task.  Rows arrive in any order; a fixed one before the shuffle makes its outcome depend on the seed alone.
    fixed = dealt.repartitionById(shards * parts, "_bucket").sortWithinPartitions("_bucket", "_mixed")
    buckets = fixed.groupBy("_bucket").agg(F.collect_list(row).alias("_rows"))
    # One row of 16 bytes for each bucket of ``bucket_bytes``.
    placed = buckets.join(F.broadcast(offsets), F.col("_bucket") == F.col("_b")).select(
        (F.col("_bucket") / parts).cast("int").alias("shard"), "_offset",
        F.posexplode(F.shuffle("_rows", F.expr(f"{seed}L"))).alias("_at", "_row"))
    path = session.fresh_folder(docs.sparkSession, "shards")
    placed.select("_row.*", "shard", (F.col("_offset") + F.col("_at")).alias("slot")).write.partitionBy("shard").parquet(path)
    return path
