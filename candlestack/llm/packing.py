"""Packing: length buckets with least padding, and token-budget batches inside them.

Sequences of a bucket are padded to the bucket's boundary.  Dynamic
programming over the global length histogram picks the boundaries, so the
padding of the whole corpus is the least possible for the number of buckets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.llm import text as T
from candlestack.llm import tokens

MAX_LENGTH = 2048
BUCKETS = 12
BATCH_TOKENS = 65536
#: Sequences numbered together; every such group may leave one batch part-filled.
GROUP_ROWS = 20000


def boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The ascending bucket boundaries that minimise total padding.

    ``lengths`` ascend.  A bucket ends at one of the lengths, and each
    sequence is padded to the end of its bucket.
    """
    n = len(lengths)
    if n == 0:
        return []
    rows, cells = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * lengths)])
    best = np.full(n + 1, np.inf)
    best[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        following, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        following[0] = 0
        for end in range(1, n + 1):
            padding = lengths[end - 1] * (rows[end] - rows[:end]) - (cells[end] - cells[:end])
            total = best[:end] + padding
            choice[end] = int(np.argmin(total))
            following[end] = total[choice[end]]
        choices.append(choice)
        best = following
    ends, end = [], n
    for choice in reversed(choices):
        if end == 0:
            break
        ends.append(int(lengths[end - 1]))
        end = choice[end]
    return ends[::-1]


def pieces(docs: DataFrame, size: str, max_length: int) -> DataFrame:
    """One row per sequence: a document, or a part of one longer than ``max_length``.

    Adds ``part`` (from 0), ``start`` and ``length`` in tokens.
    """
    parts = F.sequence(F.lit(0), F.greatest(F.ceil(F.col(size) / max_length), F.lit(1)) - 1)
    cut = docs.withColumn("part", F.explode(parts)).withColumn("start", F.col("part") * max_length)
    return cut.withColumn("length", F.least(F.col(size) - F.col("start"), F.lit(max_length)))


def pack(docs: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Assign every document to padded batches of at most ``batch_tokens`` tokens.

    ``docs`` has ``doc_id`` and ``size`` (tokens, a null counts as none).  The
    result has one row per sequence: ``doc_id, part, start, length,
    bucket_length, batch, slot``.  Longer documents are cut into parts and
    keep every token.  Documents without tokens form no sequence and get one
    row with a null batch.  Repeated rows are packed as often as they occur.
    """
    sized = T.saved(docs.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("size")), "packing-sizes")
    return place(pieces(sized, "size", max_length).drop("size"), buckets, batch_tokens)


def pack_texts(docs: DataFrame, vocabulary: str, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
               batch_tokens: int = BATCH_TOKENS, keep_text: bool = True) -> DataFrame:
    """Cut the ``text`` of every document by its tokens and assign the parts to padded batches, as ``pack`` does.

    Every sequence comes with its own ``text`` unless ``keep_text`` is false.
    """
    cut = tokens.sequences(docs, vocabulary, max_length)
    return place(T.saved(cut if keep_text else cut.drop("text"), "packing-sequences"), buckets, batch_tokens)


def place(cut: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Add ``bucket_length, batch, slot`` to sequences ``doc_id, part, start, length``; other columns follow.

    Only the histogram, one row per length, reaches the driver.  A
    bucket is dealt into groups by hash, and batches form inside each group,
    so no task holds a whole bucket.  A group's sequences are dealt to its
    batches in turn, so that copies of a document go to different batches.
    """
    histogram = sorted((r["length"], r["count"]) for r in cut.where("length > 0").groupBy("length").count().collect())
    lengths, counts = (np.array([r[i] for r in histogram], dtype=np.int64) for i in (0, 1))
    ends = boundaries(lengths, counts, buckets)

    bucket, groups, rows = F.lit(None).cast("long"), F.lit(1), F.lit(1)
    low = 0
    for end in ends:
        inside = (F.col("length") > low) & (F.col("length") <= end)
        held = int(counts[(lengths > low) & (lengths <= end)].sum())
        bucket = F.when(inside, F.lit(end)).otherwise(bucket)
        groups = F.when(inside, F.lit(-(-held // GROUP_ROWS))).otherwise(groups)
        rows = F.when(inside, F.lit(max(1, batch_tokens // end))).otherwise(rows)
        low = end
    own = ["doc_id", "part", "start", "length"]
    more = [c for c in cut.columns if c not in own]
    mixed = F.xxhash64("doc_id", "part")
    dealt = cut.select(*own, *more, bucket.cast("long").alias("bucket_length"),
                       F.pmod(mixed, groups).alias("_group"), rows.alias("_rows"), mixed.alias("_mixed"))
    order = Window.partitionBy("bucket_length", "_group").orderBy("_mixed", "doc_id", "part")
    filled = dealt.where("length > 0")
    batches = filled.groupBy("bucket_length", "_group").agg(F.ceil(F.count("*") / F.first("_rows")).alias("_batches"))
    numbered = filled.withColumn("_number", F.row_number().over(order) - 1).join(batches, ["bucket_length", "_group"])
    placed = numbered.select(
        *own, "bucket_length",
        F.format_string("%d-%d-%d", "bucket_length", "_group", F.col("_number") % F.col("_batches")).alias("batch"),
        F.floor(F.col("_number") / F.col("_batches")).cast("long").alias("slot"), *more)
    empty = dealt.where("length <= 0").select(
        *own, "bucket_length", F.lit(None).cast("string").alias("batch"), F.lit(None).cast("long").alias("slot"), *more)
    return placed.unionByName(empty)

