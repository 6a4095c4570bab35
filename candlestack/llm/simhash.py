"""SimHash near-duplicates: fingerprints, links within a few bits, and their groups.

Fingerprints within two bits agree in at least two of four 16-bit blocks, so
every link is among fingerprints that share a pair of blocks.  There, pairs
are compared by a pivot table: the distances of each fingerprint to many
reference fingerprints, precomputed.  Two fingerprints whose distances to any
reference differ by more than the bound cannot be linked (triangle
inequality) and are discarded; survivors are verified bit by bit.

Pairs within a crowded block pair would grow with the square of its size.
Its fingerprints are linked exactly in another way: each is listed under
itself and its 64 neighbours at one bit.  Two fingerprints are within two bits
if and only if they meet in such a list, and a list holds 65 at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.llm import text as T
from candlestack.llm.components import components

SHINGLE_WORDS = 3
MOST_BITS = 2
BLOCK_BITS = 16
#: Fingerprints in a block pair up to which pairs are compared there.
CROWD = 64
#: The reference fingerprints of the pivot table.
PIVOTS = np.random.default_rng(20).integers(-(1 << 63), 1 << 63, size=16, dtype=np.int64).tolist()
#: Hashes whose bits are counted at a time.
SLICE = 1 << 19


def majority_bits(hashes: pa.Array) -> pa.Array:
    """For each list of 64-bit hashes the long whose bits are set in over half of them; zero for none."""
    offsets = hashes.offsets.to_numpy()
    values = hashes.values.to_numpy()
    sums = np.zeros((len(hashes), 64), dtype=np.int64)
    row = 0
    for low in range(int(offsets[0]), int(offsets[-1]), SLICE):
        high = min(low + SLICE, int(offsets[-1]))
        first, last = np.searchsorted(offsets, [low, high - 1], side="right") - 1
        rows = np.arange(first, last + 1)
        rows = rows[offsets[rows + 1] > np.maximum(offsets[rows], low)]
        bits = np.unpackbits(values[low:high].view(np.uint8), bitorder="little").reshape(-1, 64)
        sums[rows] += np.add.reduceat(bits, np.maximum(offsets[rows], low) - low, axis=0, dtype=np.int64)
    ones = 2 * sums > np.diff(offsets)[:, None]
    return pa.array(np.packbits(ones, axis=1, bitorder="little").view(np.int64).ravel())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``doc_id, text_hash, fp``: the SimHash of every text, zero for one without words."""
    T.small_batches(docs.sparkSession)
    words = T.words(T.ascii_lower(F.col(text)))
    hashed = docs.select("doc_id", F.xxhash64(text).alias("text_hash"),
                         T.shingle_hashes(words, shingle_words).alias("hashes"))
    return hashed.mapInArrow(_simhash, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, fp long")


def _simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield pa.RecordBatch.from_arrays([b["doc_id"], b["text_hash"], majority_bits(b["hashes"])],
                                         names=["doc_id", "text_hash", "fp"])


def _bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def near_links(fps: DataFrame) -> DataFrame:
    """All links ``a, b`` that join the distinct fingerprints ``fp`` within ``MOST_BITS`` bits.

    Fingerprints of a crowded block pair may be linked through a third one
    within the same distance, which leaves every group as it is.
    """
    blocks = [F.shiftrightunsigned("fp", BLOCK_BITS * i).bitwiseAND((1 << BLOCK_BITS) - 1) for i in range(4)]
    shared = [F.shiftleft(F.lit(n).cast("long"), 32).bitwiseOR(F.shiftleft(blocks[i], BLOCK_BITS)).bitwiseOR(blocks[j])
              for n, (i, j) in enumerate(combinations(range(4), 2))]
    keyed = fps.select("fp", F.explode(F.array(*shared)).alias("key"))
    sizes = T.saved(keyed.groupBy("key").count().where("count > 1"), "simhash-blocks")

    table = F.array(*[_bits_apart(F.col("fp"), F.lit(p)).cast("tinyint") for p in PIVOTS])
    few = T.saved(keyed.join(sizes.where(F.col("count") <= CROWD), "key").select("key", "fp", table.alias("pivots")),
                  "simhash-few")
    other = few.select(F.col("key").alias("_key"), F.col("fp").alias("_fp"), F.col("pivots").alias("_pivots"))
    apart = F.array_max(F.zip_with("pivots", "_pivots", lambda x, y: F.abs(x - y)))
    pairs = few.join(other, (F.col("key") == F.col("_key")) & (F.col("fp") < F.col("_fp")) & (apart <= MOST_BITS)
                     & (_bits_apart(F.col("fp"), F.col("_fp")) <= MOST_BITS))

    crowded = keyed.join(sizes.where(F.col("count") > CROWD), "key").select("fp").distinct()
    ball = F.array(F.lit(0).cast("long"), *[F.lit(v) for v in (1 << np.arange(64, dtype=np.uint64)).view(np.int64).tolist()])
    met = crowded.select("fp", F.explode(ball).alias("_flip")).groupBy(
        F.col("fp").bitwiseXOR(F.col("_flip")).alias("_point")).agg(F.collect_list("fp").alias("_met")).where(
        F.size("_met") > 1)
    stars = met.select(F.array_min("_met").alias("a"), F.explode("_met").alias("b")).where("a != b")
    return pairs.select(F.col("fp").alias("a"), F.col("_fp").alias("b")).union(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """The group of every document: ``doc_id, fingerprint, component_id, text_hash``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, null if
    none there has one.  Null texts and texts without words have fingerprint
    zero and are linked like any other; repeated rows give repeated rows.
    """
    fps = T.saved(fingerprints(docs, shingle_words, text), "simhash-fingerprints")
    firsts = T.saved(fps.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-firsts")
    roots = components(near_links(firsts.select("fp")))
    rooted = firsts.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = T.saved(rooted.join(groups, "root").select(F.col("fp").alias("_fp"), "component_id"), "simhash-groups")
    return fps.join(known, F.col("fp") == F.col("_fp")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def deduplicated(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with one row of every group: the one that gave the group its ``component_id``.

    A group without any ``doc_id`` keeps one row too.  Rows are found again by
    ``doc_id`` and text, so repeated rows count as one.
    """
    groups = near_duplicates(docs, shingle_words, text)
    kept = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("_own")).agg(
        F.min(F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.struct("doc_id", "text_hash"))).alias("k"))
    chosen = T.saved(kept.select(F.col("k.doc_id").alias("_id"), F.col("k.text_hash").alias("_hash")), "simhash-kept")
    rows = docs.withColumn("_text_hash", F.xxhash64(text))
    single = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi")
    return single.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
