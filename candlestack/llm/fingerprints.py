"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the ascending array of the ``SIZE`` smallest distinct shingle
hashes of a text.  Sketches of parts merge into the sketch of the whole, and
two sketches estimate how alike their texts are, how far one contains the
other, and how many distinct shingles each has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.llm import text as T

SHINGLE_WORDS = 5
SIZE = 128
#: Hashes keep 48 bits, enough for estimates up to about a million million shingles.
HASH_BITS = 48


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """The sketch of a text; a text without words, or a null one, has an empty sketch."""
    return T.let(T.words(text), lambda w: _smallest(T.let(T.window_hashes(w, shingle_words), lambda h: F.transform(
        h, lambda x: F.shiftrightunsigned(x, 64 - HASH_BITS))), size))


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts taken together."""
    return _smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated share of all distinct shingles that both texts have; 1 for two empty texts."""
    return T.let(merge(a, b, size), lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """The estimated number of distinct shingles, exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) * F.lit(float(1 << HASH_BITS)) / F.get(a, size - 1))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` is empty."""
    both = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(both / distinct_shingles(a, size), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """The sketch as hexadecimal digits, equal for equal sketches."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")


def with_next(docs: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``docs`` with ``name``: the ``value`` of the row with the next greater ``key``; the last gets the first's.

    Rows are dealt into ranges of the key that hold about as many rows each.
    The first row of a range is also dealt to the range before it, so that
    every range finds its successors alone.  A null key comes first, and rows
    with equal keys follow one another in order of their value.  The whole
    table is never sorted in one task.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(ranges)]
    found = docs.select(place.alias("p")).agg(
        F.min("p"), F.percentile_approx("p", steps, 100 * ranges)).first()
    if found[0] is None:
        return docs.withColumn(name, F.col(value))
    # The quantiles are estimates and need not be keys, so each range starts at its own least key.
    rough, _ = _range_of(F.col("p"), sorted({found[0], *found[1]}))
    firsts = sorted(r["p"] for r in docs.select(place.alias("p")).groupBy(rough.alias("r")).agg(F.min("p").alias("p")).collect())
    # The place of a row's range, and for the first row of a range also that of the range before.
    own, is_first = _range_of(F.col("_place"), firsts)
    before = F.pmod(F.col("_own") - 1, F.lit(len(firsts)))
    copies = F.array(F.struct(F.col("_own").alias("r"), F.lit(False).alias("copy")),
                     F.struct(before.alias("r"), F.lit(True).alias("copy")))
    dealt = docs.withColumn("_place", place).withColumns({"_own": own, "_first": is_first}).withColumn(
        "_range", F.explode(F.slice(copies, F.lit(1), F.when(F.col("_first"), 2).otherwise(1)))).drop("_first")
    order = Window.partitionBy("_range.r").orderBy("_range.copy", "_place", value)
    return dealt.withColumn(name, F.lead(value).over(order)).where("not _range.copy").drop("_place", "_own", "_range")


def _range_of(place: Column, firsts: list[int]) -> tuple[Column, Column]:
    """The number of the last of ``firsts`` up to ``place``, and whether it equals ``place``.

    The ascending values are searched in blocks, so a row compares few of them.
    """
    width = max(1, int(len(firsts) ** 0.5))
    blocks = [firsts[i:i + width] for i in range(0, len(firsts), width)]
    heads = F.array(*[F.lit(b[0]) for b in blocks])
    block = F.size(F.filter(heads, lambda s: s <= place)) - 1
    inside = F.get(F.array(*[F.array(*[F.lit(v) for v in b]) for b in blocks]), block)
    return block * width + F.size(F.filter(inside, lambda s: s <= place)) - 1, F.array_contains(inside, place)


def edited_text(text: Column, following: Column) -> Column:
    """``text`` with its last quarter replaced by as many characters from the start of ``following``."""
    part = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.left(text, F.length(text) - part), F.left(following, part))


def compare_with_next(docs: DataFrame, text: str = "text") -> DataFrame:
    """Fingerprint every document and its edited text, and compare it with that and with the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  A null text counts as empty.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    plain = docs.select("doc_id", F.struct(raw.alias("text"), sketch(raw).alias("sketch")).alias("doc"))
    paired = with_next(plain, "doc_id", "doc", "next").withColumn(
        "_edited", edited_text(F.col("doc.text"), F.col("next.text")))
    own, edited = F.col("doc.sketch"), F.col("_sketch")
    return paired.withColumn("_sketch", sketch(F.col("_edited"))).select(
        "doc_id", F.length("doc.text").cast("long").alias("n_chars"), F.sha2("_edited", 256).alias("edited_sha256"),
        as_text(own).alias("fingerprint"), as_text(edited).alias("edited_fingerprint"),
        resemblance(own, edited).alias("near_edited"), resemblance(own, F.col("next.sketch")).alias("near_next"))
