"""What a chain of filters removes, whatever order the filters run in.

Per part of the corpus, every filter keeps a sorted list of the documents
that fail it.  Merging these lists gives the documents removed by any set of
filters, and from the sizes of these unions follows what each filter removes
at its place in each order.  No order is ever run over the documents.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from candlestack.llm import text as T

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = "[#$%&*|]"
#: Documents are numbered through; a list covers a range of 2 to this power numbers.
RANGE_BITS = 16


def failures(text: Column) -> dict[str, Column]:
    """Whether a text, null counting as empty, is short, repetitive, loud, or holds symbols."""
    raw = F.coalesce(text, F.lit(""))

    def judged(words: Column) -> Column:
        n = F.size(words)
        return F.struct((n < MIN_WORDS).alias("few"),
                        (100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * n).alias("same"))
    by_words = T.let(T.words(raw), judged)
    return {"A": by_words["few"], "B": by_words["same"],
            "C": 100 * F.regexp_count(raw, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length(raw),
            "D": F.regexp_like(raw, F.lit(SYMBOLS))}


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The part of every document, the filters A to E it fails, and whether it is labelled good or toxic.

    E fails a text that a smaller ``doc_id`` has as well.  Repeated rows of one
    ``doc_id`` don't fail it for each other, and neither do rows without one.
    ``part`` is the language, empty when null.  Documents without a label are
    neither good nor toxic; of repeated labels, one that says so is enough.
    """
    tests = failures(F.col("text"))
    judged = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                         F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), F.struct(
                             *[c.alias(f) for f, c in tests.items()]).alias("fails"))
    judged = T.saved(judged.select("doc_id", "part", "digest", *[F.col(f"fails.{f}").alias(f) for f in tests]), "filter-failures")
    named, nameless = judged.where("doc_id is not null"), judged.where("doc_id is null")
    # Every document looks itself up among the first ones, so a text with very many copies is no hot key.
    firsts = named.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_first"))
    labelled = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    full = named.join(firsts, ["doc_id", "digest"], "left").join(labelled, "doc_id", "left").withColumn("E", F.col("is_first").isNull())
    no = F.lit(False)
    own = ["doc_id", "part", *tests, "E"]
    return full.select(*own, F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")).unionByName(
        nameless.withColumn("E", no).select(*own, no.alias("good"), no.alias("toxic")))


def posting_lists(judged: DataFrame, filters: str) -> DataFrame:
    """Per part and range of documents: the sorted numbers of those that fail each filter, and of good and toxic ones.

    Documents are numbered as they are stored, so repeated and missing ids are
    documents of their own, and every list is bounded.
    """
    numbered = T.saved(judged.withColumn("number", F.monotonically_increasing_id()), "numbered-documents")
    lists = [F.sort_array(F.collect_list(F.when(F.col(c), F.col("number")))).alias(c) for c in (*filters, "good", "toxic")]
    return numbered.groupBy("part", F.shiftright("number", RANGE_BITS).alias("range")).agg(F.count("*").alias("documents"), *lists)


def missing_from(base: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The members of ``ids`` that ``base`` lacks; both ascend, and the search gallops through the longer ``base``."""
    if not len(base):
        return ids
    at = np.searchsorted(base, ids)
    return ids[base[np.minimum(at, len(base) - 1)] != ids]


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ascending members of either list; the shorter one is merged into the longer."""
    if len(a) < len(b):
        a, b = b, a
    new = missing_from(a, b)
    return np.insert(a, np.searchsorted(a, new), new)


def union_sizes(lists: list[np.ndarray], groups: list[np.ndarray]) -> np.ndarray:
    """How many documents fail any filter of a set, for every set as a bit mask: of all, and of each group."""
    unions = [np.zeros(0, np.int64)]
    for mask in range(1, 1 << len(lists)):
        last = mask.bit_length() - 1
        unions.append(union(unions[mask ^ (1 << last)], lists[last]))
    return np.array([[len(u), *(len(g) - len(missing_from(u, g)) for g in groups)] for u in unions]).T


def set_sizes(postings: DataFrame, filters: str) -> DataFrame:
    """Per part: its number of ``documents``, and for every set of filters how many of all, good and toxic ones fail any.

    ``removed``, ``good`` and ``toxic`` are arrays with the set's bit mask as index.
    """
    sets, names = 1 << len(filters), [*filters, "good", "toxic"]
    schema = StructType([StructField("part", StringType()), StructField("sizes", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for i, part in enumerate(batch["part"].to_pylist()):
                lists = [batch[c][i].values.to_numpy() for c in names]
                sizes = union_sizes(lists[:len(filters)], lists[len(filters):]).ravel()
                totals[part] = totals.get(part, 0) + np.append(sizes, batch["documents"][i].as_py())
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array(list(totals.values()), pa.list_(pa.int64()))],
                                         names=schema.names)
    T.small_batches(postings.sparkSession)
    added = postings.mapInArrow(run, schema).groupBy("part").agg(
        F.array(*[F.sum(F.get("sizes", F.lit(i))) for i in range(3 * sets + 1)]).alias("sizes"))
    return added.select("part", F.get("sizes", F.lit(3 * sets)).alias("documents"), *[
        F.slice("sizes", k * sets + 1, sets).alias(c) for k, c in enumerate(("removed", "good", "toxic"))])


def shapley(removed: Column, filters: str) -> dict[str, Column]:
    """What each filter removes, summed over all orders of the filters."""
    n, found = len(filters), {}
    for k, name in enumerate(filters):
        terms = []
        for mask in range(1 << n):
            if not mask >> k & 1:
                before = mask.bit_count()
                orders = math.factorial(before) * math.factorial(n - 1 - before)
                terms.append(orders * (F.get(removed, F.lit(mask | 1 << k)) - F.get(removed, F.lit(mask))))
        found[name] = sum(terms[1:], terms[0])
    return found


def report(sizes: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, with what that step does.

    ``kept`` documents are left after the step and ``removed`` ones go in it.
    Of those that fail its filter, ``redundant`` ones went before and
    ``unique_fails`` fail no other.  ``good_lost`` and ``toxic_lost`` are
    removed ones with that label; ``shapley`` is the filter's removals summed
    over all orders.
    """
    bit, every = {f: 1 << k for k, f in enumerate(filters)}, (1 << len(filters)) - 1
    steps = []
    for order in itertools.permutations(filters):
        for k, name in enumerate(order):
            before = sum(bit[f] for f in order[:k])
            steps.append(f"{''.join(order)} {k + 1} {before} {before | bit[name]} {bit[name]} {filters.index(name)}")
    step = F.split("step", " ")
    each = sizes.withColumn("shares", F.array(*shapley(F.col("removed"), filters).values())).withColumn(
        "step", F.explode(F.split(F.lit(",".join(steps)), ","))).select("*", *[
            step[i].cast("string" if i == 0 else "int").alias(c)
            for i, c in enumerate(("filter_order", "number", "before", "after", "own", "place"))])

    def of(counts: str, mask: Column) -> Column:
        return F.get(counts, mask)
    removed = of("removed", F.col("after")) - of("removed", F.col("before"))
    return each.select(
        "part", "filter_order", F.col("number").alias("step"), (F.col("documents") - of("removed", F.col("after"))).alias("kept"),
        removed.alias("removed"), (of("removed", F.col("own")) - removed).alias("redundant"),
        (of("removed", F.lit(every)) - of("removed", F.lit(every) - F.col("own"))).alias("unique_fails"),
        *[(of(c, F.col("after")) - of(c, F.col("before"))).alias(f"{c}_lost") for c in ("good", "toxic")],
        of("shares", F.col("place")).alias("shapley"))


def audit(judged: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Audit all orders of ``filters``, one letter each, over documents from ``judge`` or with columns like these.

    A part without documents has no rows, so an empty table gives none.
    """
    postings = T.saved(posting_lists(judged, filters), "posting-lists")
    return report(set_sizes(postings, filters), filters)
