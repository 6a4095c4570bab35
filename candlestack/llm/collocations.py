"""Phrases whose words occur together far more often than apart.

Every word of a text begins a suffix, and the leading words of a suffix are a
phrase.  Each task counts equal phrases and sends them to the task that their
words name, so that all counts of a phrase meet, and a frequent one is sent
but once by each task.  There a three-way quicksort over the words, first word first, splits
pointers to the phrases into ever more equal ones.  A partition that holds
too few occurrences is given up at once; one equal in all its words is a phrase
with its count.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from candlestack.llm import byte_words
from candlestack.llm import text as T

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000
#: A phrase goes if a longer one has this percentage of its occurrences.
COVERED_PERCENT = 50
#: Text counted together in one task before phrases are sent on, and text whose phrases meet in one task.
CHUNK_BYTES = 4 << 20
ROUTE_BYTES = 16 << 20
#: Words counted together; their numbers fit 21 bits, three of them a 64-bit key.
CHUNK_WORDS = (1 << 21) - MAX_WORDS

#: Buckets in which rare phrases are told from frequent ones, a power of two.
BUCKETS = 1 << 20

SPACE, BREAK = 1, 2
_CLASS = byte_words.classes(space=b" \t", piece_end=b".,;:!?\n\x0b\f\r")


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, A to Z in lower case, and for each the number of its piece; no piece spans two texts."""
    data, places = byte_words.bytes_of(texts)
    if not len(data):
        return pa.array([], pa.large_binary()), np.zeros(0, np.int64)
    kind = _CLASS[data]
    inside = kind == 0
    first = byte_words.first_of_run(inside, places)
    ends = (kind == BREAK).astype(np.int32)
    ends[places[:-1][np.diff(places) > 0]] += 1
    return byte_words.cut(byte_words.LOWER[data], inside, first), np.cumsum(ends)[first]


def count_phrases(codes: np.ndarray, piece: np.ndarray, starts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct phrases that begin at the first ``starts`` words, and their counts, for each length up to ``MAX_WORDS``.

    A phrase is a row of word numbers; rows ascend.
    """
    key = np.zeros(len(codes), np.int64)
    for n in range(1, MAX_WORDS + 1):
        last = len(codes) - n + 1
        if last <= 0:
            return
        key = key[:last] << 21 | codes[n - 1:]
        found, counts = np.unique(key[:starts][(piece[:last] == piece[n - 1:])[:starts]], return_counts=True)
        yield np.stack([found >> 21 * (n - 1 - k) & (1 << 21) - 1 for k in range(n)], axis=1), counts


def _mixed(columns: Iterable[np.ndarray], rows: int) -> np.ndarray:
    """One number for each row of numbers, from 0 to 2 to the power of 64, less one."""
    mixed = np.zeros(rows, np.uint64)
    for column in columns:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def routed(words: pa.Array, piece: np.ndarray, routes: int) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """The counted phrases by route: ``route``, its phrases as sorted lines of text, and their counts."""
    space, end, nothing = (pa.scalar(b, pa.large_binary()) for b in (b" ", b"\n", b""))
    for start in range(0, len(words), CHUNK_WORDS):
        some = words[start:start + CHUNK_WORDS + MAX_WORDS - 1].dictionary_encode()
        order = pc.sort_indices(some.dictionary).to_numpy()  # sorted lines are much smaller when compressed
        names, rank = some.dictionary.take(pa.array(order)), np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        last_names = pc.binary_join_element_wise(names, end, nothing)
        hashes = np.array([zlib.crc32(w) for w in names.to_pylist()], np.uint64)
        lines, counts, route = [], [], []
        for rows, n in count_phrases(rank[some.indices.to_numpy()], piece[start:start + len(some)], CHUNK_WORDS):
            spelled = [(names if k < rows.shape[1] - 1 else last_names).take(pa.array(rows[:, k])) for k in range(rows.shape[1])]
            lines.append(pc.binary_join_element_wise(*spelled, space))
            counts.append(n)
            route.append((_mixed((hashes[rows[:, k]] for k in range(rows.shape[1])), len(rows)) % np.uint64(routes)).astype(np.int32))
        route, counts = np.concatenate(route), np.concatenate(counts)
        order = np.argsort(route, kind="stable")
        text, places = byte_words.bytes_of(pa.concat_arrays(lines).take(pa.array(order)))
        route, counts = route[order], counts[order]
        firsts = np.flatnonzero(np.diff(route, prepend=-1))
        for low, high in zip(firsts, [*firsts[1:], len(route)]):
            yield int(route[low]), text[places[low]:places[high]].tobytes(), counts[low:high]


def numbered(lines: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Lines of phrases as rows of word numbers, -1 where a phrase is shorter, and the words that these number."""
    data, _ = byte_words.bytes_of(lines)
    ended, inside = data == ord("\n"), (data != ord("\n")) & (data != ord(" "))
    first = byte_words.first_of_run(inside, np.array([0, len(data)]))
    words, line = byte_words.cut(data, inside, first).dictionary_encode(), np.cumsum(ended, dtype=np.int32)[first]
    rows = np.full((int(ended.sum()), MAX_WORDS), -1, np.int32)
    rows[line, np.arange(len(line)) - np.searchsorted(line, line)] = words.indices.to_numpy()
    return rows, words.dictionary


def joined(parts: list[pa.Array]) -> tuple[np.ndarray, pa.Array]:
    """``numbered`` for many parts, one after the other, so that only their numbers are held at once."""
    found = [numbered(lines) for lines in parts]
    words, start, rows = pa.concat_arrays([w for _, w in found]).dictionary_encode(), 0, []
    numbers = np.append(words.indices.to_numpy(), np.int32(-1))
    for own, known in found:
        rows.append(numbers[np.where(own < 0, -1, own + start)])
        start += len(known)
    return np.concatenate(rows), words.dictionary


def frequent(phrases: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``phrases`` whose ``counts`` add up to ``least``, and these sums.

    A multikey quicksort over pointers to the rows.  It splits them by one
    word of the middle row into smaller, equal and greater ones, goes on to the
    next word among the equal ones, and leaves partitions with too small a sum.
    """
    # Most phrases are rare.  Those whose bucket of all phrases holds too few occurrences are left before the sort.
    bucket = (_mixed(phrases.T, len(phrases)) & np.uint64(BUCKETS - 1)).astype(np.int64)
    enough = np.bincount(bucket, counts)[bucket] >= least
    found, sums = [], []
    waiting = [(np.flatnonzero(enough), 0)]
    while waiting:
        rows, depth = waiting.pop()
        total = int(counts[rows].sum())
        if total < least:
            continue
        if depth == phrases.shape[1]:
            found.append(rows[0])
            sums.append(total)
            continue
        word = phrases[rows, depth]
        pivot = word[len(word) // 2]
        waiting += [(rows[word < pivot], depth), (rows[word > pivot], depth), (rows[word == pivot], depth + 1)]
    return phrases[found], np.array(sums, np.int64)


def phrase_counts(docs: DataFrame, least: int = MIN_COUNT) -> DataFrame:
    """Every phrase of 1 to ``MAX_WORDS`` words that a language has at least ``least`` times: ``lang, phrase, count``.

    ``phrase`` is an array of words.  One more row per language, with an empty
    phrase, counts all its words.  A null text is empty, and a null language
    is ``und``.
    """
    spark = docs.sparkSession
    T.small_batches(spark)
    plain = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    routes = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // ROUTE_BYTES))
    counted = StructType([StructField("route", IntegerType()), StructField("lang", StringType()), StructField("lines", BinaryType()),
                          StructField("counts", ArrayType(IntegerType()))])
    summed = StructType([StructField("lang", StringType()), StructField("phrase", ArrayType(StringType())), StructField("count", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in byte_words.chunks(batches, "text", CHUNK_BYTES):
            for lang in chunk["lang"].unique():
                own = chunk.filter(pc.equal(chunk["lang"], lang))["text"]
                for route, lines, counts in routed(*pieces(own), routes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([route], pa.int32()), pa.array([lang.as_py()]), pa.array([lines], pa.binary()),
                         pa.array([counts.astype(np.int32)], pa.list_(pa.int32()))], names=counted.names)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = defaultdict(list)
        for batch in batches:
            for i, lang in enumerate(batch["lang"].to_pylist()):
                met[lang].append((batch["lines"][i:i + 1], batch["counts"][i].values.to_numpy()))
        while met:
            lang, parts = met.popitem()
            counts = np.concatenate([p[1] for p in parts]).astype(np.int64)
            rows, words = joined([p[0] for p in parts])
            single = int(counts[rows[:, 1] < 0].sum())
            found, sums = frequent(rows, counts, least)
            lengths = (found >= 0).sum(axis=1)
            offsets = pa.array(np.append(0, np.cumsum(np.append(lengths, 0))).astype(np.int32))
            spelled = words.take(pa.array(found[found >= 0])).cast(pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(found) + 1)), pa.ListArray.from_arrays(offsets, spelled), pa.array(np.append(sums, single))],
                names=summed.names)
    found = T.saved(plain.mapInArrow(count, counted).repartitionById(routes, "route").mapInArrow(total, summed), "phrase-counts")
    words = found.where(F.size("phrase") == 0).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return found.where(F.size("phrase") > 0).unionByName(words)


def best(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or more words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, and ``l`` and ``r`` its two parts at the cut where
    they keep company least; ``score`` is a million times a² / (l r), ``n`` the
    number of words of the language.  Phrases that mostly occur inside one
    longer phrase go.  Ties go to the more frequent phrase, then by its bytes.
    """
    whole = counts.where(F.size("phrase") > 0).select("lang", "phrase", F.array_join("phrase", " ").alias("text"), "count")
    candidates = whole.where(F.size("phrase") > 1)
    size = F.size("phrase")
    inner = F.array(*[F.when((size > n) & (size >= start + n - 1), F.array_join(F.slice("phrase", start, n), " "))
                      for n in range(2, MAX_WORDS) for start in range(1, MAX_WORDS - n + 2)])
    covers = candidates.select("lang", F.explode(F.array_compact(inner)).alias("text"), "count").groupBy("lang", "text").agg(
        F.max("count").alias("_most"))
    kept = candidates.join(covers, ["lang", "text"], "left").where(
        F.col("_most").isNull() | (100 * F.col("_most") < COVERED_PERCENT * F.col("count"))).drop("_most")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    for name, start, n in (("l", F.lit(1), F.col("cut")), ("r", F.col("cut") + 1, F.size("phrase") - F.col("cut"))):
        cuts = cuts.withColumn("_part", F.array_join(F.slice("phrase", start, n), " ")).join(
            whole.select("lang", F.col("text").alias("_part"), F.col("count").alias(name)), ["lang", "_part"]).drop("_part")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("count", "l", "r")}
    score = F.call_function("div", exact["count"] * exact["count"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    scored = cuts.withColumn("score", score).groupBy("lang", "text", "count").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("count"), "text")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where(F.size("phrase") == 0).select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), F.col("count").alias("a"),
        "least.l", "least.r", "n", "least.score")
