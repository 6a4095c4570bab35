"""Word and shingle expressions shared by the corpus operators.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack import session

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[ \t\n\x0B\f\r]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a lambda would otherwise be evaluated again for
    every element the lambda visits.
    """
    return F.get(F.transform(F.array(value), body), 0)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_RUN))


def word_count(text: Column) -> Column:
    """The number of words as a long, without building the words."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.lit(0)).otherwise(F.regexp_count(bare, F.lit(SPACE_RUN)) + 1).cast("long")


def ascii_lower(text: Column) -> Column:
    """``text`` with the letters A to Z in lower case and all else as it is."""
    # The general function is much faster, and the same where all letters are A to Z.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def window_hashes(tokens: Column, length: int) -> Column:
    """One 64-bit hash for every run of ``length`` neighbouring words, repeats included.

    A shorter text is one run of all its words; no words give no run.  Long
    runs are hashed from the hashes of their halves, so that each word is
    read once.
    """
    def joined(left: Column, right: Column, offset: int) -> Column:
        return F.zip_with(left, F.slice(right, offset + 1, F.size(right)), lambda x, y: F.xxhash64(x, y))

    def runs(single: Column, n: int) -> Column:
        if n == 1:
            return single
        if n % 2:
            return let(runs(single, n - 1), lambda a: joined(a, single, n - 1))
        return let(runs(single, n // 2), lambda a: joined(a, a, n // 2))

    whole = let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda single: F.slice(
        runs(single, length), 1, F.greatest(F.size(single) - (length - 1), F.lit(0))))
    return (F.when(F.size(tokens) == 0, F.array().cast("array<bigint>"))
            .when(F.size(tokens) < length, F.array(F.xxhash64(tokens))).otherwise(whole))


def shingle_hashes(tokens: Column, length: int) -> Column:
    """The XXH64 hash (seed 42) of every run of ``length`` words joined by spaces, repeats included.

    A shorter text is one run of all its words; no words give no run.
    """
    def hashed(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - length, F.lit(0))),
                           lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(w, i + k) for k in range(length)])))
    return F.when(F.size(tokens) == 0, F.array().cast("array<bigint>")).otherwise(let(tokens, hashed))


def small_batches(spark: SparkSession, rows: int = 256) -> None:
    """Prepare Python workers for documents, which can be very long: at most ``rows`` at a time.

    Workers also look for this package where the calling process has it.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Used where several jobs read an intermediate result: it is computed once
    and outlives any executor.
    """
    path = session.fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
