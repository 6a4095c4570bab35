"""Reports over tidy batches: which batch loads next, coverage, revisions.

A tidy batch is the rows of one CSV file written by one run, identified by
``batch_file`` and ordered for loading by ``batch_modified_at`` then name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack import schemas
from candlestack.functions import times
from candlestack.functions.aggregates import count_where

BATCH = "batch_file"


def load_order():
    """A batch's place in load order: modification time, then name."""
    return F.struct("batch_modified_at", "batch_file")
#: The most rows of tidy batches that one task sorts at a time, on average.
ROWS_A_TASK = 250_000
VERSION_COLS = [*schemas.MEASURES, "number_of_trades"]


class NoBatchError(RuntimeError):
    """There is no finished batch to load."""


def newest_batch_name(tidy: DataFrame) -> tuple[str, object]:
    """The most recently modified batch (ties: greater name) and its time.

    One aggregate over two columns; fails when there is no batch.
    """
    row = tidy.agg(F.max(load_order()).alias("m")).first()
    if row is None or row["m"] is None:
        raise NoBatchError("no tidy batch to load")
    return row["m"]["batch_file"], row["m"]["batch_modified_at"]


def newest_batch(tidy: DataFrame) -> DataFrame:
    """The rows of the newest batch; the name filter reaches the Parquet scan."""
    name, _ = newest_batch_name(tidy)
    return tidy.where(F.col(BATCH) == F.lit(name))


def latest_batch(tidy: DataFrame) -> DataFrame:
    """One row: the newest batch's name, modification time and row count."""
    name, modified = newest_batch_name(tidy)
    rows = tidy.where(F.col(BATCH) == F.lit(name))
    return rows.groupBy(BATCH).agg(
        F.max("batch_modified_at").alias("batch_modified_at"),
        F.count("*").alias("row_count")).select(BATCH, "batch_modified_at", "row_count")


def with_open_instant(tidy: DataFrame) -> DataFrame:
    return tidy.withColumn("_open", times.candle_instant(F.col("open_time")))


def distinct_candle_times(tidy: DataFrame) -> DataFrame:
    """Every distinct readable open or close instant (the time dimension's members)."""
    both = tidy.select(F.explode(F.array(times.candle_instant(F.col("open_time")),
                                         times.candle_instant(F.col("close_time")))).alias("ts_utc"))
    return both.where(F.col("ts_utc").isNotNull()).distinct()


def calendar_parts(tidy: DataFrame) -> DataFrame:
    return distinct_candle_times(tidy).select(*times.calendar_columns("ts_utc", with_key=False))


def time_keys(tidy: DataFrame) -> DataFrame:
    return distinct_candle_times(tidy).select("ts_utc", times.time_key("ts_utc").alias("time_id"))


def distinct_currencies(tidy: DataFrame) -> DataFrame:
    return tidy.where(F.col("vs_currency").isNotNull()).groupBy(
        F.col("vs_currency").alias("currency_code")).agg(F.count("*").alias("rows"))


def distinct_coin_members(tidy: DataFrame) -> DataFrame:
    """Distinct (coin, symbol, name) labels and how many labels each coin has."""
    members = tidy.where(F.col("coin_id").isNotNull()).select("coin_id", "symbol", "name").distinct()
    counts = members.groupBy("coin_id").agg(F.count("*").alias("label_count"))
    return members.join(counts, "coin_id").select("coin_id", "symbol", "name", "label_count")


def coin_coverage(tidy: DataFrame) -> DataFrame:
    """Per coin: span and count of open hours, batches naming it and rows."""
    rows = with_open_instant(tidy.where(F.col("coin_id").isNotNull()))
    return rows.groupBy("coin_id").agg(
        F.min("_open").alias("first_open"),
        F.max("_open").alias("last_open"),
        F.count_distinct("_open").alias("hours"),
        F.count_distinct(BATCH).alias("batches"),
        F.count("*").alias("rows"))


def _candles_with_versions(tidy: DataFrame) -> DataFrame:
    rows = with_open_instant(tidy)
    return rows.where(F.col("coin_id").isNotNull() & F.col("vs_currency").isNotNull()
                      & F.col("_open").isNotNull()) \
        .select(BATCH, "batch_modified_at", "coin_id", "vs_currency",
                F.col("_open").alias("open_time"), F.struct(*VERSION_COLS).alias("version"))


CANDLE = ["coin_id", "vs_currency", "open_time"]


def candle_revisions(tidy: DataFrame) -> DataFrame:
    """Candles seen with two or more distinct value tuples across batches.

    Both distinct counts combine map-side, keyed by candle and the counted
    value, so a candle repeated by many batches is never gathered in one
    place.
    """
    rows = _candles_with_versions(tidy)
    per_candle = rows.groupBy(*CANDLE).agg(
        F.count_distinct("version").alias("versions"),
        F.count_distinct(BATCH).alias("batches"),
        F.min("batch_modified_at").alias("first_modified"),
        F.max("batch_modified_at").alias("last_modified"))
    return per_candle.where(F.col("versions") >= 2)


def batch_overlap_report(tidy: DataFrame) -> DataFrame:
    """Per batch in load order: candles new, repeated unchanged, or revised.

    A candle is new in the first batch naming it; later it is the same if
    every version the batch gives was held by an earlier batch, else
    revised.  All rows of a candle meet in one place, after one shuffle; they
    are as many as the batches that name it.  The number of tasks grows with
    the batches, so that what one of them sorts does not.
    """
    tasks = max(tidy.sparkSession.sparkContext.defaultParallelism, tidy.count() // ROWS_A_TASK + 1)
    rows = _candles_with_versions(tidy).select(
        load_order().alias("load_key"), BATCH, *CANDLE, "version").repartition(tasks, *CANDLE)
    earliest = F.min("load_key")
    marked = rows.withColumns({
        "version_first": earliest.over(Window.partitionBy(*CANDLE, "version")),
        "candle_first": earliest.over(Window.partitionBy(*CANDLE))})
    per_batch_candle = marked.groupBy(BATCH, *CANDLE).agg(
        F.bool_or(F.col("candle_first") == F.col("load_key")).alias("is_new"),
        F.bool_or(F.col("version_first") == F.col("load_key")).alias("has_unseen"))
    return per_batch_candle.groupBy(BATCH).agg(
        count_where(F.col("is_new")).alias("new_candles"),
        count_where(~F.col("is_new") & ~F.col("has_unseen")).alias("same_candles"),
        count_where(~F.col("is_new") & F.col("has_unseen")).alias("revised_candles"))


def approx_distinct_coins_per_day(tidy: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct coins per UTC day of the open instant (HyperLogLog++)."""
    rows = with_open_instant(tidy.where(F.col("coin_id").isNotNull()))
    return rows.where(F.col("_open").isNotNull()).groupBy(F.to_date("_open").alias("day")) \
        .agg(F.approx_count_distinct("coin_id", rsd).cast("long").alias("coins"))


def heavy_coins(tidy: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Coins holding at least ``min_share`` of the rows with a coin.

    Counting is one partially-aggregated pass; the per-coin counts (one row
    per coin) are checkpointed so the total and the filter reuse them.
    """
    from candlestack.session import materialize

    counts = materialize(tidy.where(F.col("coin_id").isNotNull()).groupBy("coin_id")
                         .agg(F.count("*").alias("rows")))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    if total == 0:
        return counts.select("coin_id", "rows", F.lit(0.0).alias("share")).limit(0)
    share = F.col("rows") / F.lit(float(total))
    return counts.where(share >= F.lit(min_share)).select("coin_id", "rows", share.alias("share"))
