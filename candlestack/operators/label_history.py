"""Every symbol and name a coin has carried, with the time each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions import times
from candlestack.operators.sizing import broadcast_if_small

SCHEMA = ["coin_id", "symbol", "name", "valid_from", "valid_to"]
SEEN = ["coin_id", "valid_from", "label"]


def observed_labels(tidy: DataFrame) -> DataFrame:
    """The label of each coin at each extraction time: ``coin_id, valid_from, label``.

    Of several at one time, that of the latest batch counts, then the greatest
    text.  Rows without a coin, label or readable time are left out.
    """
    stamp = F.col("extracted_at_utc")
    seen = tidy.where("coin_id is not null and symbol is not null and name is not null").select(
        "coin_id", F.coalesce(times.iso_text_to_ntz(stamp), times.compact_stamp_to_ntz(stamp)).alias("valid_from"),
        F.struct("batch_modified_at", "batch_file", "name", "symbol").alias("label"))
    return newest(seen.where("valid_from is not null"))


def newest(seen: DataFrame) -> DataFrame:
    """One label per coin and time; equal ones are combined before the shuffle, so a hot coin is one row per run."""
    return seen.groupBy("coin_id", "valid_from").agg(F.max("label").alias("label")).select(*SEEN)


def ranges(seen: DataFrame) -> DataFrame:
    """One row per coin and unbroken run of one label, up to the time of the next one."""
    coin = Window.partitionBy("coin_id").orderBy("valid_from")
    label = F.struct("label.symbol", "label.name")
    starts = seen.withColumn("_before", F.lag(label).over(coin)).where(~label.eqNullSafe(F.col("_before")))
    return starts.select("coin_id", "label.symbol", "label.name", "valid_from", F.lead("valid_from").over(coin).alias("valid_to"))


def absorb(seen: DataFrame, history: DataFrame, late: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The observed labels and the history after ``late`` observations, whatever times they have.

    Only the ranges of coins that ``late`` names are made anew.
    """
    coins = broadcast_if_small(late.select("coin_id").distinct())
    merged = newest(seen.join(coins, "coin_id", "left_semi").unionByName(late))
    return (seen.join(coins, "coin_id", "left_anti").unionByName(merged),
            history.join(coins, "coin_id", "left_anti").unionByName(ranges(merged)))


def with_past_labels(fact: DataFrame, coins: DataFrame, history: DataFrame) -> DataFrame:
    """Each candle of a known coin with the label valid at its close, null where there is none.

    A coin's few ranges travel as one row, so a candle stays one row and a hot
    coin meets its ranges in the tasks that hold its candles.
    """
    known = history.groupBy("coin_id").agg(F.sort_array(F.collect_list(F.struct("valid_from", "symbol", "name")), asc=False).alias("_past"))
    labelled = coins.select("coin_key", "coin_code").join(known, F.col("coin_code") == F.col("coin_id"), "left").drop("coin_id")
    label = F.get(F.filter("_past", lambda r: r["valid_from"] <= F.col("close_time_utc")), F.lit(0))
    return fact.join(broadcast_if_small(labelled), "coin_key").withColumn("_label", label).select(
        "candle_id", "coin_code", "open_time_utc", "close_time_utc", "_label.symbol", "_label.name", "_label.valid_from")
