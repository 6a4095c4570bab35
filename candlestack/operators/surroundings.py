"""Candles seen beside those that opened shortly before and after them.

A series is cut into blocks of time.  Candles near a block's edge are also
given to the block beyond it, so that every candle meets all its neighbours
in its own block and no task orders a whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.operators.sizing import broadcast_if_small
from candlestack.operators.warehouse import all_present

SERIES = ["coin_key", "currency_key", "interval_key"]
HOUR = 3_600_000_000
BLOCK = 32 * 24 * HOUR
# Wide enough for prices below 10^25, and narrow enough that sums of a few of them stay exact.
PRICE = "decimal(33,8)"


def with_surroundings(candles: DataFrame, before: int, after: int, **values: Column) -> DataFrame:
    """``candles`` with aggregates over the candles of their series that open near them.

    ``before`` and ``after`` say how many microseconds after a candle the
    others may open at the earliest and at the latest.  ``values`` are
    aggregates by name.  Every row needs a whole series key and an open time.
    """
    at = F.unix_micros(F.col("open_time_utc").cast("timestamp"))
    block = F.floor(F.col("_at") / BLOCK)
    # A candle serves the blocks of all candles that look at it.
    seen_from = F.sequence(F.floor((F.col("_at") - after) / BLOCK), F.floor((F.col("_at") - before) / BLOCK))
    spread = candles.withColumn("_at", at).withColumn("_block", F.explode(F.array_union(seen_from, F.array(block))))
    near = Window.partitionBy(*SERIES, "_block").orderBy("_at").rangeBetween(before, after)
    found = spread.select("*", *[value.over(near).alias(name) for name, value in values.items()])
    return found.where(F.col("_block") == block).drop("_at", "_block")


def _middle_sum(ordered: Column) -> Column:
    """Twice the median of a sorted array: the sum of its two middle values, or of the middle one with itself."""
    size = F.size(ordered)
    return F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))


def price_outliers(fact: DataFrame, coins: DataFrame, hours: int = 12, tolerance: int = 5) -> DataFrame:
    """Candles that closed far from the median close of the ``hours`` before and after them.

    Far is more than ``tolerance`` times the median distance from that
    median.  Medians are kept as sums of their two middle values, so all
    comparisons are exact.  ``fact`` has one row per series and open time.
    """
    rows = fact.where(all_present([*SERIES, "open_time_utc", "close_price"])) \
        .select(*SERIES, "open_time_utc", "close_price", F.col("close_price").cast(PRICE).alias("_price"))
    near = with_surroundings(rows, -hours * HOUR, hours * HOUR, _near=F.collect_list("_price"))
    near = near.withColumn("_median2", _middle_sum(F.array_sort("_near")))
    near = near.withColumn("_far2", F.array_sort(F.transform("_near", lambda p: F.abs(p + p - F.col("_median2"))))) \
        .withColumn("_spread4", _middle_sum(F.col("_far2")))
    own = F.abs(F.col("_price") + F.col("_price") - F.col("_median2"))
    far = near.where(own * F.lit(2) > F.col("_spread4") * F.lit(tolerance))
    return far.join(broadcast_if_small(coins.select("coin_key", "coin_code")), "coin_key", "left").select(
        *SERIES, "open_time_utc", "coin_code", "close_price",
        (F.col("_median2").cast("double") / 2).alias("median_price"), (F.col("_spread4").cast("double") / 4).alias("spread"))
