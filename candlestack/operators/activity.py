"""Trading activity at every level at once, and active coins over any range of days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack import schemas
from candlestack.operators.batches import with_open_instant

#: HyperLogLog sketches of 2 to this power registers are 1.6% off in two of three cases.
SKETCH_BITS = 12


def activity_levels(fact: DataFrame) -> DataFrame:
    """Candles, coins, volume and trades by coin, by currency and for all, each by day, by week and in total.

    The candles are summed up per coin and day first; the nine levels are made of
    these sums.  ``who`` and ``period`` tell the levels apart, so a null key
    there is one of the data.
    """
    day = F.col("open_time_utc").cast("date")
    daily = fact.groupBy("currency_key", "coin_key", day.alias("day")).agg(
        F.count("*").alias("candles"), F.sum("quote_asset_volume").alias("volume"), F.sum("number_of_trades").alias("trades"))
    daily = daily.withColumns({"week": F.trunc("day", "week"), "coin": F.col("coin_key")})
    who = [["currency_key", "coin_key"], ["currency_key"], []]
    levels = [[F.col(c) for c in w + p] for w in who for p in (["day"], ["week"], [])]
    found = daily.groupingSets(levels, "currency_key", "coin_key", "day", "week").agg(
        F.when(F.grouping("coin_key") == 0, "coin").when(F.grouping("currency_key") == 0, "currency").otherwise("all").alias("who"),
        F.when(F.grouping("day") == 0, "day").when(F.grouping("week") == 0, "week").otherwise("total").alias("period"),
        F.sum("candles").alias("candles"), F.count_distinct("coin").alias("coins"),
        F.sum("volume").cast(schemas.MONEY).alias("quote_volume"), F.sum("trades").alias("trades"))
    return found.select("who", "period", "currency_key", "coin_key", F.coalesce("day", "week").alias("period_start"),
                        "candles", "coins", "quote_volume", "trades")


def daily_coins(tidy: DataFrame) -> DataFrame:
    """One mergeable summary per day of the coins with a candle opening then: ``day, coins``."""
    opened = with_open_instant(tidy).where("coin_id is not null and _open is not null")
    return opened.groupBy(F.col("_open").cast("date").alias("day")).agg(F.hll_sketch_agg("coin_id", SKETCH_BITS).alias("coins"))


def active_coins(summaries: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """About how many coins were active in the days up to each day of the summaries: ``day, span_days, coins``.

    Reads the summaries alone.  Every one goes to the spans it belongs to, at
    most one for each day of the longest span.
    """
    span = F.explode(F.array(*map(F.lit, spans))).alias("span_days")
    reached = summaries.select("day", "coins", span).select(
        F.explode(F.sequence("day", F.date_add("day", F.col("span_days") - 1))).alias("day"), "span_days", "coins")
    return reached.join(summaries.select("day"), "day", "left_semi").groupBy("day", "span_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("coins")).alias("coins"))
