"""Exponential moving averages of whole series, day by day in parallel.

An average after a candle is a linear function of the one before it, and so
is the average after a whole day.  Each day's function is found by itself;
composing them gives the average that every day starts from, and the days
are then averaged side by side.  Prices are taken relative to the first one
of the series, so a series of equal prices keeps exactly that price.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack import session

SERIES = ["coin_key", "currency_key", "interval_key"]
SPANS = (12, 26, 200)


def _after(average: Column, value: Column, span: int) -> Column:
    return average + 2 / (span + 1) * (value - average)


def exponential_averages(fact: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """``ema_<span>`` of the close price after every candle that has a series, an open time and a close price.

    ``fact`` has one row per series and open time.  Missing hours are skipped.
    """
    needed = [*SERIES, "open_time_utc", "close_price"]
    candles = fact.where(" and ".join(f"{c} is not null" for c in needed)).select(*needed)
    price = F.col("close_price").cast("double")
    firsts = candles.groupBy(*SERIES).agg(F.min_by(price, "open_time_utc").alias("first"))
    days = session.saved(candles.join(firsts, SERIES).groupBy(*SERIES, F.col("open_time_utc").cast("date").alias("day"), "first").agg(
        F.sort_array(F.collect_list(F.struct("open_time_utc", "close_price", (price - F.col("first")).alias("value")))).alias("candles")),
        "price-days")

    # The average after a day that starts from zero; one that starts from x is x * (1 - weight) ** candles higher.
    def from_zero(span: int) -> Column:
        return F.aggregate("candles", F.lit(0.0), lambda average, c: _after(average, c["value"], span)).alias(f"zero_{span}")
    starts = days.select(*SERIES, "day", F.size("candles").alias("n"), *map(from_zero, spans))
    schema = ", ".join([*(f"{c} {fact.schema[c].dataType.simpleString()}" for c in SERIES), "day date", *(f"start_{n} double" for n in spans)])

    def compose(series: pd.DataFrame) -> pd.DataFrame:
        """One row per day in, and what the day starts from out."""
        series = series.sort_values("day")
        for span in spans:
            average, found = 0.0, []
            for n, zero in zip(series["n"], series[f"zero_{span}"]):
                found.append(average)
                average = average * (1 - 2 / (span + 1)) ** n + zero
            series[f"start_{span}"] = found
        return series[[*SERIES, "day", *(f"start_{n}" for n in spans)]]
    carried = starts.groupBy(*SERIES).applyInPandas(compose, schema)

    def step(state: Column, candle: Column) -> Column:
        now = [_after(state[f"a{n}"], candle["value"], n).alias(f"a{n}") for n in spans]
        row = F.struct(candle["open_time_utc"].alias("open_time_utc"), candle["close_price"].alias("close_price"), *now)
        return F.struct(*now, F.array_append(state["rows"], row).alias("rows"))
    row = "struct<open_time_utc:timestamp_ntz,close_price:{},{}>".format(
        fact.schema["close_price"].dataType.simpleString(), ",".join(f"a{n}:double" for n in spans))
    begin = F.struct(*[F.col(f"start_{n}").alias(f"a{n}") for n in spans], F.array().cast(f"array<{row}>").alias("rows"))
    averaged = days.join(carried, [*SERIES, "day"]).select(
        *SERIES, "first", F.inline(F.aggregate("candles", begin, step, lambda s: s["rows"])))
    return averaged.select(*SERIES, "open_time_utc", "close_price", *[(F.col("first") + F.col(f"a{n}")).alias(f"ema_{n}") for n in spans])
