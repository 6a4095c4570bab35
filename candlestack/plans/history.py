"""Jobs over whole histories: labels, activity, averages, outliers, peers and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack import session
from candlestack.operators import activity, averages, forecast, label_history, peers, surroundings
from candlestack.operators import warehouse as W
from candlestack.sources import tables


def _tidy(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(session.prepare(spark), root, "tidy_batches")


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return W.dedupe_fact(tables.read_warehouse(session.prepare(spark), root).fact_candle)


def coin_label_history(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol and name that the batches give a coin, with the time each was valid."""
    return label_history.ranges(label_history.observed_labels(_tidy(spark, root)))


def candles_with_past_labels(spark: SparkSession, root: str) -> DataFrame:
    """The stored candles with the symbol and name their coin had at their close."""
    coins = tables.read_warehouse(session.prepare(spark), root).dim_coin
    return label_history.with_past_labels(_fact(spark, root), coins, coin_label_history(spark, root))


def activity_levels(spark: SparkSession, root: str) -> DataFrame:
    """Trading activity per coin, per currency and overall, each by day, by week and in total."""
    return activity.activity_levels(_fact(spark, root))


def approx_active_coins(spark: SparkSession, root: str) -> DataFrame:
    """About how many coins were active in the week and the month up to each day, from stored daily summaries."""
    return activity.active_coins(session.saved(activity.daily_coins(_tidy(spark, root)), "daily-coins"))


def exponential_averages(spark: SparkSession, root: str) -> DataFrame:
    """The close price of every series smoothed over 12, 26 and 200 candles."""
    return averages.exponential_averages(_fact(spark, root))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Candles that closed far from the other closes within twelve hours of them."""
    return surroundings.price_outliers(_fact(spark, root), tables.read_warehouse(spark, root).dim_coin)


def closest_coins(spark: SparkSession, root: str) -> DataFrame:
    """The ten coins whose hourly returns move most closely with each coin's."""
    return peers.closest_coins(_fact(spark, root), tables.read_warehouse(spark, root).dim_coin)


def volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of every hourly volume of the last seven days, by a model learned from what came before.

    The model, the forecasts and their error are kept in a new folder under
    the session's work folder.
    """
    fact = _fact(spark, root)
    cut = forecast.cut(fact)
    rows = session.saved(forecast.volume_rows(fact), "volume-rows")
    late = F.col("open_time_utc") > F.lit(cut).cast("timestamp_ntz")
    model = forecast.fit(rows.where(~late))
    folder = session.fresh_folder(spark, "volume-forecast")
    if model is not None:
        model.save(f"{folder}/model")
    forecast.predict(rows.where(late), model).write.parquet(f"{folder}/forecasts")
    found = spark.read.parquet(f"{folder}/forecasts")
    forecast.errors(found).write.parquet(f"{folder}/errors")
    return found.drop("last_hour")
