"""Volume forecasts for the coming hour, learned from earlier candles.

The model is a linear one over logarithms: of the volume an hour before, of
the average level in the last hours and the last day, and of the volume a day
before.  A series needs no past before the cut: what the model reads of it
are candles before the forecast hour.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.operators.surroundings import HOUR, SERIES, with_surroundings
from candlestack.operators.warehouse import all_present

READ = ["last_hour", "last_hours", "last_day", "day_before"]


def volume_rows(fact: DataFrame) -> DataFrame:
    """Candles with a positive volume whose series also has one an hour earlier, with what the model reads.

    ``fact`` has one row per series and open time.
    """
    rows = fact.where(all_present([*SERIES, "open_time_utc"]) & (F.col("volume") > 0)) \
        .select(*SERIES, "open_time_utc", "volume", F.log(F.col("volume").cast("double")).alias("log_volume"))
    timed = rows.withColumn("_then", F.unix_micros(F.col("open_time_utc").cast("timestamp")))
    past = with_surroundings(timed, -24 * HOUR, -1, _past=F.collect_list(F.struct("_then", "log_volume")))

    def level(oldest: int, newest: int):
        """The mean logarithm over the candles that opened so many hours before."""
        part = F.transform(F.filter("_past", lambda c: (F.col("_then") - c["_then"]).between(newest * HOUR, oldest * HOUR)),
                           lambda c: c["log_volume"])
        total = F.aggregate(part, F.lit(0.0), lambda s, x: s + x)
        return F.when(F.size(part) > 0, total / F.size(part))
    past = past.withColumn("last_hour", level(1, 1)).where("last_hour is not null")
    return past.select(*SERIES, "open_time_utc", "volume", "log_volume", "last_hour", level(6, 1).alias("last_hours"),
                       level(24, 1).alias("last_day"), F.coalesce(level(24, 24), level(24, 1)).alias("day_before"))


def cut(fact: DataFrame, days: int = 7):
    """The time ``days`` before the newest candle with a positive volume; null for none."""
    rows = fact.where(all_present([*SERIES, "open_time_utc"]) & (F.col("volume") > 0))
    return rows.agg((F.max("open_time_utc") - F.make_dt_interval(F.lit(days))).alias("cut")).first()["cut"]


def fit(rows: DataFrame) -> LinearRegressionModel | None:
    """The model learned from ``volume_rows``; none without rows."""
    if rows.isEmpty():
        return None
    return LinearRegression(featuresCol="read", labelCol="log_volume", regParam=1e-6).fit(_assembled(rows))


def predict(rows: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Forecasts for ``volume_rows``; without a model the volume of the hour before."""
    guess = F.col("last_hour")
    if model is not None:
        guess = F.lit(float(model.intercept))
        for name, weight in zip(READ, model.coefficients):
            guess = guess + F.col(name) * F.lit(float(weight))
    return rows.select(*SERIES, "open_time_utc", F.col("volume").alias("actual_volume"), F.exp(guess).alias("predicted_volume"),
                       "last_hour")


def errors(forecasts: DataFrame) -> DataFrame:
    """The mean absolute error in logarithms, of the forecasts and of repeating the volume of the hour before."""
    actual = F.log(F.col("actual_volume").cast("double"))
    return forecasts.agg(F.count("*").alias("forecasts"), F.avg(F.abs(F.log("predicted_volume") - actual)).alias("error"),
                         F.avg(F.abs(F.col("last_hour") - actual)).alias("error_of_last_hour"))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=READ, outputCol="read").transform(rows)
