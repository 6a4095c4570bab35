"""Filling the holes of a paused extractor from requests that name a start time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack import schemas, session
from candlestack.functions import klines as K
from candlestack.functions import labels as L
from candlestack.functions import times
from candlestack.operators import analytics as A
from candlestack.operators import requests as R
from candlestack.operators.sizing import broadcast_if_small
from candlestack.sources import csv, snapshots, tables

REQUEST = [*R.REQUEST, "start_time"]


def opened(tidy: DataFrame) -> DataFrame:
    """Coin and open instant of every tidy row priced in the recorded currency."""
    rows = tidy.where((F.col("vs_currency") == L.RECORDED_CURRENCY) & F.col("coin_id").isNotNull())
    return rows.select("coin_id", times.candle_instant(F.col("open_time")).alias("opened")).where("opened is not null")


def answers(payloads: DataFrame, succeeded: DataFrame, pairs: DataFrame, present: DataFrame) -> DataFrame:
    """Tidy rows for the missing hours that the ``succeeded`` requests hold, one for each, and ``opened``.

    An hour is missing if it lies between the first and last of a coin's
    ``present`` open times and is none of them.  The latest run's answer
    wins, then that of the latest start time, then the last kline in the body.
    """
    winners = L.resolve_pairs(succeeded.select("payload_id", *REQUEST), pairs)
    found = payloads.select("payload_id", "body").join(winners, "payload_id").select(
        *REQUEST, "pair", F.posexplode(K.parse_body(F.col("body"))).alias("_pos", "_kl"))
    found = found.withColumn("opened", times.epoch_ms_to_ntz(K.kline_struct(F.col("_kl"))["open_time"]))
    spans = present.groupBy("coin_id").agg(F.min("opened").alias("_first"), F.max("opened").alias("_last"))
    whole = F.col("opened") == F.date_trunc("HOUR", "opened").cast("timestamp_ntz")
    inside = found.join(broadcast_if_small(session.materialize(spans)), F.col("coin_slug") == F.col("coin_id")).where(
        whole & F.col("opened").between(F.col("_first"), F.col("_last")))
    newest = session.materialize(inside.groupBy("coin_slug", "opened").agg(
        F.max_by(F.struct("run_stamp", "pair", "_kl"), F.struct("run_stamp", "start_time", "_pos")).alias("_w")))
    # The table of all batches is scanned for the answered hours, not shuffled.
    asked = broadcast_if_small(newest.select(F.col("coin_slug").alias("coin_id"), "opened"))
    held = present.join(asked, ["coin_id", "opened"], "left_semi").distinct().withColumnRenamed("coin_id", "coin_slug")
    missing = newest.join(held, ["coin_slug", "opened"], "left_anti")
    return R.tidy_rows(missing.select("coin_slug", "opened", "_w.*"), carry=("opened",))


def refill(spark: SparkSession, tidy: DataFrame, payloads: DataFrame, pairs: DataFrame, out: str) -> DataFrame:
    """Write the rows that fill holes of ``tidy`` as one new batch under ``out``, and return them.

    Beside ``batches`` there are ``snapshots`` (a document per succeeded
    request), ``failures`` (with reasons) and ``still_missing`` (runs of hours).
    """
    outcomes = session.materialize(R.request_outcomes(payloads, REQUEST))
    succeeded = outcomes.where("ok")
    snapshots.write_snapshots(R.documents(payloads, succeeded, pairs, request=REQUEST), f"{out}/snapshots")
    R.failures(outcomes, REQUEST).write.parquet(f"{out}/failures")
    present = opened(tidy)
    rows = session.materialize(answers(payloads, succeeded, pairs, present))
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    csv.write_batches(rows.withColumn(csv.BATCH, F.lit(f"market_tidy_refill_{stamp}.csv")), f"{out}/batches")
    filled = present.union(rows.select("coin_id", "opened"))
    A.hour_gaps(A.hour_grid(filled, ["coin_id"], "opened"), ["coin_id"], "opened").write.parquet(f"{out}/still_missing")
    return csv.read_batches(spark, f"{out}/batches").select(*schemas.TIDY_NAMES)


def refill_missing_candles(spark: SparkSession, root: str) -> DataFrame:
    """A new tidy batch with the candles that recorded requests hold for hours missing from all batches."""
    session.prepare(spark)
    tidy, payloads, pairs = (tables.read(spark, root, t) for t in ("tidy_batches", "kline_range_payloads", "coin_pairs"))
    return refill(spark, tidy, payloads, pairs, session.fresh_folder(spark, "refill"))
