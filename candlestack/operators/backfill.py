"""Backfill of old tidy batches: epoch and compact-stamp times to ISO text.

Older batches hold epoch milliseconds in ``open_time``/``close_time`` and
the compact run stamp in ``extracted_at_utc``.  Each batch converts on its
own.  Open and close times convert only if every value of the batch is
epoch digits, ISO text or null; otherwise the batch is left alone and
reported.  The stamp column converts all-or-nothing per batch, and ISO
values pass unchanged, so converting twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack import schemas, session
from candlestack.functions import times
from candlestack.operators.sizing import broadcast_if_small
from candlestack.operators.tidy import stamp_readable, stamp_to_iso

BATCH = "batch_file"


def _time_ok(c):
    return c.isNull() | times.candle_instant(c).isNotNull()


def _time_to_iso(c):
    return F.coalesce(times.ntz_to_iso(times.epoch_text_to_ntz(c)), c)


def batch_plans(tidy: DataFrame) -> DataFrame:
    """Per batch: whether its times convert and whether its stamps do."""
    stamp = F.col("extracted_at_utc")
    return tidy.groupBy(BATCH).agg(
        F.bool_and(_time_ok(F.col("open_time")) & _time_ok(F.col("close_time"))).alias("convertible"),
        F.bool_and(stamp.isNull() | stamp_readable(stamp, iso_too=True)).alias("stamps_convert"))


def backfill(tidy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Converted rows of every convertible batch, and the batches left unconverted."""
    plans = session.materialize(batch_plans(tidy))  # every use would read all batches again
    rows = tidy.join(broadcast_if_small(plans.where("convertible")), BATCH)
    converted = rows.select(
        BATCH,
        stamp_to_iso(F.col("extracted_at_utc"), F.col("stamps_convert")).alias("extracted_at_utc"),
        "coin_id", "symbol", "name", "vs_currency",
        _time_to_iso(F.col("open_time")).alias("open_time"),
        _time_to_iso(F.col("close_time")).alias("close_time"),
        *schemas.MEASURES, "number_of_trades")
    left = plans.where(~F.col("convertible")).select(BATCH, F.lit("unreadable_time_text").alias("reason"))
    return converted, left
