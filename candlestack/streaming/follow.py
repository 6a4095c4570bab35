"""The warehouse kept current from the exchange: every finished candle is loaded as soon as it is delivered.

A micro-batch is first committed to the table of delivered candles, then to
the warehouse as one version, which records that it holds this micro-batch.
A stream that stops in between goes on with the half that is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack import schemas, session
from candlestack.functions import labels as L
from candlestack.operators import staging
from candlestack.plans import warehouse_load as WL
from candlestack.sources.warehouse_store import WarehouseStore
from candlestack.streaming import responses
from candlestack.streaming.epochs import EpochTable

QUARANTINE = "quarantine"


def _reason() -> Column:
    """Why the warehouse can't hold a delivered candle; null if it can."""
    bad_measure = F.lit(False)
    for m in schemas.MEASURES:
        bad_measure = bad_measure | staging.measure_rejected(F.col(m))
    return F.when(bad_measure, "bad_measure").when(F.coalesce(staging.trade_overflow(F.col("number_of_trades")), F.lit(False)),
                                                   "trade_overflow")


def as_batch(candles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Delivered candles as typed rows of a batch, with the labels of their coins."""
    return L.resolve_pairs(candles, pairs).select(
        F.col("coin_slug").alias("coin_id"), L.coin_symbol(F.col("pair")).alias("symbol"),
        L.coin_name(F.col("coin_slug")).alias("name"), F.lit(L.RECORDED_CURRENCY).alias("vs_currency"),
        F.col("open_time_utc").alias("open_time"), F.col("close_time_utc").alias("close_time"),
        *[F.col(m).cast(schemas.MONEY).alias(m) for m in schemas.MEASURES], "number_of_trades")


def load_finished(batch: DataFrame, epoch: int, delivered: EpochTable, store: WarehouseStore, pairs: DataFrame,
                  stream: str = "") -> None:
    """Deliver the finished candles of a micro-batch and load them into the warehouse, each step once."""
    responses.deliver(batch, epoch, delivered)
    _, wh, manifest = store.current()
    covered = manifest.get("streams", {})
    if covered.get(stream, -1) >= epoch:
        return
    candles = delivered.read_epoch(epoch).withColumn("reason", _reason())
    rows = session.materialize(as_batch(candles.where("reason is null"), pairs))
    result = WL.load_typed(wh, rows, rows, dedupe=not manifest.get("key_enforced", False))
    store.commit(result.warehouse, {"streams": {**covered, stream: epoch}, "key_enforced": True,
                                    "inserts": result.inserts, "updates": result.updates},
                 extra={QUARANTINE: candles.where("reason is not null")}, touched_dates=result.touched_dates, touched_fact=result.touched_fact)
