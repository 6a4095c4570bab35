"""Streams of landed snapshot documents: the current candle table and latest closes.

Documents arrive in (landed_at, snapshot_id) order.  The last-arriving
document carrying a candle wins, even over a newer extraction, and nulls
overwrite.  Both jobs reduce each micro-batch to one row per key, and readers
of the table take the newest row per key, so the stream keeps no state that
grows with the candles seen.  A restart resumes from the checkpoint and
commits each micro-batch once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack import schemas
from candlestack.operators.tidy import flatten_snapshots
from candlestack.streaming.epochs import EpochTable

CANDLE_KEY = ["coin_id", "vs_currency", "open_time"]
CANDLE_VALUES = ["close_time", *schemas.MEASURES, "number_of_trades"]


def _arrival() -> F.Column:
    """Arrival order of a candle row: landing time, document id, then position in the document."""
    return F.struct("landed_at", "snapshot_id", "position")


def candle_rows(docs: DataFrame) -> DataFrame:
    rows = flatten_snapshots(docs, carry=("landed_at",))
    return rows.where(F.col("coin_id").isNotNull() & F.col("vs_currency").isNotNull()
                      & F.col("open_time").isNotNull())


def candle_updates(docs: DataFrame) -> DataFrame:
    """Per candle, the values of the last arrival among ``docs``."""
    return candle_rows(docs).groupBy(*CANDLE_KEY).agg(
        F.max_by(F.struct(*CANDLE_VALUES), _arrival()).alias("v"),
        F.max(_arrival()).alias("arrival"))


def latest_close_updates(docs: DataFrame) -> DataFrame:
    """Per (coin, currency), the last arrival of its newest candle among ``docs``."""
    order = F.struct("open_time", "landed_at", "snapshot_id", "position")
    return candle_rows(docs).groupBy("coin_id", "vs_currency").agg(
        F.max_by(F.struct("open_time", "close_time", "close_price"), order).alias("v"),
        F.max(order).alias("arrival"))


def run_to_table(docs: DataFrame, updates: Callable[[DataFrame], DataFrame], table_root: str, checkpoint: str,
                 available_now: bool = True, processing_time: str = "1 minute"):
    """Commit the ``updates`` of every micro-batch of ``docs`` once to a table under ``table_root``."""
    table = EpochTable(docs.sparkSession, table_root, updates(docs).schema).for_stream(checkpoint)

    def write(batch: DataFrame, epoch: int) -> None:
        table.commit(epoch, updates(batch))

    writer = docs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(), table


def newest_updates(rows: DataFrame, key: list[str]) -> DataFrame:
    """Of the update rows, the newest per key (same layout as the rows)."""
    return rows.groupBy(*key).agg(F.max_by(F.struct("v", "arrival"), "arrival").alias("w")) \
        .select(*key, "w.v", "w.arrival")


def newest_per_key(table: EpochTable, key: list[str]) -> DataFrame:
    """Collapse the committed updates to the newest row per key, values flattened."""
    return newest_updates(table.read(), key).select(*key, "v.*")


def compact(table: EpochTable, key: list[str]) -> int:
    """Fold the committed updates into one base holding the newest row per key."""
    return table.compact(lambda rows: newest_updates(rows, key))

