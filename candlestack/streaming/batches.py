"""Tidy batch files as a stream, each micro-batch loaded into the warehouse.

Every micro-batch replays the batches it holds in load order, each one
all-or-nothing, and commits the result as one new warehouse version whose
manifest records the micro-batch under its stream, which is named by its
checkpoint.  A micro-batch already recorded is skipped, so a restart from the
checkpoint loads nothing twice, and a stream with a new checkpoint loads all.  A batch must
arrive whole, in one file or one write, as the CSV sink lands it: rows of one
batch split over two micro-batches would load as two batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlestack.plans import warehouse_load as WL
from candlestack.sources.warehouse_store import WarehouseStore


def load_micro_batch(batch: DataFrame, epoch: int, store: WarehouseStore, stream: str = "") -> None:
    _, wh, manifest = store.current()
    streams = manifest.get("streams", {})
    if streams.get(stream, -1) >= epoch or batch.limit(1).count() == 0:
        return
    result = WL.replay_batches(wh, batch, dedupe=not manifest.get("key_enforced", False))
    enforced = result.loaded or manifest.get("key_enforced", False)
    store.commit(result.warehouse, {"streams": {**streams, stream: epoch}, "key_enforced": enforced},
                 extra={"batch_failures": result.failures}, touched_dates=result.touched_dates, touched_fact=result.touched_fact)


def run(tidy_stream: DataFrame, store: WarehouseStore, checkpoint: str, available_now: bool = True):
    def write(batch: DataFrame, epoch: int) -> None:
        load_micro_batch(batch, epoch, store, checkpoint)

    writer = tidy_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
