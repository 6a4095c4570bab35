"""Recorded exchange responses as a stream: tidy rows once a run is settled.

A run's outcome is known only when all its requests are settled, and the
stream does not say how many coins a run asks for.  A run is taken as
settled once the stream's event time (``received_at``) has moved
``settle_seconds`` past the run's last response.  Until then its payloads
stay pending, carried from one micro-batch to the next beside the
committed output, so each run is emitted at most once and a restart from
the checkpoint re-runs only uncommitted micro-batches.  At the end of the
input, ``drain`` gives the rows of runs still pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack import schemas
from candlestack.operators import requests as R
from candlestack.operators.sizing import broadcast_if_small
from candlestack.sources import snapshots
from candlestack.streaming.epochs import EpochTable

PENDING = "pending"
SNAPSHOTS = "snapshots"
SETTLE_SECONDS = 3600
EMITTED = "emitted"


def split_settled(payloads: DataFrame, settle_seconds: int = SETTLE_SECONDS,
                  everything: bool = False) -> tuple[DataFrame, DataFrame]:
    """Payloads of settled runs, and of runs still open."""
    if everything:
        return payloads, payloads.where(F.lit(False))
    horizon = payloads.agg(F.max("received_at")).first()[0]
    if horizon is None:
        return payloads, payloads
    last = payloads.groupBy("run_stamp").agg(F.max("received_at").alias("_last"))
    cutoff = F.timestamp_add("SECOND", F.lit(-settle_seconds), F.lit(horizon))
    settled = broadcast_if_small(last.where(F.col("_last") < cutoff).select("run_stamp"))
    return (payloads.join(settled, "run_stamp", "left_semi"),
            payloads.join(settled, "run_stamp", "left_anti"))


def tidy_table(spark, root: str) -> EpochTable:
    return EpochTable(spark, root, schemas.TIDY_SCHEMA)


def process(batch: DataFrame, epoch: int, table: EpochTable, pairs: DataFrame,
            settle_seconds: int = SETTLE_SECONDS) -> None:
    """One micro-batch: add its payloads to the pending ones and emit settled runs.

    The stamps of emitted runs are kept, and payloads that still arrive for
    such a run are left out, so that no run is emitted twice.
    """
    if table.committed(epoch):
        return
    pending = table.latest_side(PENDING, batch.schema)
    emitted = table.read_side(EMITTED, batch.select("run_stamp").schema)
    payloads = pending.unionByName(batch).join(emitted, "run_stamp", "left_anti").select(*batch.columns)
    settled, still_open = split_settled(payloads, settle_seconds)
    table.commit(epoch, R.tidy_from_payloads(settled, pairs),
                 side={PENDING: still_open, SNAPSHOTS: R.snapshot_documents(settled, pairs),
                       EMITTED: settled.select("run_stamp").distinct()})


def run(payload_stream: DataFrame, pairs: DataFrame, table_root: str, checkpoint: str,
        settle_seconds: int = SETTLE_SECONDS, available_now: bool = True):
    table = tidy_table(payload_stream.sparkSession, table_root).for_stream(checkpoint)

    def write(batch: DataFrame, epoch: int) -> None:
        process(batch, epoch, table, pairs, settle_seconds)

    writer = payload_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), table


def drain(table: EpochTable, pairs: DataFrame, payload_schema, landing_root: str) -> DataFrame:
    """Rows the pending runs give once the input has ended; their documents land in ``landing_root``."""
    pending = table.latest_side(PENDING, payload_schema)
    snapshots.write_snapshots(R.snapshot_documents(pending, pairs), landing_root)
    return R.tidy_from_payloads(pending, pairs)
