"""Recorded exchange responses as a stream: finished candles, silent coins, and candles lost on the way.

Each job commits every micro-batch once, together with what it needs for the
next one, so a stream that stops goes on from there without a loss or a
repeat.  Responses arrive in the order in which they were received; within a
micro-batch any order will do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack import session
from candlestack.functions import klines as K
from candlestack.functions import times
from candlestack.operators.tidy import flatten_snapshots
from candlestack.streaming.epochs import EpochTable

#: The span in seconds that one fetch of the newest candles covers.
FETCH_SPAN_SECONDS = 24 * 3600
CANDLE = ["coin_slug", "open_time_utc"]
UNDECODED, LAST = "undecoded", "last"


def together(latest: DataFrame, ranges: DataFrame) -> DataFrame:
    """Responses with the latest candles and those from a start time on, ``origin`` 0 and 1, as one table or stream."""
    shared = ["payload_id", "coin_slug", "http_status", "received_at", "body"]
    return latest.select(F.lit(0).alias("origin"), *shared).unionByName(ranges.select(F.lit(1).alias("origin"), *shared))


def _decoded(responses: DataFrame) -> DataFrame:
    parsed = K.with_klines(responses.where(F.col("http_status") == 200))
    return parsed.withColumn("problem", K.body_problem(F.col("_klines")))


def _finished(responses: DataFrame) -> DataFrame:
    """Every kline that had closed when its response was received, parsed as ``_candle``, with its ``_arrival``."""
    rows = _decoded(responses).where("problem is null").select(
        "coin_slug", "received_at", "origin", "payload_id", F.posexplode("_klines").alias("_position", "_kline"))
    received = F.unix_micros(F.col("received_at").cast("timestamp"))
    return rows.withColumn("_candle", K.kline_struct(F.col("_kline"))).where(F.col("_candle.close_time") < received / 1000).select(
        "coin_slug", "_kline", "_candle", F.struct("received_at", "origin", "payload_id", "_position").alias("_arrival"))


def first_finished(responses: DataFrame) -> DataFrame:
    """Per coin and open time, the candle of the first response received after its close."""
    candle = F.col("_candle")
    values = F.struct(times.epoch_ms_to_ntz(candle["close_time"]).alias("close_time_utc"), *[
        candle[c].alias(c) for c in ("open_price", "high_price", "low_price", "close_price", "volume",
                                     "quote_asset_volume", "number_of_trades")])
    return _finished(responses).groupBy("coin_slug", times.epoch_ms_to_ntz(candle["open_time"]).alias("open_time_utc")).agg(
        F.min_by(values, "_arrival").alias("v")).select(*CANDLE, "v.*")


def served_candles(responses: DataFrame) -> DataFrame:
    """The same candles as the exchange wrote them, for the ``candles`` transport: ``coin_slug, open_time, kline``."""
    slots = F.transform("_kline", lambda v: F.when(v.startswith("q"), F.concat(F.lit('"'), F.substr(v, F.lit(2)), F.lit('"'))).otherwise(v))
    text = F.concat(F.lit("["), F.array_join(slots, ","), F.lit("]"))
    return _finished(responses).groupBy("coin_slug", F.col("_candle.open_time").alias("open_time")).agg(
        F.min_by(text, "_arrival").alias("kline"))


def deliver(batch: DataFrame, epoch: int, table: EpochTable) -> None:
    """Commit the finished candles that no earlier micro-batch delivered, and the responses that don't decode."""
    if table.committed(epoch):
        return
    found = session.materialize(first_finished(batch))
    first, last = found.agg(F.min("open_time_utc"), F.max("open_time_utc")).first()
    if first is not None:  # the scan of delivered candles skips files and row groups of other times
        near = F.col("open_time_utc").between(times.ntz_literal(first), times.ntz_literal(last))
        found = found.join(table.read().where(near).select(*CANDLE), CANDLE, "left_anti")
    undecoded = _decoded(batch).where("problem is not null").select("origin", "payload_id", "coin_slug", "received_at", "problem")
    table.commit(epoch, found, side={UNDECODED: undecoded})


def raise_alarms(batch: DataFrame, epoch: int, table: EpochTable, limit_seconds: int = FETCH_SPAN_SECONDS) -> None:
    """Commit an alarm for each coin silent for longer than the limit, and again with its end once the coin answers.

    What a micro-batch leaves behind is one time per coin, and the latest time
    of any response under a null coin.
    """
    if table.committed(epoch):
        return
    before = table.latest_side(LAST, batch.select("coin_slug", "received_at").schema)
    answers = _decoded(batch).where("problem is null").select("coin_slug", "received_at")
    heard = session.materialize(before.unionByName(answers).unionByName(
        batch.groupBy().agg(F.max("received_at").alias("received_at")).select(F.lit(None).cast("string").alias("coin_slug"), "received_at")
    ).where("received_at is not null").distinct())
    now = heard.agg(F.max("received_at")).first()[0]
    coins = heard.where("coin_slug is not null")
    following = F.lead("received_at").over(Window.partitionBy("coin_slug").orderBy("received_at"))
    raised = F.col("last_received") + F.make_dt_interval(secs=F.lit(limit_seconds))
    silent = coins.select("coin_slug", F.col("received_at").alias("last_received"), following.alias("cleared_at")).withColumn(
        "raised_at", raised).where(F.coalesce(F.col("cleared_at"), _time(now)) > F.col("raised_at"))
    table.commit(epoch, silent.select("coin_slug", "last_received", "raised_at", "cleared_at"),
                 side={LAST: heard.groupBy("coin_slug").agg(F.max("received_at").alias("received_at"))})


def _time(moment) -> Column:
    return F.lit(None).cast("timestamp_ntz") if moment is None else times.ntz_literal(moment)


def alarms(table: EpochTable) -> DataFrame:
    """One row per silence, with its end if it has one."""
    return table.read().groupBy("coin_slug", "last_received", "raised_at").agg(F.max("cleared_at").alias("cleared_at"))


def sightings(responses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Candles as fetched and as landed, one row for each time that a response or a document holds one."""
    fetched = _decoded(responses).where("problem is null").select(
        F.col("coin_slug").alias("coin_id"), F.explode("_klines").alias("_kline"), F.col("received_at").alias("fetched_at")).select(
        "coin_id", K.kline_struct(F.col("_kline"))["open_time"].alias("open_time"), "fetched_at",
        F.lit(None).cast("timestamp_ntz").alias("landed_at"))
    landed = flatten_snapshots(snapshots, carry=("landed_at",)).where("coin_id is not null and open_time is not null").select(
        "coin_id", "open_time", F.lit(None).cast("timestamp_ntz").alias("fetched_at"), "landed_at")
    return fetched.unionByName(landed)


def earliest(rows: DataFrame) -> DataFrame:
    """Per candle, when it was first fetched and first landed."""
    return rows.groupBy("coin_id", "open_time").agg(F.min("fetched_at").alias("fetched_at"), F.min("landed_at").alias("landed_at"))


def lost(rows: DataFrame, bound_seconds: int = FETCH_SPAN_SECONDS, now: Column | None = None) -> DataFrame:
    """Candles whose other side is missing, or came later than the bound.

    While the streams run, ``now`` holds back a missing side until the bound
    has passed.  Without it the input has ended.
    """
    span = F.make_dt_interval(secs=F.lit(bound_seconds))
    fetched, landed = F.col("fetched_at"), F.col("landed_at")

    def late(time: Column, other: Column) -> Column:
        """Nothing on this side within the bound after ``other``."""
        overdue = F.lit(True) if now is None else other + span < now
        return other.isNotNull() & F.when(time.isNull(), overdue).otherwise(time > other + span)
    status = F.when(late(landed, fetched), "not_landed").when(late(fetched, landed), "not_fetched")
    return earliest(rows).select("coin_id", "open_time", status.alias("status"), "fetched_at", "landed_at").where("status is not null")
