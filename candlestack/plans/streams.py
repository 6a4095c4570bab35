"""Streaming jobs over the input tables, run until the available input is processed.

Each job reads its table as a file stream, keeps its checkpoint and output
in a fresh folder under the shared work folder, and returns the final
result the stream has built.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlestack import session
from candlestack.plans.warehouse import with_codes
from candlestack.sources import klines, tables
from candlestack.sources.warehouse_store import WarehouseStore
from candlestack.streaming import batches as SB
from candlestack.streaming import follow
from candlestack.streaming import payloads as SP
from candlestack.streaming import responses as SR
from candlestack.streaming import snapshots as SS
from candlestack.streaming.epochs import EpochTable

#: The candles that one task asks the exchange for, on average.  Their responses are held in memory together.
CANDLES_A_TASK = 250_000
#: A finished candle as delivered.
FEED = ("coin_slug string, open_time_utc timestamp_ntz, close_time_utc timestamp_ntz, open_price double, high_price double, "
        "low_price double, close_price double, volume double, quote_asset_volume double, number_of_trades bigint")


def stream_snapshots_to_fact(spark: SparkSession, root: str) -> DataFrame:
    """The candle table kept current from snapshot documents, last arrival winning."""
    session.prepare(spark)
    work = session.fresh_folder(spark, "stream-candles")
    docs = tables.stream(spark, root, "raw_snapshots")
    query, table = SS.run_to_table(docs, SS.candle_updates, f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return SS.newest_per_key(table, SS.CANDLE_KEY).select(*SS.CANDLE_KEY, *SS.CANDLE_VALUES)


def streaming_latest_close(spark: SparkSession, root: str) -> DataFrame:
    """Each coin's latest known close, kept from snapshot documents as they arrive."""
    session.prepare(spark)
    work = session.fresh_folder(spark, "stream-latest-close")
    docs = tables.stream(spark, root, "raw_snapshots")
    key = ["coin_id", "vs_currency"]
    query, table = SS.run_to_table(docs, SS.latest_close_updates, f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return SS.newest_per_key(table, key).select(*key, "open_time", "close_time", "close_price")


def stream_payloads_to_tidy(spark: SparkSession, root: str) -> DataFrame:
    """Tidy rows of completed runs, emitted as recorded responses stream in."""
    session.prepare(spark)
    work = session.fresh_folder(spark, "stream-payloads")
    payloads = tables.stream(spark, root, "kline_payloads")
    pairs = tables.read(spark, root, "coin_pairs")
    query, table = SP.run(payloads, pairs, f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return table.read().unionByName(SP.drain(table, pairs, payloads.schema, f"{work}/last-snapshots"))


def stream_batches_into_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The fact, with codes, after loading tidy batch files as they arrive."""
    session.prepare(spark)
    work = session.fresh_folder(spark, "stream-warehouse")
    store = WarehouseStore(spark, f"{work}/warehouse", base=tables.read_warehouse(spark, root))
    query = SB.run(tables.stream(spark, root, "tidy_batches"), store, f"{work}/checkpoint")
    query.awaitTermination()
    version, wh, _ = store.current()
    return with_codes(wh)


def finished_candle_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every finished candle once, as responses stream in: the first one received after its close."""
    session.prepare(spark)
    work = session.fresh_folder(spark, "stream-finished")
    responses = SR.together(tables.stream(spark, root, "kline_payloads"), tables.stream(spark, root, "kline_range_payloads"))
    return _committed(responses, SR.deliver, FEED, work).read()


def followed_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Every finished candle once, from following the exchange itself with a stop half way.

    The exchange answers from the recorded candles, and the stream asks it for
    all hours since the first one.
    """
    session.prepare(spark)
    work = session.fresh_folder(spark, "follow-exchange")
    SR.served_candles(SR.together(*(tables.read(spark, root, name) for name in ("kline_payloads", "kline_range_payloads")))
                      ).repartitionByRange("coin_slug").sortWithinPartitions("coin_slug").write.parquet(f"{work}/exchange")
    served = spark.read.parquet(f"{work}/exchange")
    first, last, candles = served.agg(F.min("open_time"), F.max("open_time"), F.count("*")).first()
    klines.register(spark)
    coins = [r[0] for r in served.select("coin_slug").distinct().collect()]  # one name per coin, as for a request
    options = {"coins": json.dumps(coins), "transport": "candles", "candles_path": f"{work}/exchange", "time_scale": "0",
               "partitions": str(max(4, candles // CANDLES_A_TASK + 1))}
    for until in ((first + last) // 2, last + klines.HOUR_MS) if coins else ():
        responses = spark.readStream.format("klines").options(**options, since=str(first), until=str(until)).load()
        table = _committed(responses.withColumn("origin", F.lit(0)), SR.deliver, FEED, work)
    return table.read() if coins else spark.createDataFrame([], FEED)


def follow_exchange_into_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The fact, with codes, kept current from the responses of the exchange as they stream in, finished candles only."""
    session.prepare(spark)
    work = session.fresh_folder(spark, "follow-into-warehouse")
    pairs = tables.read(spark, root, "coin_pairs")
    store = WarehouseStore(spark, f"{work}/warehouse", base=tables.read_warehouse(spark, root))
    responses = SR.together(tables.stream(spark, root, "kline_payloads"), tables.stream(spark, root, "kline_range_payloads"))
    _committed(responses, lambda batch, epoch, table: follow.load_finished(batch, epoch, table, store, pairs), FEED, work)
    return with_codes(store.current()[1])


def silent_coin_alarms(spark: SparkSession, root: str) -> DataFrame:
    """An alarm for each time that a coin went unfetched for longer than one fetch covers."""
    session.prepare(spark)
    work = session.fresh_folder(spark, "stream-alarms")
    schema = "coin_slug string, last_received timestamp_ntz, raised_at timestamp_ntz, cleared_at timestamp_ntz"
    return SR.alarms(_committed(tables.stream(spark, root, "kline_payloads"), SR.raise_alarms, schema, work))


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Candles fetched but not landed within a day, or landed without a fetch, from both streams."""
    session.prepare(spark)
    work = session.fresh_folder(spark, "stream-audit")
    seen = SR.sightings(tables.stream(spark, root, "kline_payloads"), tables.stream(spark, root, "raw_snapshots"))
    query, table = SS.run_to_table(seen, SR.earliest, f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return SR.lost(table.read())


def _committed(stream: DataFrame, process, schema: str, work: str) -> EpochTable:
    """The table that ``process`` has committed to when the available input is used up."""
    table = EpochTable(stream.sparkSession, f"{work}/table", StructType.fromDDL(schema)).for_stream(f"{work}/checkpoint")
    writer = stream.writeStream.foreachBatch(lambda batch, epoch: process(batch, epoch, table))
    writer.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return table
