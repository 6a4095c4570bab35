"""Jobs over a stored warehouse, its newest batch and landed snapshots, with the expected rows worked out by hand.

All candles, labels and times are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from candlestack import schemas
from candlestack.operators import tidy as T
from candlestack.plans import streams, warehouse
from candlestack.sources import tables
from tests.test_rebuild import TIDY, row

NOON = dt.datetime(2026, 2, 10, 12)
ONE_PM = NOON + dt.timedelta(hours=1)


def candle(number, coin, hour, close=1.5, volume=10, quote=None, trades=7, interval=1):
    start = NOON + dt.timedelta(hours=hour)
    prices = [None if v is None else Decimal(str(v)) for v in (1, 2, 0.5, close, volume, quote)]
    return (number, coin, 1, interval, start, start + dt.timedelta(seconds=3599), *prices, trades)


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    day = NOON.date()
    stored = {
        "warehouse_coins": ([(1, "bitcoin", "btc", "Bitcoin"), (2, "moss", "moss", "Moss Leaf")], schemas.DIM_COIN),
        "warehouse_currencies": ([(1, "usd")], schemas.DIM_CURRENCY),
        "warehouse_intervals": ([(1, "1h", 3600), (2, "4h", 14400)], schemas.DIM_INTERVAL),
        "warehouse_times": ([(1, NOON, day, 2026, 2, 10, 12, 2, 7), (2, ONE_PM, day, 2026, 2, 10, 13, 2, 7)], schemas.DIM_TIME),
        "warehouse_candles": ([
            # One candle twice, with other values; then one that the newest batch repeats as it is.
            candle(1, 1, 0), candle(2, 1, 0, close=9, volume=2, quote=30, trades=None), candle(3, 1, 1),
            candle(4, 2, 0, volume=4, quote=10, trades=5), candle(5, 2, 13, volume=0, quote=0),
            # An unknown coin, null coins, and a candle of another interval.
            candle(6, 9, 0, quote=1), candle(7, None, 0), candle(8, None, 0), candle(9, 1, 2, interval=2, volume=None),
        ], schemas.FACT_CANDLE),
        "tidy_batches": ([
            row("a", 1, name="An older label"),
            row("b", 2), row("b", 2, hour=1), row("b", 2, hour=2), row("b", 2, coin="moss", symbol="moss", name="Moss"),
            row("b", 2, coin=None, hour=3), row("b", 2, coin="twin", name="One"), row("b", 2, coin="twin", name="Two", hour=1),
        ], TIDY),
    }
    for name, (data, schema) in stored.items():
        spark.createDataFrame(data, schema).write.parquet(tables.table_path(root, name))
    return root


def test_average_price_by_volume(spark, folder):
    assert rows(warehouse.daily_vwap(spark, folder)) == {
        ("bitcoin", 1, dt.date(2026, 2, 10), 15.0, 1), ("moss", 1, dt.date(2026, 2, 10), 2.5, 1),
        ("moss", 1, dt.date(2026, 2, 11), None, 1)}


def test_weekly_activity_counts_known_coins_and_times(spark, folder):
    assert rows(warehouse.weekly_activity(spark, folder)) == {("bitcoin", 2026, 7, 3, 22, 14), ("moss", 2026, 7, 1, 4, 5)}


def test_repeated_candles_of_the_fact(spark, folder):
    assert rows(warehouse.fact_duplicate_keys(spark, folder)) == {(1, 1, 1, NOON, 2, 2, True)}


def test_stale_labels_need_one_label_in_the_batch(spark, folder):
    assert rows(warehouse.stale_coin_labels(spark, folder)) == {("moss", "moss", "Moss Leaf", "moss", "Moss")}


def test_changes_of_the_newest_batch(spark, folder):
    changed = {(r["coin_code"], r["open_time_utc"]): r["changed_columns"]
               for r in warehouse.changed_candles(spark, folder).collect()}
    assert changed == {("bitcoin", NOON): ["close_price", "volume", "quote_asset_volume", "number_of_trades"],
                       ("moss", NOON): ["volume", "quote_asset_volume", "number_of_trades"]}
    assert rows(warehouse.merge_change_counts(spark, folder)) == {(3, 2, 1, 1)}


def test_latest_close_takes_the_last_arrival_of_the_newest_candle(spark, tmp_path):
    def nested(coin, hour, close):
        return (coin, "s", "S", hour * 3_600_000, 1.0, 1.0, 1.0, close, 1.0, hour * 3_600_000 + 3_599_999, None, 1)

    def document(number, hours, *candles):
        return (number, "f", NOON + dt.timedelta(hours=hours), None, "a", "usd", "x", list(candles))

    docs = spark.createDataFrame([
        document(1, 0, nested("a", 0, 1.0), nested("a", 1, 2.0), nested("b", 0, 7.0)),
        document(2, 2, nested("a", 0, 3.0), nested("b", 1, None), nested(None, 5, 5.0)),
        document(3, 1, nested("a", 1, 4.0)), document(4, 9),
    ], "snapshot_id long, file_name string, landed_at timestamp_ntz, extracted_at_utc string, coin_id string, "
       f"vs_currency string, source string, market_data array<{schemas.CANDLE_STRUCT.simpleString()}>")
    docs.write.parquet(tables.table_path(str(tmp_path), "raw_snapshots"))
    assert rows(streams.streaming_latest_close(spark, str(tmp_path))) == {
        ("a", "usd", 3_600_000, 7_199_999, 4.0), ("b", "usd", 3_600_000, 7_199_999, None)}


@pytest.mark.parametrize("odd, expected", [
    (None, {(1, "2026-02-10T12:00:05Z"), (2, None)}),
    # No such day, and a line end after the stamp: then every stamp stays as it is.
    ("20260230T120000Z", {(1, "20260210T120005Z"), (2, "20260230T120000Z")}),
    ("20260210T120005Z\n", {(1, "20260210T120005Z"), (2, "20260210T120005Z\n")}),
])
def test_run_stamps_convert_together(spark, odd, expected):
    docs = spark.createDataFrame([(1, "20260210T120005Z"), (2, odd)], "snapshot_id long, extracted_at_utc string")
    assert rows(T.compact_stamps_to_iso(docs)) == expected
