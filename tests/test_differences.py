"""Versions of the warehouse compared, and loads that open only the dates they touch."""

import datetime
import tempfile
from decimal import Decimal

from candlestack import schemas
from candlestack.operators import warehouse as W
from candlestack.plans import warehouse
from candlestack.sources import tables


def _warehouse(spark, candles):
    """A warehouse of two coins; a candle is (id, coin key, day, hour, close price)."""
    def row(i, coin, day, hour, close):
        opened = day and datetime.datetime(2024, 5, day, hour)
        return (i, coin, 1, 1, opened, opened and opened + datetime.timedelta(minutes=59), *[Decimal(1)] * 3, close and Decimal(close),
                Decimal(7), Decimal(7), 3)
    dims = [spark.createDataFrame([(1, "aa", "A", "Aa"), (2, "bb", "B", "Bb")], schemas.DIM_COIN),
            spark.createDataFrame([(1, "usdt")], schemas.DIM_CURRENCY), spark.createDataFrame([(1, "1h", 3600)], schemas.DIM_INTERVAL),
            spark.createDataFrame([], schemas.DIM_TIME)]
    return W.Warehouse(*dims, spark.createDataFrame([row(*c) for c in candles], schemas.FACT_CANDLE))


def _folders(df):
    """The open dates whose files a frame reads."""
    return {f.rsplit("open_date=", 1)[1].split("/")[0] for f in df.inputFiles() if "open_date=" in f}


def test_differences_equal_a_full_comparison(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    old = {r["candle_id"]: r for r in warehouse.with_codes(tables.read_warehouse(spark, folder)).collect()}
    new = {r["candle_id"]: r for r in warehouse.replay_batches_into_warehouse(spark, folder).collect()}
    want = {i: "added" if i not in old else "removed" if i not in new else "changed"
            for i in old.keys() | new.keys() if old.get(i) != new.get(i)}
    found = warehouse.warehouse_differences(spark, folder).collect()
    assert {r["candle_id"]: r["change"] for r in found} == want and len(found) == len(want) > 0
    for r in found:
        assert {c: r[c] for c in schemas.FACT_WITH_CODES} == (new.get(r["candle_id"]) or old[r["candle_id"]]).asDict()
