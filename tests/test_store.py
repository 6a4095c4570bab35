"""Versioned warehouse store: a load writes only the fact dates it touches."""

import os
import tempfile

from candlestack.operators import warehouse as W
from candlestack.operators.staging import batch_readiness
from candlestack.sources import tables


def _codes(wh):
    return sorted(tuple(r) for r in W.fact_with_codes(
        wh.fact_candle, wh.dim_coin, wh.dim_currency, wh.dim_interval).collect())


def test_init_warehouse_creates_only_absent_tables(spark, data_dir):
    from candlestack.plans import warehouse

    folder = tempfile.mkdtemp() + "/tables"
    for name in ("warehouse_coins", "warehouse_candles"):
        tables.read(spark, f"{data_dir}/sf0.001", name).write.parquet(tables.table_path(folder, name))
    first = sorted(tuple(r) for r in warehouse.init_warehouse(spark, folder).collect())
    second = sorted(tuple(r) for r in warehouse.init_warehouse(spark, folder).collect())
    assert first == second
    counts = dict(first)
    assert counts["dim_currency"] == counts["dim_interval"] == counts["dim_time"] == 0
    assert counts["dim_coin"] == tables.read(spark, f"{data_dir}/sf0.001", "warehouse_coins").count()
    assert tables.read(spark, folder, "warehouse_times").columns[:2] == ["time_id", "ts_utc"]
