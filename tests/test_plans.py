"""Physical plans keep their scale properties: pushed filters, pruned columns, broadcasts."""

from candlestack.operators import warehouse as W
from candlestack.operators.batches import newest_batch
from candlestack.plans import batches, warehouse
from candlestack.sources import tables


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_newest_batch_filter_reaches_the_scan(spark, data_dir, capsys):
    plan = _plan(newest_batch(tables.read(spark, f"{data_dir}/sf0.01", "tidy_batches")), capsys)
    assert "PushedFilters: [IsNotNull(batch_file), EqualTo(batch_file," in plan


def test_reports_read_only_their_columns(spark, data_dir, capsys):
    plan = _plan(batches.trade_count_overflow(spark, f"{data_dir}/sf0.01"), capsys)
    assert "ReadSchema: struct<batch_file:string,coin_id:string,open_time:string,number_of_trades:bigint>" in plan
    vwap = _plan(warehouse.daily_vwap(spark, f"{data_dir}/sf0.01"), capsys)
    assert "open_price" not in vwap and "BroadcastHashJoin" in vwap


def test_fact_merge_broadcasts_the_batch_side(spark, data_dir, capsys):
    wh = tables.read_warehouse(spark, f"{data_dir}/sf0.01")
    incoming = W.dedupe_fact(wh.fact_candle).limit(10).drop("candle_id")
    merged = W.upsert_fact_candle(wh.fact_candle, incoming).fact
    plan = _plan(merged, capsys)
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan
    assert "SortMergeJoin" not in plan
