"""Warehouse loads on small tables built here, including the odd cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from candlestack import schemas
from candlestack.operators import warehouse as W
from candlestack.operators.staging import LoadError
from candlestack.plans import warehouse_load as WL

T0 = dt.datetime(2026, 2, 10, 12)
TIDY = ", ".join(f"{n} {t.simpleString()}" for n, t in schemas.TIDY_COLUMNS)


# The candle rows below are made up for the tests.
def tidy_row(coin="bitcoin", symbol="btc", name="Bitcoin", open_time="2026-02-10T12:00:00Z",
             close_time="2026-02-10T12:59:59Z", volume=12.5, trades=42, currency="usd", price=100.5):
    return ("2026-02-10T12:57:21Z", coin, symbol, name, currency, open_time, close_time,
            price, 110.0, 99.25, 105.75, volume, 1300.125, trades)


def empty_warehouse(spark):
    return W.Warehouse(**{t: spark.createDataFrame([], s) for t, s in schemas.WAREHOUSE_TABLES.items()})


def batch(spark, rows):
    return spark.createDataFrame(rows, TIDY)


def fact_rows(wh):
    return {(r["coin_key"], r["open_time_utc"]): r for r in wh.fact_candle.collect()}


def test_first_load_builds_every_table(spark):
    res = WL.load_batch(empty_warehouse(spark), batch(spark, [tidy_row()]))
    wh = res.warehouse
    assert [tuple(r) for r in wh.dim_coin.collect()] == [(1, "bitcoin", "btc", "Bitcoin")]
    assert [tuple(r) for r in wh.dim_interval.collect()] == [(1, "1h", 3600)]
    assert wh.dim_time.count() == 2
    (f,) = wh.fact_candle.collect()
    assert (f["candle_id"], f["open_time_utc"], f["close_time_utc"]) == (1, T0, dt.datetime(2026, 2, 10, 12, 59, 59))
    assert f["volume"] == Decimal("12.50000000") and f["number_of_trades"] == 42
    assert (res.inserts, res.updates) == (1, 0)


def test_reload_changes_nothing_and_null_overwrites(spark):
    first = WL.load_batch(empty_warehouse(spark), batch(spark, [tidy_row(volume=5.0)])).warehouse
    again = WL.load_batch(first, batch(spark, [tidy_row(volume=5.0)]), dedupe=False)
    assert (again.inserts, again.updates) == (0, 0)
    nulled = WL.load_batch(first, batch(spark, [tidy_row(volume=None)]), dedupe=False)
    (f,) = nulled.warehouse.fact_candle.collect()
    assert f["candle_id"] == 1 and f["volume"] is None and nulled.updates == 1


def test_known_coin_takes_new_label_and_keeps_key(spark):
    first = WL.load_batch(empty_warehouse(spark), batch(spark, [tidy_row()])).warehouse
    renamed = WL.load_batch(first, batch(spark, [tidy_row(name="Bitcoin Core")]), dedupe=False).warehouse
    assert [tuple(r) for r in renamed.dim_coin.collect()] == [(1, "bitcoin", "btc", "Bitcoin Core")]


@pytest.mark.parametrize("rows,rule", [
    ([tidy_row(), tidy_row(open_time="2026-02-10T13:00:00Z", close_time="2026-02-10T13:59:59Z",
                           name="Bitcoin ")], "label_conflict"),
    ([tidy_row(), tidy_row()], "repeated_candle"),
    ([tidy_row(name=None)], "null_label"),
    ([tidy_row(trades=2147483648)], "trade_overflow"),
    ([tidy_row(open_time="1770724800000")], "bad_value"),
    ([tidy_row(open_time="junk")], "bad_value"),
])
def test_load_refuses_bad_batches(spark, rows, rule):
    with pytest.raises(LoadError) as err:
        WL.load_batch(empty_warehouse(spark), batch(spark, rows))
    assert err.value.rule == rule


def test_null_coin_row_adds_currency_and_times_but_no_candle(spark):
    res = WL.load_batch(empty_warehouse(spark), batch(spark, [tidy_row(coin=None, currency="eur")]))
    wh = res.warehouse
    assert wh.fact_candle.count() == 0 and wh.dim_coin.count() == 0
    assert [r["currency_code"] for r in wh.dim_currency.collect()] == ["eur"]
    assert wh.dim_time.count() == 2


def test_empty_batch_only_seeds_interval(spark):
    res = WL.load_batch(empty_warehouse(spark), spark.createDataFrame([], TIDY))
    wh = res.warehouse
    assert [tuple(r) for r in wh.dim_interval.collect()] == [(1, "1h", 3600)]
    assert sum(df.count() for name, df in wh.tables().items() if name != "dim_interval") == 0


def test_replaying_an_older_batch_reverts_values(spark):
    a = batch(spark, [tidy_row(price=1.0)])
    b = batch(spark, [tidy_row(price=2.0)])
    wh = WL.load_batch(empty_warehouse(spark), a).warehouse
    wh = WL.load_batch(wh, b, dedupe=False).warehouse
    wh = WL.load_batch(wh, a, dedupe=False).warehouse
    (f,) = wh.fact_candle.collect()
    assert f["open_price"] == Decimal("1.00000000") and f["candle_id"] == 1


def test_dedupe_keeps_largest_id_and_rows_with_null_keys(spark):
    t = T0
    rows = [(1, 1, 1, 1, t), (2, 1, 1, 1, t), (3, 1, 1, 1, t), (4, None, 1, 1, t), (5, None, 1, 1, t)]
    fact = spark.createDataFrame([r + (None,) * 8 for r in rows], schemas.FACT_CANDLE)
    kept = sorted(r["candle_id"] for r in W.dedupe_fact(fact).collect())
    assert kept == [3, 4, 5]
    assert sorted(r["candle_id"] for r in W.dedupe_fact(W.dedupe_fact(fact)).collect()) == [3, 4, 5]


def test_check_constraints_reports_orphans_not_nulls(spark):
    wh = WL.load_batch(empty_warehouse(spark), batch(spark, [tidy_row()])).warehouse
    extra = spark.createDataFrame([(10, 99, 1, 1, T0, None) + (None,) * 7,
                                   (11, None, 1, 1, T0, None) + (None,) * 7], schemas.FACT_CANDLE)
    tables = {**wh.tables(), "fact_candle": wh.fact_candle.unionByName(extra)}
    got = [tuple(r) for r in W.check_constraints(tables).collect()]
    assert ("fact_candle", "foreign_key", "coin_key", "10") in got
    assert not any(r[3] == "11" and r[1] == "foreign_key" and r[2] == "coin_key" for r in got)


def test_new_keys_skip_orphan_references(spark):
    coins = spark.createDataFrame([(1, "a", "a", "A")], schemas.DIM_COIN)
    orphan = spark.createDataFrame([(1, 7, 1, 1, T0, None) + (None,) * 7], schemas.FACT_CANDLE)
    wh = W.Warehouse(coins, spark.createDataFrame([], schemas.DIM_CURRENCY),
                     spark.createDataFrame([], schemas.DIM_INTERVAL), spark.createDataFrame([], schemas.DIM_TIME),
                     orphan)
    nxt = WL.load_batch(wh, batch(spark, [tidy_row(open_time="2026-02-11T12:00:00Z",
                                                   close_time="2026-02-11T12:59:59Z")])).warehouse
    keys = {r["coin_code"]: r["coin_key"] for r in nxt.dim_coin.collect()}
    assert keys["bitcoin"] == 8
    assert nxt.fact_candle.where(F.col("coin_key") == 7).count() == 1


def test_ohlc_consistency_flags_contradictions(spark):
    from candlestack.operators.staging import ohlc_consistency

    good = tidy_row()
    bad = list(tidy_row(volume=-1.0))
    bad[8] = 90.0  # high below open, close and low
    rows = spark.createDataFrame([("b", *good), ("b", *bad)], "batch_file string, " + TIDY)
    (r,) = ohlc_consistency(rows).collect()
    assert r["problems"] == ["high_below_open", "high_below_close", "high_below_low", "negative_volume"]


def test_refetch_plan_splits_long_holes(spark):
    from candlestack.operators.analytics import refetch_plan

    first = tidy_row(open_time="2026-01-01T00:00:00Z")
    after = dt.datetime(2026, 1, 1) + dt.timedelta(hours=2501)
    last = tidy_row(open_time=after.strftime("%Y-%m-%dT%H:%M:%SZ"))
    rows = spark.createDataFrame([("b", *first), ("b", *last)], "batch_file string, " + TIDY)
    plan = sorted((r["start_time"], r["row_limit"], r["start_ms"]) for r in refetch_plan(rows).collect())
    starts = [dt.datetime(2026, 1, 1, 1) + dt.timedelta(hours=h) for h in (0, 1000, 2000)]
    assert [(s, n) for s, n, _ in plan] == list(zip(starts, [1000, 1000, 500]))
    assert plan[0][2] == int((starts[0] - dt.datetime(1970, 1, 1)).total_seconds()) * 1000
