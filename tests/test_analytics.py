"""Risk figures and gaps of candle series, against values worked out by hand or with numpy."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from candlestack import schemas
from candlestack.operators import analytics as A

START = dt.datetime(2026, 2, 10, 20)


def fact(spark, closes):
    """One candle for each ``(coin_key, hours after the start): close``."""
    rows = [(i, coin, 1, 1, START + dt.timedelta(hours=h), None, None, None, None,
             None if c is None else Decimal(str(c)), None, None, None) for i, ((coin, h), c) in enumerate(closes.items())]
    return spark.createDataFrame(rows, schemas.FACT_CANDLE)


@pytest.fixture(scope="module")
def coins(spark):
    return spark.createDataFrame([(1, "a", "a", "A")], schemas.DIM_COIN)


def test_risk_report(spark, coins):
    one, two = [10, 12, 9, 6, 15, 14], [5, 5, 6, 6, 3, 4]
    closes = {(1, h): c for h, c in enumerate(one)} | {(2, h): c for h, c in enumerate(two)}
    # A coin with one return, one that never has two hours in a row, and one without a positive close.
    closes |= {(3, 0): 4, (3, 1): 5, (4, 0): 4, (4, 2): 5, (5, 0): -1, (5, 1): -2}
    got = {r["coin_key"]: r for r in A.risk_report(fact(spark, closes), coins).collect()}
    assert set(got) == {1, 2, 3, 5} and got[1]["coin_code"] == "a" and got[2]["coin_code"] is None
    a, b = (np.array(x[1:]) / np.array(x[:-1]) - 1 for x in (one, two))
    market = (a + b) / 2
    market[0] = (a[0] + b[0] + 0.25 + 1.0) / 4
    assert got[1]["returns"] == 5 and got[1]["volatility"] == pytest.approx(a.std(ddof=1))
    assert got[1]["beta"] == pytest.approx(np.cov(a, market)[0, 1] / market.var(ddof=1))
    # The peak of 12 is carried over midnight, between the fourth and the fifth candle.
    assert got[1]["max_drawdown"] == pytest.approx(0.5) and got[2]["max_drawdown"] == pytest.approx(0.5)
    assert (got[3]["volatility"], got[3]["beta"], got[3]["max_drawdown"]) == (None, None, 0.0)
    assert got[5]["max_drawdown"] is None


def test_gaps_between_whole_hours(spark, coins):
    closes = {(1, 0): 1, (1, 3): 1, (1, 4): None, (1, 4.5): 1, (2, 0.5): 1, (2, 2.25): 1, (3, 0): 1}
    got = {(r["coin_key"], (r["gap_start"] - START).seconds // 3600, (r["gap_end"] - START).seconds // 3600, r["missing_hours"])
           for r in A.candle_gaps(fact(spark, closes), coins).collect()}
    assert got == {(1, 1, 2, 2), (2, 1, 2, 2)}


def test_returns_need_the_hour_before(spark):
    closes = {(1, 0): 2, (1, 1): 3, (1, 3): 6, (1, 4): None, (1, 5): 1, (2, 0): 0, (2, 1): 4}
    got = [(r["coin_key"], (r["open_time_utc"] - START).seconds // 3600, r["simple_return"])
           for r in A.hourly_returns(fact(spark, closes)).collect()]
    assert got == [(1, 1, 0.5)]


def test_newest_candles_and_closes(spark, coins):
    closes = {(1, 0): 2, (1, 1): 3, (1, 7): None, (2, 3): 5}
    newest = {(r["coin_key"], r["recency"]): r["close_price"] for r in A.latest_n_candles(fact(spark, closes), 2).collect()}
    assert newest == {(1, 1): None, (1, 2): 3, (2, 1): 5}
    currencies = spark.createDataFrame([(1, "usd")], schemas.DIM_CURRENCY)
    latest = {r["coin_key"]: (r["coin_code"], r["currency_code"], r["close_price"])
              for r in A.latest_close_per_coin(fact(spark, closes), coins, currencies).collect()}
    assert latest == {1: ("a", "usd", None), 2: (None, "usd", 5)}


def test_daily_candles_split_at_midnight(spark):
    got = {r["day"].day: (r["close_price"], r["hours"]) for r in A.daily_candles(fact(spark, {(1, 0): 2, (1, 3): 3, (1, 4): 7}))
           .collect()}
    assert got == {10: (3, 2), 11: (7, 1)}
