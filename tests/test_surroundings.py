"""Outliers, peers and forecasts, against plain versions in Python over small series."""

import datetime as dt
import random
import statistics
from fractions import Fraction

import numpy as np
import pytest

from candlestack import schemas
from candlestack.operators import forecast, peers, surroundings
from candlestack.plans import history, reference_sql
from tests.compare import assert_same_rows
from tests.test_analytics import START, fact


@pytest.fixture(scope="module")
def coins(spark):
    return spark.createDataFrame([(k, f"c{k}", "s", "n") for k in range(1, 7)], schemas.DIM_COIN)


def test_outliers_equal_a_plain_median_filter(spark, coins):
    rng = random.Random(3)
    # Two series of forty days, so that neighbourhoods cross the edge of a block; some hours are missing or off the hour.
    closes = {(coin, h + rng.choice([0, 0, 0, 0.5])): rng.choice([10, 10.1, 10.2, 10.3, 14, 0.00000001])
              for coin in (1, 9) for h in range(40 * 24) if rng.random() < 0.8}
    closes |= {(2, h): 5 for h in range(6)} | {(2, 6): 5.00000001, (3, 0): 7, (4, 0): 1, (4, 1): 2, (4, 2): None}
    expected = {}
    for (coin, h), close in closes.items():
        near = [Fraction(str(c)) for (k, t), c in closes.items() if k == coin and abs(t - h) <= 12 and c is not None]
        if close is not None:
            median = statistics.median(near)
            spread = statistics.median([abs(c - median) for c in near])
            if abs(Fraction(str(close)) - median) > 5 * spread:
                expected[coin, h] = pytest.approx((float(median), float(spread)))
    got = surroundings.price_outliers(fact(spark, closes), coins).collect()
    assert {(r["coin_key"], (r["open_time_utc"] - START) / dt.timedelta(hours=1)): (r["median_price"], r["spread"]) for r in got} \
        == expected
    assert (5.0, 0.0) == expected[2, 6] and {r["coin_code"] for r in got} == {"c1", "c2", None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outliers_match_reference_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_same_rows(history.price_outliers(spark, folder), reference_sql.text("price_outliers"), folder)


@pytest.mark.parametrize("group", [2, 100])
def test_closest_coins_equal_all_correlations(spark, coins, group):
    rng = np.random.default_rng(5)
    closes = {(coin, h): round(float(c), 4) for coin in range(1, 7)
              for h, c in enumerate(50 + rng.normal(size=40).cumsum()) if coin != 3 or h > 12}
    closes |= {(5, h): 2 for h in range(40)}                # never moves
    closes = {k: c for k, c in closes.items() if k[0] != 6 or k[1] < 15}    # too short
    returns = {coin: {h: closes[coin, h] / closes[coin, h - 1] - 1 for h in range(40) if {(coin, h), (coin, h - 1)} <= closes.keys()}
               for coin in range(1, 7)}
    expected = {}
    for a in (1, 2, 3, 4):
        found = []
        for b in {1, 2, 3, 4} - {a}:
            hours = sorted(returns[a].keys() & returns[b].keys())
            found.append((-np.corrcoef([returns[a][h] for h in hours], [returns[b][h] for h in hours])[0, 1], b, len(hours)))
        expected |= {(a, i): (b, n, pytest.approx(-r)) for i, (r, b, n) in enumerate(sorted(found)[:2], 1)}
    got = peers.closest_coins(fact(spark, closes), coins, peers=2, group=group).collect()
    assert {(r["coin_key"], r["position"]): (r["peer_key"], r["hours"], r["correlation"]) for r in got} == expected


def test_forecasts_beat_the_last_hour_and_read_only_the_past(spark):
    rng = np.random.default_rng(7)
    volumes = {(coin, h): float(np.exp(3 * coin + rng.normal())) for coin in (1, 2) for h in range(300)}
    volumes |= {(3, h): 100.0 for h in range(290, 300)}     # a series that begins after the cut

    def forecasts(volumes):
        candles = fact(spark, {k: round(v, 8) for k, v in volumes.items()}).drop("volume").withColumnRenamed("close_price", "volume")
        rows, cut = forecast.volume_rows(candles), forecast.cut(candles)
        return forecast.predict(rows.where(rows.open_time_utc > cut), forecast.fit(rows.where(rows.open_time_utc <= cut)))
    first = forecasts(volumes)
    error = forecast.errors(first).first()
    assert error["forecasts"] == 2 * 168 + 9 and error["error"] < 0.9 * error["error_of_last_hour"]

    def by_hour(found):
        return {(r["coin_key"], (r["open_time_utc"] - START) // dt.timedelta(hours=1)): r["predicted_volume"] for r in found.collect()}
    before, after = by_hour(first), by_hour(forecasts(volumes | {(1, 200): 1e6}))
    changed = {k for k in before if before[k] != pytest.approx(after[k], rel=1e-9)}
    assert changed and all(coin == 1 and 200 < h <= 224 for coin, h in changed)


def test_forecasts_without_a_past(spark):
    candles = fact(spark, {(1, 0): 4, (1, 1): 6}).drop("volume").withColumnRenamed("close_price", "volume")
    rows = forecast.volume_rows(candles)
    assert forecast.fit(rows.where("false")) is None
    assert [r["predicted_volume"] for r in forecast.predict(rows, None).collect()] == [pytest.approx(4)]
