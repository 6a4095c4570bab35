"""Rebuilding the warehouse, auditing it, refilling its holes and its load history, on rows made up here."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from candlestack import schemas
from candlestack.plans import refill as RF

TIDY = "batch_file string, batch_modified_at timestamp_ntz, " + ", ".join(
    f"{n} {t.simpleString()}" for n, t in schemas.TIDY_COLUMNS)
HOUR0 = dt.datetime(2026, 2, 10, 12)


def row(batch="a", modified=1, stamp="2026-02-10T13:00:00Z", coin="bitcoin", symbol="btc", name="Bitcoin",
        hour=0, close=1.5, trades=7, opened=None, currency="usd"):
    start = HOUR0 + dt.timedelta(hours=hour)
    text = "%Y-%m-%dT%H:%M:%SZ"
    return (batch, dt.datetime(2026, 3, modified), stamp, coin, symbol, name, currency, opened or start.strftime(text),
            (start + dt.timedelta(seconds=3599)).strftime(text), 1.0, 2.0, 0.5, close, 10.0, None, trades)


@pytest.fixture(scope="module")
def tidy(spark):
    return spark.createDataFrame([
        # The newest extraction wins although its batch was loaded first; its label wins too.
        row("a", 1, "20260210T150000Z", close=3.0, name="Bitcoin"), row("b", 2, close=2.0, name="Old name"),
        # An old batch gives its times in epoch milliseconds.
        row("b", 2, hour=1, opened="1770728400000"), row("b", 2, hour=1),
        row("c", 3, coin=None), row("c", 3, name=None), row("c", 3, hour=2, opened="junk"), row("c", 3, hour=2, close=1e40),
        row("c", 3, hour=2, close=float("nan")), row("c", 3, hour=2, trades=2**31),
        row("c", 3, hour=4, close=None, trades=None),
    ], TIDY)


def kline(hour, close):
    ms = 1770724800000 + hour * 3_600_000
    return [ms, "1", "2", "0.5", close, "10", ms + 3_599_999, "15", 7, "6", "9", "0"]


def test_refill_answers_missing_hours_once(spark):
    tidy = spark.createDataFrame([row(hour=0), row(hour=5), row(hour=3), row(coin="other", hour=2)], TIDY)
    good, later = json.dumps([kline(h, "4") for h in range(-1, 3)]), json.dumps([kline(h, "5") for h in (2, 3, 6)])
    t = dt.datetime(2026, 3, 1)
    payloads = spark.createDataFrame([
        (1, "20260301T000000Z", "bitcoin", 1, 1, 200, t, good), (2, "20260301T000000Z", "bitcoin", 1, 1, 200, t, good),
        (3, "20260302T000000Z", "bitcoin", 2, 1, 429, t, ""), (4, "20260302T000000Z", "bitcoin", 2, 2, 200, t, later),
        (5, "20260303T000000Z", "bitcoin", 3, 1, 500, t, "down"), (6, "20260303T000000Z", "unknown", 3, 1, 200, t, good),
    ], "payload_id long, run_stamp string, coin_slug string, start_time long, attempt int, http_status int, "
       "received_at timestamp_ntz, body string")
    pairs = spark.createDataFrame([("bitcoin", "BTCUSDT")], "coin_slug string, pair string")
    out = tempfile.mkdtemp()
    rows = RF.refill(spark, tidy, payloads, pairs, f"{out}/first")
    assert sorted((r["open_time"], r["close_price"], r["symbol"]) for r in rows.collect()) == [
        ("2026-02-10T13:00:00Z", 4.0, "btc"), ("2026-02-10T14:00:00Z", 5.0, "btc")]
    (left,) = spark.read.parquet(f"{out}/first/still_missing").collect()
    assert (left["gap_start"], left["missing_hours"]) == (HOUR0 + dt.timedelta(hours=4), 1)
    assert [r["reason"] for r in spark.read.parquet(f"{out}/first/failures").collect()] == ["http_error"]
    assert spark.read.json(f"{out}/first/snapshots").count() == 3
    again = tidy.unionByName(rows.withColumns({"batch_file": F.lit("r"), "batch_modified_at": F.lit(t)}))
    assert RF.refill(spark, again, payloads, pairs, f"{out}/second").count() == 0
