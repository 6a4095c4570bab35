"""Reports over batches and snapshots, with the expected rows worked out by hand.

All candles, labels and times are made up for the tests.
"""

import datetime as dt

import pytest

from candlestack import schemas
from candlestack.operators import batches as B
from candlestack.operators import staging as S
from candlestack.operators import tidy as T
from tests.test_rebuild import TIDY, row

DAY = [dt.datetime(2026, 3, d) for d in range(1, 6)]
NOON = dt.datetime(2026, 2, 10, 12)


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def tidy(spark):
    return spark.createDataFrame([
        row("a", 1, hour=0), row("a", 1, hour=1),
        # Unchanged, then revised, then new; one coin has two labels and one candle is given twice.
        row("b", 2, hour=0), row("b", 2, hour=1, close=9.0), row("b", 2, hour=2), row("b", 2, hour=2, name="Other"),
        # A value seen before the last batch is no revision; odd rows: nulls, junk and a count beyond 32 bits.
        row("c", 2, hour=1), row("c", 2, coin=None), row("c", 2, coin="x", opened="junk", symbol=None, trades=-2**31 - 1),
        row("c", 2, currency=None, hour=3),
    ], TIDY)


def test_overlap_and_revisions(tidy):
    assert rows(B.batch_overlap_report(tidy)) == {("a", 2, 0, 0), ("b", 1, 1, 1), ("c", 0, 1, 0)}
    assert rows(B.candle_revisions(tidy)) == {("bitcoin", "usd", NOON + dt.timedelta(hours=1), 2, 3, DAY[0], DAY[1])}


def test_newest_batch_breaks_ties_by_name(tidy):
    assert rows(B.latest_batch(tidy)) == {("c", DAY[1], 4)}


def test_members_and_coverage(tidy):
    assert rows(B.distinct_currencies(tidy)) == {("usd", 9)}
    assert rows(B.distinct_coin_members(tidy)) == {
        ("bitcoin", "btc", "Bitcoin", 2), ("bitcoin", "btc", "Other", 2), ("x", None, "Bitcoin", 1)}
    assert rows(B.coin_coverage(tidy)) == {
        ("bitcoin", NOON, NOON + dt.timedelta(hours=3), 4, 3, 8), ("x", None, None, 0, 1, 1)}


def test_what_stops_a_batch(tidy):
    assert rows(S.staging_violations(tidy)) == {("c", "open_time", 1, "junk")}
    assert rows(S.batch_key_conflicts(tidy)) == {
        ("b", "labels", "bitcoin", None, 2), ("b", "candle", "bitcoin", "2026-02-10T14:00:00Z", 2)}
    assert rows(S.batch_readiness(tidy)) == {
        ("a", False, False, False, False, False, True), ("b", False, True, True, False, False, False),
        ("c", True, False, False, True, True, False)}
    assert rows(S.null_key_rows(tidy)) == {("c", 1, 1, 0, 0, 2)}
    assert rows(S.trade_count_overflow(tidy)) == {("c", "x", "junk", -2**31 - 1)}


def test_snapshot_reports(spark):
    def candle(coin, close):
        return (coin, "s", "S", 0, 1.0, 1.0, 1.0, close, 1.0, 3_599_999, None, 1)

    # Landed on time; landed again with other values, two hours late; a document whose candles name another coin.
    docs = spark.createDataFrame([
        (1, "a_1.json", NOON, "20260210T120000Z", "a", "usd", "x", [candle("a", 1.0), candle("a", 2.0)]),
        (2, "a_1.json", NOON + dt.timedelta(hours=2), "20260210T120000Z", "a", "usd", "x", [candle("a", 3.0)]),
        (3, "b_1.json", NOON + dt.timedelta(hours=1), "20260210T120000Z", "b", "usd", "x", [candle("a", 4.0), candle(None, 5.0)]),
        (4, "c_1.json", NOON, None, "c", "usd", "x", []),
    ], "snapshot_id long, file_name string, landed_at timestamp_ntz, extracted_at_utc string, coin_id string, "
       f"vs_currency string, source string, market_data array<{schemas.CANDLE_STRUCT.simpleString()}>")
    assert rows(T.late_snapshots(docs)) == {(2, "a", 7200)}
    assert rows(T.duplicate_snapshot_files(docs)) == {("a_1.json", 2, False, NOON, NOON + dt.timedelta(hours=2))}
    assert rows(T.snapshot_coin_mismatch(docs)) == {(3, "b", "a", 1), (3, "b", None, 1)}
    (newest,) = T.newest_candle_values(docs).collect()
    assert (newest["coin_id"], newest["close_price"], newest["snapshot_id"]) == ("a", 3.0, 2)


def test_overlap_tasks_grow_with_the_batches(tidy, monkeypatch):
    expected = rows(B.batch_overlap_report(tidy))
    monkeypatch.setattr(B, "ROWS_A_TASK", 1)
    report = B.batch_overlap_report(tidy)
    assert rows(report) == expected
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("RepartitionByExpression")[1].split("\n")[0].endswith(f", {tidy.count() + 1}")
