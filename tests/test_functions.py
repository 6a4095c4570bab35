"""Scalar rules: labels, pairs, time text and calendar parts, on rows built here."""

import datetime as dt
from candlestack.functions import times


def test_epoch_ms_truncates_and_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1770728399999,), (1770724800000,)], "ms long")
        got = [r[0] for r in df.select(times.epoch_ms_to_iso("ms")).collect()]
        key = df.select(times.time_key(times.epoch_ms_to_ntz("ms"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2026-02-10T12:59:59Z", "2026-02-10T12:00:00Z"]
    assert [r[0] for r in key] == [1770728399, 1770724800]


def test_strict_iso_and_compact_parsing(spark):
    df = spark.createDataFrame([("2026-02-10T12:59:59Z",), ("2025-02-30T00:00:00Z",), ("2026-02-10 12:59:59",),
                                ("20260210T125721Z",), ("2026-02-10T12:59:60Z",), (None,)], "s string")
    iso = [r[0] for r in df.select(times.iso_text_to_ntz("s")).collect()]
    compact = [r[0] for r in df.select(times.compact_stamp_to_ntz("s")).collect()]
    assert iso == [dt.datetime(2026, 2, 10, 12, 59, 59), None, None, None, None, None]
    assert compact == [None, None, None, dt.datetime(2026, 2, 10, 12, 57, 21), None, None]


def test_candle_instant_reads_iso_and_epoch_digits(spark):
    df = spark.createDataFrame([("2026-02-10T12:00:00Z",), ("1770728399999",), ("not-a-time",), (None,)],
                               "s string")
    got = [r[0] for r in df.select(times.candle_instant("s")).collect()]
    assert got == [dt.datetime(2026, 2, 10, 12), dt.datetime(2026, 2, 10, 12, 59, 59), None, None]


def test_calendar_parts(spark):
    cases = [
        (dt.datetime(2026, 2, 10, 12, 0, 0), 1770724800, 2026, 2, 7),
        (dt.datetime(2026, 2, 10, 12, 59, 59), 1770728399, 2026, 2, 7),
        (dt.datetime(2026, 2, 8, 0, 0, 0), 1770508800, 2026, 0, 6),
        (dt.datetime(2027, 1, 1, 0, 0, 0), 1798761600, 2027, 5, 53),
        (dt.datetime(2024, 12, 30, 0, 0, 0), 1735516800, 2024, 1, 1),
        (dt.datetime(2024, 2, 29, 23, 59, 59), 1709251199, 2024, 4, 9),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ts_utc timestamp_ntz")
    rows = {r["ts_utc"]: r for r in df.select(*times.calendar_columns("ts_utc")).collect()}
    for ts, time_id, year, dow, week in cases:
        r = rows[ts]
        assert (r["time_id"], r["year"], r["day_of_week"], r["week_of_year"]) == (time_id, year, dow, week)
        assert r["date"] == ts.date() and r["hour"] == ts.hour


def test_run_stamp_text(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 2, 10, 12, 57, 21, 999999),)], "t timestamp_ntz")
    assert df.select(times.ntz_to_compact("t")).first()[0] == "20260210T125721Z"
