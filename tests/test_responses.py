"""Streams of responses against the same rules in plain Python.  All responses here are made up."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from candlestack.streaming import responses as SR
from candlestack.streaming.epochs import EpochTable

DAY = datetime(2025, 1, 6)


def silences(rows, limit=timedelta(days=1)):
    end, heard, out = max((r[1] for r in rows), default=None), {}, set()
    for coin, received, counts in rows:
        if counts:
            heard.setdefault(coin, set()).add(received)
    for coin, moments in heard.items():
        moments = sorted(moments)
        for t, after in zip(moments, [*moments[1:], None]):
            if (after or end) - t > limit:
                out.add((coin, t, t + limit, after))
    return out


def responses(spark, rows):
    """``(coin, hours after the start, status, hours since the candle's close)`` as payloads with one candle each."""
    def body(at, age):
        close = int((DAY + timedelta(hours=at - age) - datetime(1970, 1, 1)).total_seconds() * 1000) - 1
        return json.dumps([[close - 3_599_999, "1", "2", "1", "2", "5", close, "7", 3, "0", "0", "0"]])
    return spark.createDataFrame(
        [(0, i, coin, status, DAY + timedelta(hours=at), body(at, age)) for i, (coin, at, status, age) in enumerate(rows)],
        "origin int, payload_id long, coin_slug string, http_status int, received_at timestamp_ntz, body string")


def run(spark, tmp_path, name, process, schema, batches):
    """Each batch committed by a process that starts anew, and offered once more as after a crash."""
    for epoch, rows in enumerate(batches):
        for _ in range(2):
            table = EpochTable(spark, f"{tmp_path}/{name}", schema)
            process(responses(spark, rows), epoch, table)
    return table


def test_a_delivered_candle_is_not_delivered_again(spark, tmp_path):
    rows = [("a", 5, 200, 1), ("a", 6, 200, 2), ("a", 7, 200, -1), ("b", 7, 500, 1), ("a", 9, 200, 1), ("b", 9, 200, 1)]
    schema = SR.first_finished(responses(spark, rows)).schema
    table = run(spark, tmp_path, "feed", SR.deliver, schema, [rows[:1], rows[1:4], rows[4:], rows[:2]])
    opened = [(r["coin_slug"], (r["open_time_utc"] - DAY).total_seconds() / 3600) for r in table.read().collect()]
    assert sorted(opened) == [("a", 3), ("a", 7), ("b", 7)]


def test_alarms_are_raised_during_a_silence_and_cleared_later(spark, tmp_path):
    schema = StructType.fromDDL("coin_slug string, last_received timestamp_ntz, raised_at timestamp_ntz, cleared_at timestamp_ntz")
    batches = [[("a", 0, 200, 1), ("b", 0, 200, 1)], [("b", 24, 200, 1), ("b", 25, 500, 1)], [("a", 30, 200, 1), ("b", 60, 500, 1)]]
    seen = []
    for n in (2, 3):
        table = run(spark, tmp_path, f"alarms-{n}", SR.raise_alarms, schema, batches[:n])
        hours = lambda t: t and (t - DAY).total_seconds() / 3600
        seen.append(sorted((r[0], *map(hours, r[1:])) for r in SR.alarms(table).collect()))
    assert seen == [[("a", 0, 24, None)], [("a", 0, 24, 30), ("a", 30, 54, None), ("b", 24, 48, None)]]


def test_a_missing_side_is_reported_once_the_bound_has_passed(spark):
    rows = spark.createDataFrame([("a", 1, DAY, None), ("b", 1, None, DAY + timedelta(hours=5))],
                                 "coin_id string, open_time long, fetched_at timestamp_ntz, landed_at timestamp_ntz")
    at = lambda h: F.lit((DAY + timedelta(hours=h)).isoformat()).cast("timestamp_ntz")
    assert [[r["coin_id"] for r in SR.lost(rows, now=at(h)).collect()] for h in (24, 25, 30)] == [[], ["a"], ["a", "b"]]
