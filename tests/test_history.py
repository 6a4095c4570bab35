"""Histories of whole tables against the same rules in plain Python, and on made-up rows."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from candlestack.functions import times
from candlestack.operators import activity, averages, label_history
from candlestack.operators import warehouse as W
from candlestack.plans import history
from candlestack.sources import tables

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def plain_ranges(rows):
    """``(coin, time, modified, file, name, symbol)`` to ranges."""
    seen, out = {}, set()
    for coin, at, *label in rows:
        seen[coin, at] = max(seen.get((coin, at), tuple(label)), tuple(label))
    for coin, own in groupby(sorted(seen.items()), lambda s: s[0][0]):
        starts = []
        for (_, at), label in own:
            if not starts or starts[-1][1] != label[2:]:
                starts.append((at, label[2:]))
        for (at, (name, symbol)), following in zip(starts, [*starts[1:], (None,)]):
            out.add((coin, symbol, name, at, following[0]))
    return out


def stamp(text):
    for form in ("%Y-%m-%dT%H:%M:%SZ", "%Y%m%dT%H%M%SZ"):
        try:
            return datetime.strptime(text, form)
        except (TypeError, ValueError):
            pass


@SCALES
def test_label_history_and_candles_with_past_labels(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    tidy = tables.read(spark, folder, "tidy_batches").where("coin_id is not null and symbol is not null and name is not null").select(
        "coin_id", "extracted_at_utc", "batch_modified_at", "batch_file", "name", "symbol").distinct().collect()
    expected = plain_ranges([(r[0], stamp(r[1]), *r[2:]) for r in tidy if stamp(r[1])])
    rows = [tuple(r) for r in history.coin_label_history(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected

    wh, by_coin = tables.read_warehouse(spark, folder), defaultdict(list)
    for coin, symbol, name, at, _ in expected:
        by_coin[coin].append((at, symbol, name))
    coins, found = dict(wh.dim_coin.select("coin_key", "coin_code").collect()), history.candles_with_past_labels(spark, folder).collect()
    fact = {r["candle_id"]: r for r in W.dedupe_fact(wh.fact_candle).collect() if r["coin_key"] in coins}
    assert sorted(r["candle_id"] for r in found) == sorted(fact)
    for r in found:
        past = [p for p in by_coin[r["coin_code"]] if r["close_time_utc"] and p[0] <= r["close_time_utc"]]
        at, symbol, name = max(past, default=(None, None, None))
        assert (r["coin_code"], r["valid_from"], r["symbol"], r["name"]) == (coins[fact[r["candle_id"]]["coin_key"]], at, symbol, name)


def test_a_late_batch_corrects_the_ranges_it_touches(spark):
    def seen(*rows):
        return label_history.newest(spark.createDataFrame(
            [(coin, datetime(2025, 1, d), (datetime(2025, 2, 1), "f", label, label)) for coin, d, label in rows],
            "coin_id string, valid_from timestamp_ntz, label struct<batch_modified_at:timestamp_ntz,batch_file:string,name:string,symbol:string>"))
    known, late = [("a", 1, "x"), ("a", 3, "x"), ("a", 9, "y"), ("b", 1, "x")], [("a", 2, "y"), ("a", 5, "y")]
    merged, found = label_history.absorb(seen(*known), label_history.ranges(seen(*known)), seen(*late))
    days = sorted((r["coin_id"], r["name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in found.collect())
    assert days == [("a", "x", 1, 2), ("a", "x", 3, 5), ("a", "y", 2, 3), ("a", "y", 5, None), ("b", "x", 1, None)]
    assert merged.count() == 6


@SCALES
def test_activity_of_every_level(spark, data_dir, scale):
    fact, groups = W.dedupe_fact(tables.read_warehouse(spark, f"{data_dir}/{scale}").fact_candle).collect(), defaultdict(list)
    for r in fact:
        day = r["open_time_utc"] and r["open_time_utc"].date()
        week = day and day - timedelta(days=day.weekday())
        for who, keys in (("coin", (r["currency_key"], r["coin_key"])), ("currency", (r["currency_key"], None)), ("all", (None, None))):
            for period, start in (("day", day), ("week", week), ("total", None)):
                groups[who, period, *keys, start].append(r)

    def total(rows, name):
        known = [r[name] for r in rows if r[name] is not None]
        return sum(known) if known else None
    expected = {(*k, len(rows), len({r["coin_key"] for r in rows} - {None}), total(rows, "quote_asset_volume"), total(rows, "number_of_trades"))
                for k, rows in groups.items()}
    found = [tuple(r) for r in history.activity_levels(spark, f"{data_dir}/{scale}").collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert activity.activity_levels(tables.read_warehouse(spark, f"{data_dir}/{scale}").fact_candle.limit(0)).collect() == []


@SCALES
def test_active_coins_are_close_to_an_exact_count(spark, data_dir, scale):
    tidy, coins = tables.read(spark, f"{data_dir}/{scale}", "tidy_batches"), defaultdict(set)
    for r in tidy.select("coin_id", times.candle_instant(F.col("open_time")).cast("date").alias("day")).distinct().collect():
        if r["coin_id"] is not None and r["day"]:
            coins[r["day"]].add(r["coin_id"])
    expected = {(day, span): len(set().union(*(coins.get(day - timedelta(days=k), ()) for k in range(span)))) for day in coins for span in (7, 30)}
    found = {(r["day"], r["span_days"]): r["coins"] for r in history.approx_active_coins(spark, f"{data_dir}/{scale}").collect()}
    assert set(found) == set(expected)
    assert sum(abs(n - expected[k]) <= 0.05 * expected[k] for k, n in found.items()) >= 0.95 * len(found)


def plain_averages(rows):
    out, last = {}, {}
    for *series, at, price in sorted(rows):
        before = last.get(tuple(series), (float(price),) * 3)
        last[tuple(series)] = now = tuple(a + 2 / (n + 1) * (float(price) - a) for a, n in zip(before, averages.SPANS))
        out[*series, at, price] = now
    return out


@SCALES
def test_averages_equal_a_plain_loop(spark, data_dir, scale):
    needed = [*averages.SERIES, "open_time_utc", "close_price"]
    fact = W.dedupe_fact(tables.read_warehouse(spark, f"{data_dir}/{scale}").fact_candle).select(*needed).collect()
    expected = plain_averages([tuple(r) for r in fact if None not in tuple(r)])
    found = {tuple(r)[:5]: tuple(r)[5:] for r in history.exponential_averages(spark, f"{data_dir}/{scale}").collect()}
    assert set(found) == set(expected)
    assert all(a == pytest.approx(b, rel=1e-9) for k in found for a, b in zip(found[k], expected[k]))


def test_equal_prices_stay_as_they_are(spark):
    rows = [(1, 1, 1, datetime(2025, 1, 1) + timedelta(hours=5 * h), Decimal("0.1")) for h in range(60)]
    fact = spark.createDataFrame(rows, "coin_key long, currency_key long, interval_key long, open_time_utc timestamp_ntz, close_price decimal(38,8)")
    assert {tuple(r)[5:] for r in averages.exponential_averages(fact).collect()} == {(0.1, 0.1, 0.1)}
