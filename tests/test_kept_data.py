"""Rows and changes that a job must not lose.  All rows are made up."""

import datetime as dt

import pytest

from candlestack import schemas
from candlestack.functions import times
from candlestack.sources import csv


def tidy(spark, rows):
    """Rows of (batch minute, coin, name, open hour, close price)."""
    out = []
    for minute, coin, name, hour, price in rows:
        open_time = f"2025-01-0{1 + hour // 24}T{hour % 24:02d}"
        out.append((f"b{minute:02d}.csv", dt.datetime(2025, 2, 1, 0, minute), "2025-02-01T00:00:00Z", coin, coin, name, "usd",
                    f"{open_time}:00:00Z", f"{open_time}:59:59Z", price, price, price, price, 1.0, 1.0, 5))
    fields = ", ".join(["batch_file string, batch_modified_at timestamp_ntz",
                        *[f"{f.name} {f.dataType.simpleString()}" for f in schemas.TIDY_SCHEMA]])
    return spark.createDataFrame(out, fields)


def closes(store):
    return {(r[0].hour, float(r[1])) for r in store.current()[1].fact_candle.select("open_time_utc", "close_price").collect()}


def test_long_and_negative_epochs_convert(spark):
    rows = {"-1000": "1969-12-31 23:59:59", "1736150400000": "2025-01-06 08:00:00", "1736150400\n": None, "9" * 30: None,
            "2025-01-06T08:00:00Z\n": None, "x": None}
    df = spark.createDataFrame([(t,) for t in [*rows, "1736150400000000"]], "t string").select(
        "t", times.candle_instant("t").cast("string").alias("v"))
    found = {r["t"]: r["v"] for r in df.collect()}
    assert found.pop("1736150400000000").startswith("+56986") and found == rows


def test_a_row_of_column_names_is_data(spark, tmp_path):
    (tmp_path / "batch_file=a.csv").mkdir()
    (tmp_path / "batch_file=a.csv" / "x.csv").write_text("coin_id,name\nvolume,\nsymbol,name\n")
    rows = csv.scan_by_header(spark, str(tmp_path)).select("coin_id", "name").collect()
    assert sorted(map(tuple, rows), key=str) == [("symbol", "name"), ("volume", None)]


GOOD = '[1,"1.5","2","1","1.5","9",2,"8",3,"0","0","0"]'
