"""Column layouts of every shape a candle takes on its way to the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Tidy table: the 14 columns, in this order, that the flattening step writes.
TIDY_COLUMNS: list[tuple[str, T.DataType]] = [
    ("extracted_at_utc", T.StringType()),
    ("coin_id", T.StringType()),
    ("symbol", T.StringType()),
    ("name", T.StringType()),
    ("vs_currency", T.StringType()),
    ("open_time", T.StringType()),
    ("close_time", T.StringType()),
    ("open_price", T.DoubleType()),
    ("high_price", T.DoubleType()),
    ("low_price", T.DoubleType()),
    ("close_price", T.DoubleType()),
    ("volume", T.DoubleType()),
    ("quote_asset_volume", T.DoubleType()),
    ("number_of_trades", T.LongType()),
]
TIDY_NAMES = [n for n, _ in TIDY_COLUMNS]
TIDY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TIDY_COLUMNS])

# Measures carried from a candle into the fact, in fact column order.
MEASURES = ["open_price", "high_price", "low_price", "close_price", "volume", "quote_asset_volume"]
TIME_COLUMNS = ["extracted_at_utc", "open_time", "close_time"]

# Money columns are decimal(38,8) from staging on.
MONEY = T.DecimalType(38, 8)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Staging: the tidy columns typed strictly.
STAGING_SCHEMA = T.StructType(
    [T.StructField(n, T.TimestampNTZType(), True) if n in TIME_COLUMNS
     else T.StructField(n, MONEY, True) if n in MEASURES
     else T.StructField(n, t, True)
     for n, t in TIDY_COLUMNS]
)

# One candle inside a snapshot document, as the extractor writes it.
CANDLE_STRUCT = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("close_time", T.LongType()),
    T.StructField("quote_asset_volume", T.DoubleType()),
    T.StructField("number_of_trades", T.LongType()),
])

# A landed snapshot document (one coin in one run).
SNAPSHOT_DOCUMENT = T.StructType([
    T.StructField("extracted_at_utc", T.StringType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("vs_currency", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("market_data", T.ArrayType(CANDLE_STRUCT)),
])

# Warehouse tables as stored.
DIM_COIN = T.StructType([
    T.StructField("coin_key", T.LongType()),
    T.StructField("coin_code", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
])
DIM_CURRENCY = T.StructType([
    T.StructField("currency_key", T.LongType()),
    T.StructField("currency_code", T.StringType()),
])
DIM_INTERVAL = T.StructType([
    T.StructField("interval_key", T.LongType()),
    T.StructField("interval_name", T.StringType()),
    T.StructField("interval_seconds", T.IntegerType()),
])
DIM_TIME = T.StructType([
    T.StructField("time_id", T.LongType()),
    T.StructField("ts_utc", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("week_of_year", T.IntegerType()),
])
FACT_CANDLE = T.StructType(
    [T.StructField("candle_id", T.LongType()),
     T.StructField("coin_key", T.LongType()),
     T.StructField("currency_key", T.LongType()),
     T.StructField("interval_key", T.LongType()),
     T.StructField("open_time_utc", T.TimestampNTZType()),
     T.StructField("close_time_utc", T.TimestampNTZType())]
    + [T.StructField(m, MONEY) for m in MEASURES]
    + [T.StructField("number_of_trades", T.IntegerType())]
)
FACT_KEY = ["coin_key", "currency_key", "interval_key", "open_time_utc"]
# Columns a fact upsert overwrites and compares, in schema order.
FACT_TRACKED = ["close_time_utc", *MEASURES, "number_of_trades"]

# The five warehouse tables and their layouts, in load order.
WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "dim_coin": DIM_COIN,
    "dim_currency": DIM_CURRENCY,
    "dim_interval": DIM_INTERVAL,
    "dim_time": DIM_TIME,
    "fact_candle": FACT_CANDLE,
}

# Output of a fact with its keys replaced by dimension codes.
FACT_WITH_CODES = ["candle_id", "coin_code", "currency_code", "interval_name", "open_time_utc",
                   "close_time_utc", *MEASURES, "number_of_trades"]
