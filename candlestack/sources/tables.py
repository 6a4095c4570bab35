"""Reading the input tables: one Parquet file or folder per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestack.operators.warehouse import Warehouse, conform
from candlestack import schemas
from candlestack.sources import fs

# Names of the stored warehouse tables in an input root, per warehouse table.
STORED_WAREHOUSE_NAMES = {
    "dim_coin": "warehouse_coins",
    "dim_currency": "warehouse_currencies",
    "dim_interval": "warehouse_intervals",
    "dim_time": "warehouse_times",
    "fact_candle": "warehouse_candles",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    return fs.exists(spark, table_path(root, name))


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse as stored under ``root``; an absent table reads as empty."""
    frames = {}
    for table, stored in STORED_WAREHOUSE_NAMES.items():
        schema = schemas.WAREHOUSE_TABLES[table]
        if has_table(spark, root, stored):
            frames[table] = conform(read(spark, root, stored), schema)
        else:
            frames[table] = spark.createDataFrame([], schema)
    return Warehouse(**frames)


def stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream: every file that appears is read once, oldest first.

    A table stored as a single file is addressed by a one-item glob, so the
    file source watches its folder for that name.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    target = path if fs.is_dir(spark, path) else f"{root.rstrip('/')}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(target)
