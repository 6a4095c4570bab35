"""Snapshot documents to tidy candle rows.

A snapshot document holds one coin of one run: a run stamp, the document's
coin, currency and source, and ``market_data``, its candles oldest first.
The candle's own coin wins over the document's; the document's stamp and
currency are copied onto every candle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack import schemas
from candlestack.functions import times

def skip_empty_snapshots(snapshots: DataFrame) -> DataFrame:
    """Documents that hold candles, with their candle count (null elements counted)."""
    return snapshots.where(F.size("market_data") > 0) \
        .select("snapshot_id", F.size("market_data").cast("int").alias("candles"))


def flatten_snapshots(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per candle element, position counting from 1 in list order.

    Null or empty lists give no rows; the document's coin and source are not
    used.  ``carry`` names further document columns to copy onto each row.
    """
    exploded = snapshots.select(
        "snapshot_id", *carry, "extracted_at_utc", "vs_currency",
        F.posexplode("market_data").alias("_pos", "_c"))
    return exploded.select(
        "snapshot_id", *carry,
        (F.col("_pos") + 1).cast("int").alias("position"),
        "extracted_at_utc", "vs_currency",
        "_c.coin_id", "_c.symbol", "_c.name", "_c.open_time", "_c.close_time",
        "_c.open_price", "_c.high_price", "_c.low_price", "_c.close_price",
        "_c.volume", "_c.quote_asset_volume", "_c.number_of_trades",
    )


def conform_tidy_schema(df: DataFrame) -> DataFrame:
    """Exactly the 14 tidy columns in order: extras dropped, absent ones null."""
    present = set(df.columns)
    return df.select(*[
        (F.col(n).cast(t) if n in present else F.lit(None).cast(t)).alias(n)
        for n, t in schemas.TIDY_COLUMNS
    ])


def stamp_readable(c: Column, iso_too: bool) -> Column:
    """A compact run stamp naming a real time (or, if ``iso_too``, ISO text)."""
    readable = times.compact_stamp_to_ntz(c).isNotNull()
    if iso_too:
        readable = readable | times.iso_text_to_ntz(c).isNotNull()
    return readable


def stamps_all_parse(df: DataFrame, stamp_col: str = "extracted_at_utc", iso_too: bool = False) -> bool:
    """True when every non-null stamp of ``df`` is readable.

    The stamp conversion is all-or-nothing per column: one bad value leaves
    the whole column as it was.  The check stops at the first bad value.
    """
    c = F.col(stamp_col)
    bad = df.where(c.isNotNull() & ~stamp_readable(c, iso_too)).limit(1).count()
    return bad == 0


def stamp_to_iso(c: Column, convert: bool | Column) -> Column:
    """Compact stamps to ISO text when ``convert``; ISO text passes unchanged."""
    iso = F.coalesce(times.ntz_to_iso(times.compact_stamp_to_ntz(c)), c)
    if isinstance(convert, bool):
        return iso if convert else c
    return F.when(convert, iso).otherwise(c)


def snapshots_to_tidy(snapshots: DataFrame) -> DataFrame:
    """The tidy table of all documents: epoch times and run stamps as ISO text.

    Documents landed twice give their rows twice.  With no documents the
    result is empty with the same 14 columns.
    """
    rows = flatten_snapshots(snapshots)
    convert = stamps_all_parse(snapshots.where(F.size("market_data") > 0))
    tidy = rows.select(
        stamp_to_iso(F.col("extracted_at_utc"), convert).alias("extracted_at_utc"),
        "coin_id", "symbol", "name", "vs_currency",
        times.epoch_ms_to_iso("open_time").alias("open_time"),
        times.epoch_ms_to_iso("close_time").alias("close_time"),
        *schemas.MEASURES, "number_of_trades",
    )
    return conform_tidy_schema(tidy)


def compact_stamps_to_iso(snapshots: DataFrame) -> DataFrame:
    """Each document's run stamp as ISO text, all or nothing over the table."""
    c = F.col("extracted_at_utc")
    good = times.compact_stamp_to_ntz(c)
    bad = snapshots.where(c.isNotNull() & good.isNull()).limit(1).count()
    stamp = c if bad else times.ntz_to_iso(good)
    return snapshots.select("snapshot_id", stamp.alias("stamp"))


def candle_epochs_to_iso(snapshots: DataFrame) -> DataFrame:
    """Every distinct candle open or close epoch ms with its ISO text."""
    candles = snapshots.select(F.explode("market_data").alias("c"))
    values = candles.select(F.explode(F.array("c.open_time", "c.close_time")).alias("epoch_ms"))
    distinct = values.where(F.col("epoch_ms").isNotNull()).distinct()
    return distinct.select("epoch_ms", times.epoch_ms_to_iso("epoch_ms").alias("iso"))


def snapshot_coin_mismatch(snapshots: DataFrame) -> DataFrame:
    """Documents whose candles name another coin than the document (null-safe)."""
    c = snapshots.select("snapshot_id", F.col("coin_id").alias("document_coin"),
                         F.explode("market_data").alias("_c"))
    c = c.select("snapshot_id", "document_coin", F.col("_c.coin_id").alias("candle_coin"))
    return (c.where(~F.col("candle_coin").eqNullSafe(F.col("document_coin")))
            .groupBy("snapshot_id", "document_coin", "candle_coin")
            .agg(F.count("*").alias("candles")))


def late_snapshots(snapshots: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Documents that landed more than ``threshold_seconds`` after their run."""
    run = times.compact_stamp_to_ntz(F.col("extracted_at_utc"))
    lag_us = F.timestamp_diff("MICROSECOND", run, F.col("landed_at"))
    return snapshots.where(run.isNotNull() & (lag_us > F.lit(threshold_seconds * 1_000_000))) \
        .select("snapshot_id", "coin_id",
                F.timestamp_diff("SECOND", run, F.col("landed_at")).cast("long").alias("lag_seconds"))


def duplicate_snapshot_files(snapshots: DataFrame) -> DataFrame:
    """File names landed more than once and whether all copies agree."""
    content = F.struct("extracted_at_utc", "coin_id", "vs_currency", "source", "market_data")
    g = snapshots.groupBy("file_name").agg(
        F.count("*").alias("copies"),
        F.count_distinct(content).alias("_versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    return g.where(F.col("copies") >= 2).select(
        "file_name", "copies", (F.col("_versions") == 1).alias("identical"),
        "first_landed", "last_landed")


def newest_candle_values(snapshots: DataFrame) -> DataFrame:
    """One row per candle with the values of the newest extraction carrying it.

    The winner has the greatest stamp (as text, null lowest), then the latest
    landing, the largest snapshot id and the lowest position.  ``max_by``
    aggregates partially before the shuffle, so a hot coin costs no more
    than any other.
    """
    rows = flatten_snapshots(snapshots, carry=("landed_at",))
    rows = rows.where(F.col("coin_id").isNotNull() & F.col("open_time").isNotNull())
    order = F.struct("extracted_at_utc", "landed_at", "snapshot_id", (-F.col("position")).alias("p"))
    value_cols = ["close_time", *schemas.MEASURES, "number_of_trades", "snapshot_id"]
    g = rows.groupBy("coin_id", "vs_currency", "open_time").agg(
        F.max_by(F.struct(*value_cols), order).alias("w"))
    return g.select("coin_id", "vs_currency", "open_time", *[F.col("w")[c].alias(c) for c in value_cols])
