"""Jobs over recorded exchange responses and landed snapshot documents.

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack import schemas, session
from candlestack.functions import labels as L
from candlestack.functions import times
from candlestack.operators import requests as R
from candlestack.operators import tidy as T
from candlestack.operators.sizing import broadcast_if_small
from candlestack.sources import csv, snapshots, tables


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "kline_payloads")


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "coin_pairs")


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "raw_snapshots")


def resolve_pair(spark: SparkSession, root: str) -> DataFrame:
    """Each requested coin slug with the exchange pair it is fetched by."""
    session.prepare(spark)
    slugs = _payloads(spark, root).select("coin_slug").distinct()
    return L.resolve_pairs(slugs, _pairs(spark, root)).select("coin_slug", "pair")


def coin_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display symbol and name of each requested coin, from its slug and pair."""
    session.prepare(spark)
    p = resolve_pair(spark, root)
    return p.select("coin_slug", L.coin_symbol(F.col("pair")).alias("symbol"),
                    L.coin_name(F.col("coin_slug")).alias("name"))


def run_stamp_text(spark: SparkSession, root: str) -> DataFrame:
    """Each payload's receive time in the compact stamp form that names runs and files."""
    session.prepare(spark)
    return _payloads(spark, root).select("payload_id", times.ntz_to_compact("received_at").alias("stamp"))


def decode_klines(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per kline of every successful response body that decodes."""
    session.prepare(spark)
    return R.decoded_klines(_payloads(spark, root))


def fetch_klines_replay(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded request replayed under the retry policy."""
    session.prepare(spark)
    return R.fetch_report(_payloads(spark, root), _pairs(spark, root))


def payload_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every failed request with the reason the extractor would stop on."""
    session.prepare(spark)
    return R.failed_requests(_payloads(spark, root))


def payloads_to_tidy(spark: SparkSession, root: str) -> DataFrame:
    """Tidy candle rows of every run whose requests all succeeded, extracted to CSV batches and read back."""
    return extract(spark, root)[1].select(*schemas.TIDY_NAMES)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per completed run: snapshot files landed and tidy rows written."""
    session.prepare(spark)
    return R.run_summaries(_payloads(spark, root))


def skip_empty_snapshots(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return T.skip_empty_snapshots(_snapshots(spark, root))


def flatten_snapshots(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return T.flatten_snapshots(_snapshots(spark, root))


def snapshots_to_tidy(spark: SparkSession, root: str) -> DataFrame:
    """All landed documents as the 14-column tidy table with ISO text times."""
    session.prepare(spark)
    return T.snapshots_to_tidy(_snapshots(spark, root))


def epoch_ms_to_iso(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return T.candle_epochs_to_iso(_snapshots(spark, root))


def compact_stamp_to_iso(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return T.compact_stamps_to_iso(_snapshots(spark, root))


def snapshot_coin_mismatch(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return T.snapshot_coin_mismatch(_snapshots(spark, root))


def late_snapshots(spark: SparkSession, root: str, threshold_seconds: int = 3600) -> DataFrame:
    session.prepare(spark)
    return T.late_snapshots(_snapshots(spark, root), threshold_seconds)


def duplicate_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return T.duplicate_snapshot_files(_snapshots(spark, root))


def newest_candle_values(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return T.newest_candle_values(_snapshots(spark, root))


def extract_to_csv(spark: SparkSession, payloads: DataFrame, pairs: DataFrame, landing_root: str,
                   batches_root: str) -> DataFrame:
    """The extract-to-CSV job over recorded responses.

    Lands one snapshot document per landed request (JSON Lines, one folder
    per run), flattens the landed documents of completed runs into tidy rows
    and writes one CSV batch per run.  Returns, per run, the files landed,
    the rows written and the batch name, or the failed request that stopped
    it and why.
    """
    session.prepare(spark)
    outcomes = session.materialize(R.request_outcomes(payloads))
    snapshots.write_snapshots(R.documents(payloads, R.landed_requests(outcomes), pairs), landing_root)
    summary = R.summaries(outcomes)
    landed = snapshots.read_snapshots(spark, landing_root)
    docs = landed.join(broadcast_if_small(summary.select("run_stamp", "batch_file")), "run_stamp")
    rows = T.flatten_snapshots(docs.withColumn("snapshot_id", F.lit(0).cast("long")), carry=("batch_file",))
    tidy = rows.select(
        "batch_file",
        T.stamp_to_iso(F.col("extracted_at_utc"), True).alias("extracted_at_utc"),
        "coin_id", "symbol", "name", "vs_currency",
        times.epoch_ms_to_iso("open_time").alias("open_time"),
        times.epoch_ms_to_iso("close_time").alias("close_time"),
        "open_price", "high_price", "low_price", "close_price", "volume", "quote_asset_volume",
        "number_of_trades")
    csv.write_batches(tidy, batches_root)
    failed = outcomes.where(~F.col("ok")).groupBy("run_stamp").agg(F.min_by(F.struct(
        F.col("coin_slug").alias("failed_coin"), R.failure_reason(F.col("status"), F.col("problem")).alias("reason")),
        F.struct("first_received", "coin_slug")).alias("_f"))
    return summary.unionByName(failed.select("run_stamp", "_f.*"), allowMissingColumns=True)


def extract(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Extract all recorded responses under ``root`` to a new folder, and write the report there.

    Returns the folder, with ``snapshots``, ``batches`` and ``runs`` in it,
    and the rows of the batches as read back from their files.
    """
    out = session.fresh_folder(session.prepare(spark), "extract")
    extract_to_csv(spark, _payloads(spark, root), _pairs(spark, root), f"{out}/snapshots", f"{out}/batches") \
        .write.parquet(f"{out}/runs")
    return out, csv.read_batches(spark, f"{out}/batches")
