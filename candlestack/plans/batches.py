"""Jobs over the tidy batch table: checks before loading, coverage and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestack import session
from candlestack.operators import batches as B
from candlestack.operators import staging as S
from candlestack.operators import tidy as T
from candlestack.sources import tables


def _tidy(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "tidy_batches")


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return B.latest_batch(_tidy(spark, root))


def stage_newest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The newest batch typed strictly and written as the staging table.

    Any value that does not fit fails the job before a table is written.
    """
    session.prepare(spark)
    path = session.fresh_folder(spark, "staging")
    S.stage_strictly(B.newest_batch(_tidy(spark, root))).write.parquet(path)
    return spark.read.parquet(path)


def conform_tidy_schema(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return T.conform_tidy_schema(_tidy(spark, root))


def staging_violations(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return S.staging_violations(_tidy(spark, root))


def batch_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return S.batch_key_conflicts(_tidy(spark, root))


def batch_load_readiness(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return S.batch_readiness(_tidy(spark, root))


def null_key_rows(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return S.null_key_rows(_tidy(spark, root))


def trade_count_overflow(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return S.trade_count_overflow(_tidy(spark, root))


def distinct_candle_times(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return B.distinct_candle_times(_tidy(spark, root))


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return B.calendar_parts(_tidy(spark, root))


def time_key(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return B.time_keys(_tidy(spark, root))


def distinct_currencies(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return B.distinct_currencies(_tidy(spark, root))


def distinct_coin_members(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return B.distinct_coin_members(_tidy(spark, root))


def coin_coverage(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return B.coin_coverage(_tidy(spark, root))


def candle_revisions(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return B.candle_revisions(_tidy(spark, root))


def batch_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return B.batch_overlap_report(_tidy(spark, root))


def approx_distinct_coins_per_day(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return B.approx_distinct_coins_per_day(_tidy(spark, root))


def approx_heavy_coins(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return B.heavy_coins(_tidy(spark, root))


def ohlc_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Tidy rows with contradictory prices or negative volumes, per batch."""
    session.prepare(spark)
    return S.ohlc_consistency(_tidy(spark, root))


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Requests (start time, limit) that would fill the holes in each coin's tidy candles."""
    from candlestack.operators.analytics import refetch_plan as plan

    session.prepare(spark)
    return plan(_tidy(spark, root))
