"""Jobs over the star schema: loads, repairs, checks and analytics.

Each function takes a session and the folder holding the input tables.  The
warehouse tables there are the current version; jobs that load write their
new versions to a fresh folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack import schemas, session
from candlestack.operators import analytics as A
from candlestack.operators import differences, keys
from candlestack.operators import staging as S
from candlestack.operators import warehouse as W
from candlestack.operators.batches import load_order, newest_batch
from candlestack.operators.sizing import broadcast_if_small
from candlestack.plans import ingest
from candlestack.plans import warehouse_load as WL
from candlestack.sources import tables
from candlestack.sources.warehouse_store import WarehouseStore


def _wh(spark: SparkSession, root: str) -> W.Warehouse:
    session.prepare(spark)
    return tables.read_warehouse(spark, root)


def _tidy(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "tidy_batches")


def with_codes(wh: W.Warehouse) -> DataFrame:
    return W.fact_with_codes(wh.fact_candle, wh.dim_coin, wh.dim_currency, wh.dim_interval)


# ---------------------------------------------------------------- repair and checks

def dedupe_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact without duplicate candles, written as a new table."""
    return session.saved(W.dedupe_fact(_wh(spark, root).fact_candle), "fact-candle")


def fact_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return W.fact_duplicate_keys(_wh(spark, root).fact_candle)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return W.check_constraints(wh.tables(), tables.STORED_WAREHOUSE_NAMES)


def init_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create absent warehouse tables empty under ``root``; present ones are left untouched."""
    session.prepare(spark)
    counts = []
    for table, stored in tables.STORED_WAREHOUSE_NAMES.items():
        if not tables.has_table(spark, root, stored):
            spark.createDataFrame([], schemas.WAREHOUSE_TABLES[table]).write \
                .mode("errorifexists").parquet(tables.table_path(root, stored))
        counts.append((table, tables.read(spark, root, stored).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------- analytics

def daily_candles(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_candles(W.dedupe_fact(_wh(spark, root).fact_candle))


def daily_vwap(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return A.daily_vwap(W.dedupe_fact(wh.fact_candle), wh.dim_coin)


def hourly_returns(spark: SparkSession, root: str) -> DataFrame:
    return A.hourly_returns(W.dedupe_fact(_wh(spark, root).fact_candle))


def coin_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """How risky each coin series is: volatility, market beta and worst fall."""
    wh = _wh(spark, root)
    return A.risk_report(W.dedupe_fact(wh.fact_candle), wh.dim_coin)


def candle_gaps(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return A.candle_gaps(wh.fact_candle, wh.dim_coin)


def latest_close_per_coin(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return A.latest_close_per_coin(W.dedupe_fact(wh.fact_candle), wh.dim_coin, wh.dim_currency)


def latest_n_candles(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    return A.latest_n_candles(_wh(spark, root).fact_candle, n)


def weekly_activity(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return A.weekly_activity(wh.fact_candle, wh.dim_coin, wh.dim_time)


def approx_close_quantiles(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return A.approx_close_quantiles(wh.fact_candle, wh.dim_coin)


# ---------------------------------------------------------------- one load, step by step

def _newest(spark: SparkSession, root: str) -> DataFrame:
    return newest_batch(_tidy(spark, root))


def upsert_dim_coin(spark: SparkSession, root: str) -> DataFrame:
    """The coin dimension after upserting the newest batch's coins, written as a new table."""
    wh = _wh(spark, root)
    members = W.coin_members(_newest(spark, root))
    W.check_coin_members(members)
    floor, _, _ = WL.key_floors(wh)
    return session.saved(W.upsert_dim_coin(wh.dim_coin, members, floor), "dim-coin")


def insert_dim_currency(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    _, floor, _ = WL.key_floors(wh)
    return W.insert_dim_currency(wh.dim_currency, _newest(spark, root), floor)


def seed_dim_interval(spark: SparkSession, root: str) -> DataFrame:
    return W.seed_dim_interval(_wh(spark, root).dim_interval)


def insert_dim_time(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    staged = S.stage_strictly(_newest(spark, root))
    return W.insert_dim_time(wh.dim_time, W.batch_instants(staged))


def project_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    rows = _newest(spark, root)
    staged = S.stage_strictly(rows)
    coins, currencies, intervals, time_dim = WL.next_dimensions(wh, rows, staged)
    return W.project_fact_rows(staged, coins, currencies, intervals, time_dim)


def upsert_fact_candle(spark: SparkSession, root: str) -> DataFrame:
    """The next fact after merging the newest batch, keys shown as codes."""
    result = WL.load_batch(_wh(spark, root), _newest(spark, root))
    return with_codes(result.warehouse)


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ids a load of the newest batch gives its new coins, currencies, interval and candles."""
    wh = _wh(spark, root)
    result = WL.load_batch(wh, _newest(spark, root))
    nxt = result.warehouse

    def added(after: DataFrame, before: DataFrame, key: str, natural: list[str], table: str) -> DataFrame:
        new = after.join(before.select(key), key, "left_anti")
        text = F.concat_ws("|", *[F.col(c).cast("string") for c in natural])
        return new.select(F.lit(table).alias("table_name"), text.alias("natural_key"),
                          F.col(key).alias("surrogate_key"))

    return (added(nxt.dim_coin, wh.dim_coin, "coin_key", ["coin_code"], "dim_coin")
            .unionByName(added(nxt.dim_currency, wh.dim_currency, "currency_key", ["currency_code"],
                               "dim_currency"))
            .unionByName(added(nxt.dim_interval, wh.dim_interval, "interval_key", ["interval_name"],
                               "dim_interval"))
            .unionByName(added(nxt.fact_candle, wh.fact_candle, "candle_id", W.KEY, "fact_candle")))


def _batch_as_fact(staged: DataFrame) -> DataFrame:
    return staged.where(S.candle_key_present()).select(
        F.col("coin_id").alias("coin_code"), F.col("vs_currency").alias("currency_code"),
        F.col("open_time").alias("open_time_utc"), F.col("close_time").alias("close_time_utc"),
        *schemas.MEASURES, F.col("number_of_trades").cast("int").alias("number_of_trades"))


def _matched_candles(wh: W.Warehouse, staged: DataFrame) -> DataFrame:
    """The batch's candles that the fact holds, with the names of the columns in which they differ.

    Only the part of the fact in the batch's time range is read, and the
    batch is the side that is broadcast.
    """
    batch = _batch_as_fact(staged)
    bounds = batch.agg(F.min("open_time_utc"), F.max("open_time_utc")).first()
    near = W.dedupe_fact(W.opened_between(wh.fact_candle, *bounds))
    fact = W.fact_with_codes(near, wh.dim_coin, wh.dim_currency, wh.dim_interval) \
        .where(F.col("interval_name") == F.lit(W.ONE_HOUR[0]))
    key = ["coin_code", "currency_code", "open_time_utc"]
    new = broadcast_if_small(batch.select(*key, *[F.col(c).alias("_" + c) for c in W.TRACKED]))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_" + c)), F.lit(c)) for c in W.TRACKED]))
    return fact.join(new, key).select(*key, changed.alias("changed_columns"))


def changed_candles(spark: SparkSession, root: str) -> DataFrame:
    """The newest batch's candles that the fact holds with other values."""
    wh = _wh(spark, root)
    staged = session.materialize(S.stage_strictly(_newest(spark, root)))
    return _matched_candles(wh, staged).where(F.size("changed_columns") > 0)


def merge_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """What a load of the newest batch would insert, update, leave as it is and drop."""
    wh = _wh(spark, root)
    staged = session.materialize(S.stage_strictly(_newest(spark, root)))
    rows = staged.agg(F.count("*").alias("rows"), F.count_if(S.candle_key_present()).alias("keyed"))
    held = _matched_candles(wh, staged).agg(
        F.count("*").alias("matched"), F.count_if(F.size("changed_columns") > 0).alias("updates"))
    return rows.crossJoin(held).select(  # one row each
        (F.col("keyed") - F.col("matched")).alias("inserts"), "updates",
        (F.col("matched") - F.col("updates")).alias("unchanged"),
        (F.col("rows") - F.col("keyed")).alias("dropped_null_keys"))


def stale_coin_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stored coins whose labels differ from the single label the newest batch carries."""
    wh = _wh(spark, root)
    members = W.coin_members(_newest(spark, root))
    single = members.groupBy("coin_code").agg(F.count("*").alias("_n"),
                                              F.first("symbol").alias("batch_symbol"),
                                              F.first("name").alias("batch_name")).where("_n = 1")
    j = wh.dim_coin.join(single, "coin_code")
    stale = ~F.col("symbol").eqNullSafe(F.col("batch_symbol")) | ~F.col("name").eqNullSafe(F.col("batch_name"))
    return j.where(stale).select("coin_code", F.col("symbol").alias("stored_symbol"),
                                 F.col("name").alias("stored_name"), "batch_symbol", "batch_name")


# ---------------------------------------------------------------- whole loads

def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the newest batch as a new warehouse version; the next fact with codes.

    The stored tables under ``root`` are the current version.  The new
    version is written to a fresh folder under the shared work folder.
    """
    wh = _wh(spark, root)
    store = WarehouseStore(spark, session.fresh_folder(spark, "warehouse"), base=wh)
    version, _ = WL.load_newest_batch(_tidy(spark, root), store)
    return with_codes(store.read_version(version))


def replay_batches_into_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load every batch in modification order, each all-or-nothing; the final fact with codes."""
    wh = _wh(spark, root)
    store = WarehouseStore(spark, session.fresh_folder(spark, "warehouse"), base=wh)
    version = WL.replay_into_store(_tidy(spark, root), store)
    return with_codes(store.read_version(version))


def warehouse_differences(spark: SparkSession, root: str) -> DataFrame:
    """What loading all batches leaves different in the fact: candles added, changed and removed.

    The stored tables are committed as a first version, the loads as a second one.
    """
    wh = _wh(spark, root)
    store = WarehouseStore(spark, session.fresh_folder(spark, "warehouse"))
    before = store.commit(wh, {})
    after = WL.replay_into_store(_tidy(spark, root), store)
    return differences.fact_differences(store, before, after)


def exchange_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """From recorded responses to the star schema: extract every run to a CSV batch and load it from its file.

    Batches are loaded in the order of their run stamps, which their names
    carry.  Returns the final fact with codes.
    """
    wh = _wh(spark, root)
    out, rows = ingest.extract(spark, root)
    store = WarehouseStore(spark, f"{out}/warehouse", base=wh)
    version = WL.replay_into_store(rows.withColumn("batch_modified_at", F.lit("1970-01-01").cast("timestamp_ntz")), store)
    return with_codes(store.read_version(version))


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """For every batch the version that covers it and what its load changed, or the rules that refused it."""
    wh = _wh(spark, root)
    store = WarehouseStore(spark, session.fresh_folder(spark, "warehouse"), base=wh)
    WL.replay_into_store(_tidy(spark, root), store, record_history=True)
    return WL.read_history(store)


def candle_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every candle that loading the batches in order inserts, updates or deletes, as recorded with the new versions.

    Tables downstream follow by asking for the changes after the version they have.
    """
    wh = _wh(spark, root)
    store = WarehouseStore(spark, session.fresh_folder(spark, "warehouse"), base=wh)
    tidy = _tidy(spark, root)
    WL.replay_into_store(tidy, store, record_changes=True)
    changes = WL.read_changes(store)
    if changes is None:  # no batch at all
        changes = WL.candle_changes(wh, wh, tidy)
    order = keys.assign_surrogate_keys(tidy.groupBy("batch_file").agg(F.max(load_order()).alias("load_key")), "load_order", ["load_key"], 0)
    return changes.join(broadcast_if_small(order.select("batch_file", "load_order")), "batch_file").select(
        "load_order", "batch_file", "change", "changed_columns", *schemas.FACT_WITH_CODES)
