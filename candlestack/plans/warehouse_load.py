"""Warehouse loads: one batch all-or-nothing, or many batches replayed in order.

``load_batch`` follows one load statement by statement: check the batch,
stage it strictly, repair duplicate candles, upsert coins, add currencies,
the interval and times, then merge the candles against the next dimensions.
Nothing is written until every check has passed.

``replay_batches`` gives the state after loading many batches one by one,
without running one job per batch.  Whether a batch loads depends only on
the batch itself, so the replay finds the loadable batches in one pass and
then, for every coin and candle, keeps the values of the last loadable batch
naming it and the key order of the first.  That equals the sequential
result: each load overwrites with the batch's values, and ids increase with
load order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack import schemas, session
from candlestack.functions import times
from candlestack.operators import staging
from candlestack.operators import warehouse as W
from candlestack.operators.batches import load_order, newest_batch_name
from candlestack.operators.keys import assign_surrogate_keys, next_key_floor
from candlestack.operators.sizing import broadcast_if_small
from candlestack.session import materialize
from candlestack.sources.warehouse_store import WarehouseStore


HISTORY = "load_history"
CHANGES = "candle_changes"


@dataclass
class LoadResult:
    warehouse: W.Warehouse
    inserts: int
    updates: int
    touched_dates: list | None = None
    #: All candles of the touched dates, where the rest of the fact is not read for them.
    touched_fact: DataFrame | None = None
    #: Whether a load that changed no candle changed a dimension.
    members_changed: bool = False

    @property
    def changed(self) -> bool:
        return self.inserts > 0 or self.updates > 0 or self.members_changed


def key_floors(wh: W.Warehouse) -> tuple[int, int, int]:
    """Floors for new coin, currency and candle keys.

    Coin and currency keys start above every dimension key and every key the
    fact refers to, so a fact row pointing at a missing member never gets
    attached to a new one.  A committed version knows the fact's keys; else
    it is scanned once, for all three maxima.
    """
    coin, currency, candle = wh.largest_keys()
    return (max(next_key_floor(wh.dim_coin.select("coin_key")), coin),
            max(next_key_floor(wh.dim_currency.select("currency_key")), currency), candle)


def merge_candles(wh: W.Warehouse, incoming: DataFrame, dedupe: bool, id_floor: int,
                  id_order: list[str] | None = None) -> tuple[W.FactMerge, list | None, DataFrame | None]:
    """Merge ``incoming`` into the fact of ``wh``; also the dates this touches and all their candles.

    The duplicate repair may touch any date.  Without it only the dates of
    the incoming candles are opened, where the warehouse keeps them apart.
    """
    if dedupe:
        return W.upsert_fact_candle(W.dedupe_fact(wh.fact_candle), incoming, id_floor, id_order), None, None
    dates = open_dates(incoming)
    touched, rest = wh.split_fact(dates)
    merge = W.upsert_fact_candle(touched, incoming, id_floor, id_order)
    if rest is None:
        return merge, dates, None
    return W.FactMerge(merge.fact.unionByName(rest), merge.inserts, merge.updates), dates, merge.fact


def next_dimensions(wh: W.Warehouse, batch_rows: DataFrame, staged: DataFrame,
                    interval=W.ONE_HOUR, floors: tuple[int, int, int] | None = None
                    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four dimensions after upserting one batch's members."""
    coin_floor, cur_floor, _ = floors or key_floors(wh)
    members = W.coin_members(batch_rows)
    W.check_coin_members(members)
    coins = materialize(W.upsert_dim_coin(wh.dim_coin, members, coin_floor))
    currencies = materialize(W.insert_dim_currency(wh.dim_currency, batch_rows, cur_floor))
    intervals = materialize(W.seed_dim_interval(wh.dim_interval, *interval))
    time_dim = materialize(W.insert_dim_time(wh.dim_time, W.batch_instants(staged)))
    return coins, currencies, intervals, time_dim


def load_batch(wh: W.Warehouse, batch_rows: DataFrame, dedupe: bool = True,
               interval=W.ONE_HOUR) -> LoadResult:
    """The warehouse after loading one tidy batch; raises ``LoadError`` and changes nothing on failure.

    The batch is written once to the shared work folder (the staging
    table), so every check and join after that reads the small staged
    table instead of the batch table it came from.
    """
    batch_rows = materialize(batch_rows.select(*schemas.TIDY_NAMES))
    staging.check_batch(batch_rows)
    return load_typed(wh, batch_rows, materialize(staging.typed(batch_rows)), dedupe, interval)


def load_typed(wh: W.Warehouse, batch_rows: DataFrame, staged: DataFrame, dedupe: bool = True,
               interval=W.ONE_HOUR) -> LoadResult:
    """The warehouse after loading rows that are known to be good.

    ``batch_rows`` names the coins and currencies, ``staged`` holds the typed
    candles; both are read several times.
    """
    floors = key_floors(wh)
    coins, currencies, intervals, time_dim = next_dimensions(wh, batch_rows, staged, interval, floors)
    incoming = materialize(W.project_fact_rows(staged, coins, currencies, intervals, time_dim, interval[0]))
    validate(coins, currencies, intervals, time_dim, incoming)
    merge, dates, touched = merge_candles(wh, incoming, dedupe, floors[2])
    nxt = W.Warehouse(coins, currencies, intervals, time_dim, merge.fact)
    # Asked only where the candles do not already call for a new version.
    members_changed = merge.inserts == merge.updates == 0 and _members_differ(wh, nxt)
    return LoadResult(nxt, merge.inserts, merge.updates, dates, touched, members_changed)


def _members_differ(before: W.Warehouse, after: W.Warehouse) -> bool:
    """Whether any dimension of ``after`` holds a row that ``before`` lacks."""
    old = before.tables()
    return any(not df.exceptAll(W.conform(old[t], schemas.WAREHOUSE_TABLES[t])).isEmpty()
               for t, df in after.tables().items() if t != "fact_candle")


def validate(coins: DataFrame, currencies: DataFrame, intervals: DataFrame, time_dim: DataFrame,
             incoming: DataFrame) -> None:
    """Check the next dimensions and the incoming candles before anything is written.

    Every dimension column must be non-null and every incoming candle must
    carry all its keys and both times.  Keys and codes are unique by
    construction (new members are anti-joined against the dimension and
    keyed above its largest key), so no distinct count is repeated here.
    One job over the small tables; the stored fact is not rescanned.
    """
    def nulls(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
        missing = F.lit(False)
        for c in cols:
            missing = missing | F.col(c).isNull()
        return df.agg(F.lit(name).alias("table"), F.count_if(missing).alias("bad"))

    stats = (nulls("dim_coin", coins, coins.columns)
             .unionByName(nulls("dim_currency", currencies, currencies.columns))
             .unionByName(nulls("dim_interval", intervals, intervals.columns))
             .unionByName(nulls("dim_time", time_dim, time_dim.columns))
             .unionByName(nulls("fact_candle", incoming, [*W.KEY, "close_time_utc"])))
    broken = [r["table"] for r in stats.where(F.col("bad") > 0).collect()]
    if broken:
        raise staging.LoadError("constraint", "missing values in " + ", ".join(broken))


def open_dates(incoming: DataFrame) -> list:
    """The open dates of the candles a load writes (one small aggregate)."""
    return [r[0] for r in incoming.select(F.to_date("open_time_utc")).distinct().collect()]


def load_newest_batch(tidy: DataFrame, store: WarehouseStore) -> tuple[int, LoadResult]:
    """Load the newest batch into ``store`` as one new version.

    The duplicate repair runs until a version records that the natural key
    holds; an unchanged reload writes nothing.
    """
    name, _ = newest_batch_name(tidy)
    rows = tidy.where(F.col("batch_file") == F.lit(name))
    version, wh, manifest = store.current()
    result = load_batch(wh, rows, dedupe=not manifest.get("key_enforced", False))
    if result.changed or version == 0:
        version = store.commit(result.warehouse, {"batch": name, "key_enforced": True,
                                                  "inserts": result.inserts, "updates": result.updates},
                               touched_dates=result.touched_dates, touched_fact=result.touched_fact)
    return version, result


# ---------------------------------------------------------------- replay

FAILURE_ORDER = ["bad_time_text", "bad_measure", "label_conflict", "null_label", "repeated_candle",
                 "trade_overflow"]

# The order in which a batch's history lists all rules that refuse it.
HISTORY_ORDER = ["bad_time_text", "label_conflict", "repeated_candle", "null_label", "trade_overflow", "bad_measure"]


def batch_verdicts(tidy: DataFrame) -> DataFrame:
    """One row per batch with its load key, the first rule that stops it (null if none) and all such rules."""
    bad_measure = F.lit(False)
    for m in schemas.MEASURES:
        bad_measure = bad_measure | staging.measure_rejected(F.col(m))
    v = staging.batch_readiness(tidy, extra=[F.bool_or(bad_measure).alias("bad_measure"),
                                             F.max(load_order()).alias("load_key")])
    reasons = F.array_compact(F.array(*[F.when(F.col(rule), F.lit(rule)) for rule in HISTORY_ORDER]))
    reason = F.lit(None).cast("string")
    for rule in reversed(FAILURE_ORDER):
        reason = F.when(F.col(rule), F.lit(rule)).otherwise(reason)
    return v.select("batch_file", "load_key", reason.alias("reason"), reasons.alias("reasons"))


@dataclass
class ReplayResult:
    warehouse: W.Warehouse
    failures: DataFrame
    through: tuple | None
    touched_dates: list | None = None
    touched_fact: DataFrame | None = None
    #: Whether any batch loaded; without one the warehouse is as it was, duplicate candles included.
    loaded: bool = True


def replay_batches(wh: W.Warehouse, tidy: DataFrame, dedupe: bool = True,
                   interval=W.ONE_HOUR) -> ReplayResult:
    """The warehouse after loading every batch of ``tidy`` in load order, each all-or-nothing."""
    verdicts = materialize(batch_verdicts(tidy))
    failures = verdicts.where(F.col("reason").isNotNull()).select("batch_file", "reason")
    last = verdicts.agg(F.max("load_key")).first()[0]
    through = (last["batch_modified_at"], last["batch_file"]) if last else None
    loadable = broadcast_if_small(verdicts.where(F.col("reason").isNull()).select("batch_file", "load_key"))
    any_loadable = verdicts.where(F.col("reason").isNull()).limit(1).count() > 0
    # Each consumer below reads only its columns of the batch table, joined to
    # the small verdict table; the batch table itself is never copied.
    rows = tidy.join(loadable, "batch_file").select("load_key", *schemas.TIDY_NAMES)

    if not any_loadable:
        return ReplayResult(wh, failures, through, touched_dates=[], loaded=False)
    coin_floor, cur_floor, id_floor = key_floors(wh)

    labels = rows.where(F.col("coin_id").isNotNull()).groupBy(F.col("coin_id").alias("coin_code")).agg(
        F.max_by(F.struct("symbol", "name"), "load_key").alias("_l"), F.min("load_key").alias("_first"))
    members = labels.select("coin_code", "_l.symbol", "_l.name", "_first")
    m = broadcast_if_small(members.select("coin_code", F.col("symbol").alias("_s"), F.col("name").alias("_n")))
    known = wh.dim_coin.join(m, "coin_code", "left").select(
        "coin_key", "coin_code",
        F.when(F.col("_n").isNotNull(), F.col("_s")).otherwise(F.col("symbol")).alias("symbol"),
        F.when(F.col("_n").isNotNull(), F.col("_n")).otherwise(F.col("name")).alias("name"))
    new_coins = members.join(wh.dim_coin.select("coin_code"), "coin_code", "left_anti")
    new_coins = assign_surrogate_keys(new_coins, "coin_key", ["_first", "coin_code"], coin_floor)
    coins = materialize(W.conform(known.unionByName(W.conform(new_coins, schemas.DIM_COIN)), schemas.DIM_COIN))

    cur_first = rows.where(F.col("vs_currency").isNotNull()).groupBy(
        F.col("vs_currency").alias("currency_code")).agg(F.min("load_key").alias("_first"))
    new_cur = cur_first.join(wh.dim_currency.select("currency_code"), "currency_code", "left_anti")
    new_cur = assign_surrogate_keys(new_cur, "currency_key", ["_first", "currency_code"], cur_floor)
    currencies = materialize(W.conform(wh.dim_currency.unionByName(W.conform(new_cur, schemas.DIM_CURRENCY)),
                                       schemas.DIM_CURRENCY))
    intervals = W.seed_dim_interval(wh.dim_interval, *interval)
    typed = staging.typed(rows)
    time_dim = W.insert_dim_time(wh.dim_time, W.batch_instants(typed))

    candles = rows.select("load_key", "coin_id", "vs_currency",
                          times.iso_text_to_ntz(F.col("open_time")).alias("open_time"),
                          times.iso_text_to_ntz(F.col("close_time")).alias("close_time"),
                          *schemas.MEASURES, "number_of_trades") \
        .where(F.col("coin_id").isNotNull() & F.col("vs_currency").isNotNull()
               & F.col("open_time").isNotNull() & F.col("close_time").isNotNull())
    values = F.struct("close_time", *schemas.MEASURES, "number_of_trades")
    last = candles.groupBy("coin_id", "vs_currency", "open_time").agg(
        F.max_by(values, "load_key").alias("_v"), F.min("load_key").alias("_first"))
    last = last.select("coin_id", "vs_currency", "open_time", "_first", "_v.*")
    c = broadcast_if_small(coins.select(F.col("coin_code").alias("coin_id"), "coin_key"))
    cur = broadcast_if_small(currencies.select(F.col("currency_code").alias("vs_currency"), "currency_key"))
    ikey = W.interval_key(intervals, interval[0])
    incoming = materialize(last.join(c, "coin_id").join(cur, "vs_currency").select(
        "coin_key", "currency_key", F.lit(ikey).cast("long").alias("interval_key"),
        F.col("open_time").alias("open_time_utc"), F.col("close_time").alias("close_time_utc"),
        *[F.col(mm).cast(schemas.MONEY) for mm in schemas.MEASURES],
        F.col("number_of_trades").cast("int").alias("number_of_trades"), "_first"))
    merge, dates, touched = merge_candles(wh, incoming, dedupe, id_floor, ["_first", *W.KEY])
    return ReplayResult(W.Warehouse(coins, currencies, intervals, time_dim, merge.fact), failures, through,
                        dates, touched)


def _compared(wh: W.Warehouse, rows: DataFrame) -> DataFrame:
    """Each candle that a loadable batch of ``rows`` gives, ``_v``, with what the fact held of it before, ``_before``.

    A candle is compared with the loadable batch before it that names it, or
    else with the fact after duplicate repair.  The rows of one candle meet in
    one place; they are as many as the batches that name it.
    """
    values = ["close_time", *schemas.MEASURES, "number_of_trades"]
    key = ["coin_id", "vs_currency", "open_time"]
    given = staging.typed(rows.where(staging.candle_key_present()), carry=("batch_file", "load_key")).select(
        "batch_file", "load_key", *key, F.struct(*values).alias("_v"))
    bounds = given.agg(F.min("open_time"), F.max("open_time")).first()
    stored = W.fact_with_codes(W.dedupe_fact(W.opened_between(wh.fact_candle, *bounds)), wh.dim_coin, wh.dim_currency,
                               wh.dim_interval).where(F.col("interval_name") == W.ONE_HOUR[0])
    stored = stored.select(
        F.lit(None).cast("string").alias("batch_file"), F.lit(None).cast(given.schema["load_key"].dataType).alias("load_key"),
        F.col("coin_code").alias("coin_id"), F.col("currency_code").alias("vs_currency"),
        F.col("open_time_utc").alias("open_time"),
        F.struct(F.col("close_time_utc").alias("close_time"), *schemas.MEASURES,
                 F.col("number_of_trades").cast("long").alias("number_of_trades")).alias("_v"))
    before = F.lag("_v").over(Window.partitionBy(*key).orderBy(F.col("load_key").asc_nulls_first()))
    return given.unionByName(stored).withColumn("_before", before).where("batch_file is not null")


def _loadable(tidy: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of the batches that load, with their ``load_key``."""
    return tidy.join(broadcast_if_small(verdicts.where("reason is null").select("batch_file", "load_key")), "batch_file")


def batch_changes(wh: W.Warehouse, tidy: DataFrame) -> DataFrame:
    """What loading each batch of ``tidy`` in order inserts, updates, leaves as it is and drops."""
    verdicts = session.materialize(batch_verdicts(tidy))
    rows = _loadable(tidy, verdicts)
    sums = rows.groupBy("batch_file").agg(F.count_if(~staging.candle_key_present()).alias("dropped"))
    compared = _compared(wh, rows)
    held = F.col("_before").isNotNull()
    changes = compared.groupBy("batch_file").agg(
        F.count_if(~held).alias("inserts"), F.count_if(held & (F.col("_v") != F.col("_before"))).alias("updates"),
        F.count_if(held & (F.col("_v") == F.col("_before"))).alias("unchanged"))
    counts = sums.join(changes, "batch_file", "left").select("batch_file", *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("inserts", "updates", "unchanged", "dropped")])
    return verdicts.select("batch_file", "load_key", "reasons").join(counts, "batch_file", "left")


def candle_changes(before: W.Warehouse, after: W.Warehouse, tidy: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every fact row that loading the batches of ``tidy`` in order inserts, updates or deletes.

    ``after`` is the warehouse with these batches loaded; new candles have
    their ids from there.  With ``dedupe`` the copies that the duplicate
    repair removes are deleted by the first batch that loads.
    """
    verdicts = session.materialize(batch_verdicts(tidy))
    compared = _compared(before, _loadable(tidy, verdicts))
    held = F.col("_before").isNotNull()
    differing = F.array_compact(F.array(*[
        F.when(held & ~F.col(f"_v.{mine}").eqNullSafe(F.col(f"_before.{mine}")), F.lit(name))
        for mine, name in zip(["close_time", *schemas.MEASURES, "number_of_trades"], W.TRACKED)]))
    written = compared.select(
        "load_key", "batch_file", F.when(held, "update").otherwise("insert").alias("change"), differing.alias("changed_columns"),
        F.col("coin_id").alias("coin_code"), F.col("vs_currency").alias("currency_code"), F.lit(W.ONE_HOUR[0]).alias("interval_name"),
        F.col("open_time").alias("open_time_utc"), F.col("_v.close_time").alias("close_time_utc"),
        *[F.col(f"_v.{m}").alias(m) for m in schemas.MEASURES], F.col("_v.number_of_trades").cast("int").alias("number_of_trades")
    ).where((F.col("change") == "insert") | (F.size("changed_columns") > 0))
    key = ["coin_code", "currency_code", "interval_name", "open_time_utc"]
    bounds = written.agg(F.min("open_time_utc"), F.max("open_time_utc")).first()
    ids = W.fact_with_codes(W.opened_between(after.fact_candle, *bounds), after.dim_coin, after.dim_currency, after.dim_interval)
    columns = ["load_key", "batch_file", "change", "changed_columns", *schemas.FACT_WITH_CODES]
    changes = written.join(ids.select("candle_id", *key), key).select(*columns)
    first = verdicts.where("reason is null").agg(F.min("load_key").alias("load_key")).where("load_key is not null")
    if not dedupe:
        return changes
    removed = before.fact_candle.join(W.dedupe_fact(before.fact_candle).select("candle_id"), "candle_id", "left_anti")
    removed = W.fact_with_codes(removed, before.dim_coin, before.dim_currency, before.dim_interval)
    return changes.unionByName(removed.join(F.broadcast(first)).select(  # one row at most
        "load_key", F.col("load_key.batch_file").alias("batch_file"), F.lit("delete").alias("change"),
        F.array().cast("array<string>").alias("changed_columns"), *schemas.FACT_WITH_CODES))


def read_changes(store: WarehouseStore, after: int = 0) -> DataFrame | None:
    """The recorded changes of every version later than ``after``, with ``version``; none without such a version."""
    found = None
    for version in store.committed_versions():
        if version > after:
            part = store.read_extra(version, CHANGES).withColumn("version", F.lit(version).cast("long"))
            found = part if found is None else found.unionByName(part)
    return found


def read_history(store: WarehouseStore) -> DataFrame:
    """Every batch that ``store`` has covered with recorded history, in load order.

    Refused batches have no version and no counts.
    """
    found = None
    for version in store.committed_versions():
        part = store.read_extra(version, HISTORY).withColumn("version", F.lit(version).cast("long"))
        found = part if found is None else found.unionByName(part)
    schema = ("batch_file string, load_order long, version long, inserts long, updates long, unchanged long, dropped long, "
              "reasons array<string>")
    if found is None:
        return store.spark.createDataFrame([], schema)
    version = F.when(F.size("reasons") == 0, F.col("version")).alias("version")
    return assign_surrogate_keys(found, "load_order", ["load_key"], 0).select(
        "batch_file", "load_order", version, "inserts", "updates", "unchanged", "dropped", "reasons")


def replay_into_store(tidy: DataFrame, store: WarehouseStore, commit_every: str = "all",
                      record_history: bool = False, record_changes: bool = False) -> int:
    """Replay the batches ``store`` has not yet covered, committing as it goes.

    ``commit_every`` is ``"all"`` (one version for the whole backlog),
    ``"day"`` (one version per modification day of the batches) or
    ``"batch"`` (one version per batch, for modest backlogs: the batch keys
    are listed on the driver).  Each version's manifest records the load
    key of the last batch it covers, so a rerun after a stop resumes with
    the first batch not yet committed, and a rerun with nothing new changes
    nothing.  Failed batches are kept in each version's ``batch_failures``
    table with their reason.  ``record_history`` also stores what each batch
    changed, for ``read_history``, and ``record_changes`` the changed
    candles themselves, for ``read_changes``.
    """
    version, _, manifest = store.current()
    pending = _after(tidy, manifest.get("through"))
    if pending.limit(1).count() == 0:
        return version
    if commit_every == "all":
        bounds = [None]
    elif commit_every in ("day", "batch"):
        keys = pending.groupBy("batch_file").agg(F.max(load_order()).alias("k"))
        if commit_every == "day":
            keys = keys.groupBy(F.to_date("k.batch_modified_at")).agg(F.max("k").alias("k"))
        bounds = [r["k"] for r in keys.orderBy("k").select("k").collect()]
    else:
        raise ValueError(f"commit_every must be 'all', 'day' or 'batch', not {commit_every!r}")
    for bound in bounds:
        version, wh, manifest = store.current()
        segment = _after(tidy, manifest.get("through"))
        if bound is not None:
            segment = segment.where(load_order() <= _key_literal(
                (bound["batch_modified_at"].isoformat(sep=" "), bound["batch_file"])))
        result = replay_batches(wh, segment, dedupe=not manifest.get("key_enforced", False))
        through = [result.through[0].isoformat(sep=" "), result.through[1]] if result.through \
            else manifest.get("through")
        extra = {"batch_failures": result.failures}
        if record_history:
            extra[HISTORY] = batch_changes(wh, segment)
        if record_changes:
            extra[CHANGES] = candle_changes(wh, result.warehouse, segment, not manifest.get("key_enforced", False))
        enforced = result.loaded or manifest.get("key_enforced", False)
        version = store.commit(result.warehouse, {"through": through, "key_enforced": enforced}, extra=extra,
                               touched_dates=result.touched_dates, touched_fact=result.touched_fact)
    return version


def _key_literal(key) -> Column:
    return F.struct(F.lit(key[0]).cast("timestamp_ntz").alias("batch_modified_at"),
                    F.lit(key[1]).alias("batch_file"))


def _after(tidy: DataFrame, done) -> DataFrame:
    """Rows of batches after the load key ``done`` (all rows when ``done`` is empty)."""
    return tidy.where(load_order() > _key_literal(done)) if done else tidy
