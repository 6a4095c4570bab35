"""Star-schema maintenance: dimension upserts, fact merge, repair and checks.

Parquet tables have no MERGE, keys or constraints, so each statement of an
incremental warehouse load is a DataFrame operator here: every one takes the
current table and the batch and returns the next table.  No operator ever
removes a member the batch does not mention; ``dedupe_fact`` is the only
removal.

Scale notes.  Dimensions are small and are joined with a checked broadcast.
The fact is large: the batch's candles (one run's worth) are broadcast against
it when their checked size allows, and only candles the batch names are
compared.  A load shuffles the fact in two places, the search for duplicate
keys before the natural key first holds, and the write of the dates it
touches.  New keys come from ``assign_surrogate_keys``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack import schemas
from candlestack.functions import times
from candlestack.functions.aggregates import count_where
from candlestack.operators.keys import assign_surrogate_keys, next_key_floor
from candlestack.operators.sizing import broadcast_if_small
from candlestack.operators.staging import LoadError
from candlestack.session import materialize

KEY = schemas.FACT_KEY
TRACKED = schemas.FACT_TRACKED
ONE_HOUR = ("1h", 3600)


@dataclass
class Warehouse:
    """The five warehouse tables of one version."""

    dim_coin: DataFrame
    dim_currency: DataFrame
    dim_interval: DataFrame
    dim_time: DataFrame
    fact_candle: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_coin": self.dim_coin, "dim_currency": self.dim_currency,
                "dim_interval": self.dim_interval, "dim_time": self.dim_time,
                "fact_candle": self.fact_candle}

    def largest_keys(self) -> tuple[int, int, int]:
        """The largest coin key, currency key and candle id in the fact, 0 where it has none."""
        found = self.fact_candle.agg(F.max("coin_key"), F.max("currency_key"), F.max("candle_id")).first()
        return tuple(int(k or 0) for k in found)

    def split_fact(self, dates: list) -> tuple[DataFrame, DataFrame | None]:
        """The candles among which those opened on ``dates`` are, and all others if they are apart."""
        return self.fact_candle, None


def conform(df: DataFrame, schema) -> DataFrame:
    """Columns of ``schema`` in order and type; absent ones null."""
    present = set(df.columns)
    return df.select(*[(F.col(f.name).cast(f.dataType) if f.name in present
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def all_present(cols: list[str], prefix: str = "") -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(prefix + c).isNotNull()
    return cond


def differs(old: str, new: str, cols: list[str]) -> Column:
    """Null-safe "any tracked column changed" between two aliased sides."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}"))
    return cond


# ---------------------------------------------------------------- repair

def duplicate_fact_keys(fact: DataFrame, with_versions: bool = False) -> DataFrame:
    """Full non-null natural keys held by two or more rows, with the largest id.

    A grouped aggregate combines map-side, so one key held by a third of all
    rows still leaves each task a bounded share.  ``with_versions`` also
    counts the distinct tracked values among the copies.
    """
    full = fact.where(all_present(KEY))
    aggs = [F.count("*").alias("copies"), F.max("candle_id").alias("kept_candle_id")]
    if with_versions:
        aggs.append(F.count_distinct(F.struct(*TRACKED)).alias("_versions"))
    return full.groupBy(*KEY).agg(*aggs).where(F.col("copies") >= 2)


def fact_duplicate_keys(fact: DataFrame) -> DataFrame:
    d = duplicate_fact_keys(fact, with_versions=True)
    return d.select(*KEY, "copies", "kept_candle_id", (F.col("_versions") > 1).alias("differs"))


def dedupe_fact(fact: DataFrame) -> DataFrame:
    """Keep the largest candle_id of each repeated full natural key.

    Rows with a null key part all survive.  The repeated keys (a small table
    in any healthy fact) are found once and joined back with a checked broadcast.
    """
    dups = broadcast_if_small(materialize(duplicate_fact_keys(fact).select(
        *[F.col(k).alias("_d_" + k) for k in KEY], "kept_candle_id")))
    cond = None
    for k in KEY:
        c = F.col(k) == F.col("_d_" + k)
        cond = c if cond is None else cond & c
    joined = fact.join(dups, cond, "left")
    keep = F.col("kept_candle_id").isNull() | (F.col("candle_id") == F.col("kept_candle_id"))
    return joined.where(keep).select(*fact.columns)


# ---------------------------------------------------------------- dimensions

def coin_members(batch_rows: DataFrame) -> DataFrame:
    return batch_rows.where(F.col("coin_id").isNotNull()).select(
        F.col("coin_id").alias("coin_code"), "symbol", "name").distinct()


def check_coin_members(members: DataFrame) -> None:
    """A coin with two labels or a null symbol or name must fail the load."""
    bad = members.groupBy("coin_code").agg(
        F.count("*").alias("labels"),
        F.bool_or(F.col("symbol").isNull() | F.col("name").isNull()).alias("null_label"))
    row = bad.where((F.col("labels") > 1) | F.col("null_label")).limit(1).collect()
    if row:
        rule = "label_conflict" if row[0]["labels"] > 1 else "null_label"
        raise LoadError(rule, f"coin {row[0]['coin_code']!r}")


def upsert_dim_coin(coins: DataFrame, members: DataFrame, key_floor: int) -> DataFrame:
    """Known codes take the batch's symbol and name and keep their key; new codes get keys.

    ``members`` holds one (coin_code, symbol, name) per code.  New keys are
    larger than ``key_floor`` and follow code order.
    """
    m = broadcast_if_small(members.select("coin_code", F.col("symbol").alias("_s"), F.col("name").alias("_n")))
    known = coins.join(m, "coin_code", "left").select(
        "coin_key", "coin_code",
        F.when(F.col("_n").isNotNull(), F.col("_s")).otherwise(F.col("symbol")).alias("symbol"),
        F.when(F.col("_n").isNotNull(), F.col("_n")).otherwise(F.col("name")).alias("name"))
    new = members.join(coins.select("coin_code"), "coin_code", "left_anti")
    new = assign_surrogate_keys(new, "coin_key", ["coin_code"], key_floor)
    return conform(known.unionByName(new.select(*schemas.DIM_COIN.fieldNames())), schemas.DIM_COIN)


def insert_missing_codes(dim: DataFrame, codes: DataFrame, code_col: str, key_col: str,
                         key_floor: int, schema) -> DataFrame:
    """Add codes the dimension lacks, keyed above ``key_floor``; existing rows kept as they are."""
    new = codes.select(F.col(code_col)).where(F.col(code_col).isNotNull()).distinct() \
        .join(dim.select(code_col), code_col, "left_anti")
    new = assign_surrogate_keys(new, key_col, [code_col], key_floor)
    return conform(dim.unionByName(conform(new, schema)), schema)


def insert_dim_currency(currencies: DataFrame, batch_rows: DataFrame, key_floor: int) -> DataFrame:
    codes = batch_rows.select(F.col("vs_currency").alias("currency_code"))
    return insert_missing_codes(currencies, codes, "currency_code", "currency_key", key_floor,
                                schemas.DIM_CURRENCY)


def seed_dim_interval(intervals: DataFrame, name: str = ONE_HOUR[0], seconds: int = ONE_HOUR[1]) -> DataFrame:
    """Add (name, seconds) unless a row of that name exists; an existing row is not corrected."""
    if intervals.where(F.col("interval_name") == F.lit(name)).limit(1).count():
        return conform(intervals, schemas.DIM_INTERVAL)
    floor = next_key_floor(intervals.select("interval_key"))
    row = intervals.sparkSession.createDataFrame(
        [(floor + 1, name, seconds)], schemas.DIM_INTERVAL)
    return conform(intervals, schemas.DIM_INTERVAL).unionByName(row)


def batch_instants(staged: DataFrame) -> DataFrame:
    """Distinct non-null open and close times of staged rows."""
    both = staged.select(F.explode(F.array("open_time", "close_time")).alias("ts_utc"))
    return both.where(F.col("ts_utc").isNotNull()).distinct()


def insert_dim_time(time_dim: DataFrame, instants: DataFrame) -> DataFrame:
    """Add a calendar row for each observed instant whose time_id is absent."""
    new = instants.select(*times.calendar_columns("ts_utc"))
    new = new.join(time_dim.select("time_id"), "time_id", "left_anti")
    return conform(time_dim, schemas.DIM_TIME).unionByName(conform(new, schemas.DIM_TIME))


# ---------------------------------------------------------------- fact

def interval_key(intervals: DataFrame, name: str = ONE_HOUR[0]):
    return intervals.where(F.col("interval_name") == F.lit(name)).agg(F.min("interval_key")).first()[0]


def project_fact_rows(staged: DataFrame, coins: DataFrame, currencies: DataFrame, intervals: DataFrame,
                      time_dim: DataFrame, interval_name: str = ONE_HOUR[0]) -> DataFrame:
    """Staged rows resolved to dimension keys and fact columns.

    Rows whose coin, currency, open or close time finds no dimension row are
    dropped (nulls never match).  The trade count narrows to int; in ANSI
    mode a value beyond 32 bits fails the job.
    """
    c = broadcast_if_small(coins.select(F.col("coin_code").alias("coin_id"), "coin_key"))
    cur = broadcast_if_small(currencies.select(F.col("currency_code").alias("vs_currency"), "currency_key"))
    ts = broadcast_if_small(time_dim.select("ts_utc"))
    ikey = interval_key(intervals, interval_name)
    rows = staged.join(c, "coin_id").join(cur, "vs_currency")
    rows = rows.join(ts.withColumnRenamed("ts_utc", "open_time"), "open_time", "left_semi")
    rows = rows.join(ts.withColumnRenamed("ts_utc", "close_time"), "close_time", "left_semi")
    return rows.select(
        "coin_key", "currency_key", F.lit(ikey).cast("long").alias("interval_key"),
        F.col("open_time").alias("open_time_utc"), F.col("close_time").alias("close_time_utc"),
        *[F.col(m).cast(schemas.MONEY) for m in schemas.MEASURES],
        F.col("number_of_trades").cast("int").alias("number_of_trades"))


def _key_match(left: str, right: str) -> Column:
    cond = None
    for k in KEY:
        c = F.col(f"{left}.{k}") == F.col(f"{right}.{k}")
        cond = c if cond is None else cond & c
    return cond


@dataclass
class FactMerge:
    """The next fact and what the merge did."""

    fact: DataFrame
    inserts: int
    updates: int


def upsert_fact_candle(fact: DataFrame, incoming: DataFrame, id_floor: int | None = None,
                       id_order: list[str] | None = None) -> FactMerge:
    """Insert new natural keys, overwrite known ones (nulls included), keep their ids.

    ``incoming`` must hold each natural key once.  It is the side that is
    broadcast (after a size check), so the fact is scanned, not shuffled.
    New ids follow ``id_order`` (default: the natural key).
    """
    inc = broadcast_if_small(incoming.select(*KEY, *TRACKED)).alias("n")
    old = fact.alias("o")
    joined = old.join(inc, _key_match("o", "n"), "left")
    matched = F.col("n.open_time_utc").isNotNull()
    next_known = joined.select(
        F.col("o.candle_id").alias("candle_id"), *[F.col("o." + k).alias(k) for k in KEY],
        *[F.when(matched, F.col("n." + c)).otherwise(F.col("o." + c)).alias(c) for c in TRACKED])
    # Only the fact's rows inside the batch's time range can match; the range
    # filter reaches the Parquet scan and skips row groups and date folders.
    bounds = incoming.agg(F.min("open_time_utc"), F.max("open_time_utc")).first()
    probe = opened_between(fact, *bounds).alias("o")
    hits = materialize(probe.join(inc, _key_match("o", "n")).select(
        *[F.col("n." + k).alias(k) for k in KEY], differs("o", "n", TRACKED).alias("_changed")))
    hits_stats = hits.agg(F.count("*").alias("m"), count_where(F.col("_changed")).alias("u")).first()
    new = incoming.join(broadcast_if_small(hits.select(*KEY)), KEY, "left_anti")
    floor = id_floor if id_floor is not None else next_key_floor(fact.select("candle_id"))
    new = assign_surrogate_keys(new, "candle_id", id_order or KEY, floor)
    inserts = new.count()
    nxt = conform(next_known, schemas.FACT_CANDLE).unionByName(conform(new, schemas.FACT_CANDLE))
    return FactMerge(nxt, inserts, int(hits_stats["u"] or 0))


def opened_between(fact: DataFrame, first, last) -> DataFrame:
    """Candles that open from ``first`` to ``last``; none when there are no bounds."""
    if first is None:
        return fact.where(F.lit(False))
    return fact.where(F.col("open_time_utc").between(times.ntz_literal(first), times.ntz_literal(last)))


def fact_with_codes(fact: DataFrame, coins: DataFrame, currencies: DataFrame, intervals: DataFrame,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """The fact with dimension codes in place of keys (null when null or unknown), and its columns ``carry``."""
    c = broadcast_if_small(coins.select("coin_key", "coin_code"))
    cur = broadcast_if_small(currencies.select("currency_key", "currency_code"))
    i = broadcast_if_small(intervals.select("interval_key", "interval_name"))
    out = fact.join(c, "coin_key", "left").join(cur, "currency_key", "left").join(i, "interval_key", "left")
    return out.select(*carry, *schemas.FACT_WITH_CODES)


# ---------------------------------------------------------------- checks

# Rules of the warehouse schema: primary key, unique keys, not-null columns
# and foreign keys, per table.
PRIMARY_KEYS = {"dim_coin": "coin_key", "dim_currency": "currency_key", "dim_interval": "interval_key",
                "dim_time": "time_id", "fact_candle": "candle_id"}
UNIQUE_KEYS = {"dim_coin": ["coin_code"], "dim_currency": ["currency_code"],
               "dim_interval": ["interval_name"], "dim_time": ["ts_utc"], "fact_candle": KEY}
FOREIGN_KEYS = [("coin_key", "dim_coin", "coin_key"), ("currency_key", "dim_currency", "currency_key"),
                ("interval_key", "dim_interval", "interval_key"), ("open_time_utc", "dim_time", "ts_utc"),
                ("close_time_utc", "dim_time", "ts_utc")]


def _row_violations(df: DataFrame, name: str, rules: list[tuple[str, list[str], Column]], ref: str) -> DataFrame:
    """One row per row and broken rule, all rules checked in one pass.

    ``ref`` is the table's first column, reported as the row's reference.
    """
    broken = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(",".join(cols)).alias("column_names")))
        for rule, cols, cond in rules]))
    return df.select(F.lit(name).alias("table_name"), F.explode(broken).alias("_r"),
                     F.col(ref).cast("string").alias("row_ref")) \
        .select("table_name", "_r.rule", "_r.column_names", "row_ref")


def _shared(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose non-null ``cols`` value another row shares (keys found by one aggregate)."""
    dup = materialize(df.where(all_present(cols)).groupBy(*cols).count().where(F.col("count") > 1).drop("count"))
    return df.join(broadcast_if_small(dup), cols, "left_semi")


def check_constraints(tables: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """Every row breaking a key, unique, not-null or foreign-key rule.

    ``tables`` is keyed by warehouse table (dim_coin ... fact_candle);
    ``names`` maps them to the names reported.  One row per row and rule.
    Each table is read once for the rules of its rows and once for each key.
    """
    names = names or {t: t for t in tables}
    parts = []
    for t, df in tables.items():
        first, pk, uk = df.columns[0], PRIMARY_KEYS[t], UNIQUE_KEYS[t]
        rules = [("primary_key", [pk], F.col(pk).isNull())]
        checked = df
        if t == "fact_candle":
            for i, (col, dim, dim_col) in enumerate(FOREIGN_KEYS):
                known = tables[dim].where(F.col(dim_col).isNotNull()).select(F.col(dim_col).alias(f"_known{i}")).distinct()
                checked = checked.join(broadcast_if_small(known), F.col(col) == F.col(f"_known{i}"), "left")
                rules.append(("foreign_key", [col], F.col(col).isNotNull() & F.col(f"_known{i}").isNull()))
        else:
            rules += [("not_null", [c], F.col(c).isNull()) for c in df.columns]
        parts.append(_row_violations(checked, names[t], rules, first))
        parts.append(_row_violations(_shared(df, [pk]), names[t], [("primary_key", [pk], F.lit(True))], first))
        parts.append(_row_violations(_shared(df, uk), names[t], [("unique", uk, F.lit(True))], first))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
