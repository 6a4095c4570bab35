"""Strict staging of tidy batches and the checks a warehouse load enforces.

Staging types the 14 tidy columns: the three time columns must be ISO text
``yyyy-MM-ddTHH:mm:ssZ`` naming a real time (or null), the six measures
become decimal(38,8).  A load also fails on a coin with two labels, a coin
with a null symbol or name, a candle given twice, or a trade count that does
not fit the fact's 32-bit column.  Every check here is per batch, so one
pass over many batches finds every batch's verdict at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack import schemas
from candlestack.functions import times
from candlestack.functions.aggregates import count_where

BATCH = "batch_file"


class LoadError(RuntimeError):
    """A batch that a warehouse load must refuse; nothing is written."""

    def __init__(self, rule: str, detail: str = ""):
        super().__init__(f"{rule}: {detail}" if detail else rule)
        self.rule = rule


def time_text_rejected(c: Column) -> Column:
    """Non-null text that strict staging cannot read as a time."""
    return c.isNotNull() & times.iso_text_to_ntz(c).isNull()


def measure_rejected(c: Column) -> Column:
    """A measure that does not fit decimal(38,8) (NaN, infinity, too large)."""
    return c.isNotNull() & c.try_cast(schemas.MONEY).isNull()


def typed(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The 14 tidy columns typed as staging holds them (no validation), after the columns in ``carry``."""
    cols = list(carry)
    for n, _ in schemas.TIDY_COLUMNS:
        if n in schemas.TIME_COLUMNS:
            cols.append(times.iso_text_to_ntz(F.col(n)).alias(n))
        elif n in schemas.MEASURES:
            cols.append(F.col(n).try_cast(schemas.MONEY).alias(n))
        else:
            cols.append(F.col(n).alias(n))
    return rows.select(*cols)


def stage_strictly(rows: DataFrame) -> DataFrame:
    """Type a batch for staging, failing if any value of any row does not fit.

    The validation reads every column of every row (a plain count would
    parse nothing); it stops at the first rejected row.
    """
    bad = F.lit(False)
    for n in schemas.TIME_COLUMNS:
        bad = bad | time_text_rejected(F.col(n))
    for n in schemas.MEASURES:
        bad = bad | measure_rejected(F.col(n))
    first = rows.where(bad).limit(1).collect()
    if first:
        raise LoadError("bad_value", "a value does not fit its staging type")
    return typed(rows)


def staging_violations(tidy: DataFrame) -> DataFrame:
    """Per batch and time column, the rows strict staging would reject."""
    long = tidy.select(BATCH, F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value"))
        for n in schemas.TIME_COLUMNS])).alias("v"))
    bad = long.where(time_text_rejected(F.col("v.value")))
    return bad.groupBy(BATCH, F.col("v.column_name").alias("column_name")).agg(
        F.count("*").alias("bad_rows"), F.min("v.value").alias("sample"))


def label_conflicts(tidy: DataFrame, by: list[str]) -> DataFrame:
    """Coins with two or more distinct (symbol, name) labels within each ``by`` group.

    Labels compare exactly and null equals null.  The distinct step is keyed
    by group, coin and label, so a hot coin spreads over many tasks.
    """
    labels = tidy.where(F.col("coin_id").isNotNull()).select(*by, "coin_id", "symbol", "name").distinct()
    return labels.groupBy(*by, "coin_id").agg(F.count("*").alias("occurrences")) \
        .where(F.col("occurrences") >= 2)


def candle_key_present(prefix: str = "") -> Column:
    return (F.col(prefix + "coin_id").isNotNull() & F.col(prefix + "vs_currency").isNotNull()
            & F.col(prefix + "open_time").isNotNull() & F.col(prefix + "close_time").isNotNull())


def repeated_candles(tidy: DataFrame, by: list[str]) -> DataFrame:
    """Candle keys (coin, currency, open time as text) on two or more rows of a group."""
    return (tidy.where(candle_key_present())
            .groupBy(*by, "coin_id", "vs_currency", "open_time").agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") >= 2))


def batch_key_conflicts(tidy: DataFrame) -> DataFrame:
    """Per batch: coins with two labels and candles given twice."""
    labels = label_conflicts(tidy, [BATCH]).select(
        BATCH, F.lit("labels").alias("kind"), "coin_id",
        F.lit(None).cast("string").alias("open_time"), "occurrences")
    candles = repeated_candles(tidy, [BATCH]).select(
        BATCH, F.lit("candle").alias("kind"), "coin_id", "open_time", "occurrences")
    return labels.unionByName(candles)


def trade_overflow(c: Column) -> Column:
    return (c > F.lit(schemas.INT_MAX)) | (c < F.lit(schemas.INT_MIN))


def batch_readiness(tidy: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """One row per batch: which load rule would stop it, and whether it loads.

    Row-level rules are one grouped aggregate (with any ``extra`` aggregate
    columns); the two key rules are keyed aggregates joined back by batch.
    """
    bad_time = F.lit(False)
    for n in schemas.TIME_COLUMNS:
        bad_time = bad_time | time_text_rejected(F.col(n))
    null_label = F.col("coin_id").isNotNull() & (F.col("symbol").isNull() | F.col("name").isNull())
    overflow = candle_key_present() & trade_overflow(F.col("number_of_trades"))
    per_batch = tidy.groupBy(BATCH).agg(
        F.bool_or(bad_time).alias("bad_time_text"),
        F.bool_or(null_label).alias("null_label"),
        F.bool_or(overflow).alias("trade_overflow"),
        *(extra or []))
    labels = label_conflicts(tidy, [BATCH]).select(BATCH).distinct() \
        .withColumn("label_conflict", F.lit(True))
    candles = repeated_candles(tidy, [BATCH]).select(BATCH).distinct() \
        .withColumn("repeated_candle", F.lit(True))
    out = per_batch.join(labels, BATCH, "left").join(candles, BATCH, "left")
    flags = ["bad_time_text", "label_conflict", "repeated_candle", "null_label", "trade_overflow"]
    kept = [c for c in per_batch.columns if c not in flags and c != BATCH]
    out = out.select(BATCH, *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags], *kept)
    loadable = ~(F.col(flags[0]) | F.col(flags[1]) | F.col(flags[2]) | F.col(flags[3]) | F.col(flags[4]))
    return out.withColumn("loadable", loadable)


def null_key_rows(tidy: DataFrame) -> DataFrame:
    """Per batch, rows a load would drop because coin, currency or a time is null."""
    n = {c: F.col(c).isNull() for c in ("coin_id", "vs_currency", "open_time", "close_time")}
    any_null = n["coin_id"] | n["vs_currency"] | n["open_time"] | n["close_time"]
    g = tidy.groupBy(BATCH).agg(
        count_where(n["coin_id"]).alias("null_coin"),
        count_where(n["vs_currency"]).alias("null_currency"),
        count_where(n["open_time"]).alias("null_open_time"),
        count_where(n["close_time"]).alias("null_close_time"),
        count_where(any_null).alias("dropped"))
    return g.where(F.col("dropped") > 0)


def trade_count_overflow(tidy: DataFrame) -> DataFrame:
    """Rows whose trade count does not fit a 32-bit integer."""
    return tidy.where(trade_overflow(F.col("number_of_trades"))) \
        .select(BATCH, "coin_id", "open_time", "number_of_trades")


def check_batch(rows: DataFrame) -> None:
    """Raise ``LoadError`` if a batch breaks a load rule.

    ``rows`` is one batch with its tidy columns (text times).  All rules are
    evaluated by one job: three small aggregates whose verdicts are unioned,
    so only the names of broken rules reach the driver.
    """
    labels = (rows.where(F.col("coin_id").isNotNull())
              .groupBy("coin_id")
              .agg(F.count_distinct(F.struct("symbol", "name")).alias("labels"),
                   F.bool_or(F.col("symbol").isNull() | F.col("name").isNull()).alias("null_label")))
    label_rules = labels.select(
        F.explode(F.array(
            F.when(F.col("labels") > 1, F.lit("label_conflict")),
            F.when(F.col("null_label"), F.lit("null_label")))).alias("rule"))
    repeated = (rows.where(candle_key_present())
                .groupBy("coin_id", "vs_currency", "open_time").count()
                .where(F.col("count") > 1).select(F.lit("repeated_candle").alias("rule")))
    bad_time = F.lit(False)
    for n in schemas.TIME_COLUMNS:
        bad_time = bad_time | time_text_rejected(F.col(n))
    bad_measure = F.lit(False)
    for n in schemas.MEASURES:
        bad_measure = bad_measure | measure_rejected(F.col(n))
    row_rules = rows.select(F.explode(F.array(
        F.when(candle_key_present() & trade_overflow(F.col("number_of_trades")), F.lit("trade_overflow")),
        F.when(bad_time | bad_measure, F.lit("bad_value")))).alias("rule"))
    broken = {r["rule"] for r in label_rules.unionByName(repeated).unionByName(row_rules)
              .where(F.col("rule").isNotNull()).distinct().collect()}
    for rule in RULE_ORDER:
        if rule in broken:
            raise LoadError(rule, RULE_TEXT[rule])


# Load rules in the order a failure is reported, with their meaning.
RULE_ORDER = ["bad_value", "label_conflict", "null_label", "repeated_candle", "trade_overflow"]
RULE_TEXT = {
    "bad_value": "a value does not fit its staging type",
    "label_conflict": "a coin carries two labels in one batch",
    "null_label": "a coin has a null symbol or name",
    "repeated_candle": "a candle key occurs twice in one batch",
    "trade_overflow": "a trade count does not fit a 32-bit integer",
}


# Price and volume checks on one candle, with the name each reports under.
CONSISTENCY_RULES = [
    ("high_below_open", lambda: F.col("high_price") < F.col("open_price")),
    ("high_below_close", lambda: F.col("high_price") < F.col("close_price")),
    ("high_below_low", lambda: F.col("high_price") < F.col("low_price")),
    ("low_above_open", lambda: F.col("low_price") > F.col("open_price")),
    ("low_above_close", lambda: F.col("low_price") > F.col("close_price")),
    ("negative_volume", lambda: F.col("volume") < 0),
    ("negative_quote_volume", lambda: F.col("quote_asset_volume") < 0),
    ("negative_trades", lambda: F.col("number_of_trades") < 0),
]


def ohlc_consistency(tidy: DataFrame) -> DataFrame:
    """Tidy rows whose prices contradict each other or whose volumes are negative.

    A load stores such candles as they are, so they are worth finding per
    batch first.  Comparisons with a null value do not count as problems.
    """
    problems = F.array(*[F.when(rule(), F.lit(name)) for name, rule in CONSISTENCY_RULES])
    flagged = tidy.select(BATCH, "coin_id", "vs_currency", "open_time",
                          F.filter(problems, lambda x: x.isNotNull()).alias("problems"))
    return flagged.where(F.size("problems") > 0)
