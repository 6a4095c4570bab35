"""Analytics over the candle fact: rollups, returns, gaps and latest values.

A series is one (coin, currency, interval).  Hourly series are bounded by
their time span, but one series can still hold a large share of all rows
when few coins are tracked, so nothing here puts a whole series in one
task: rollups aggregate map-side, returns and gaps use equi-joins on
(series, hour), and top-N per series ranks within salted sub-groups first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack import schemas
from candlestack.functions import times
from candlestack.operators.sizing import broadcast_if_small
from candlestack.operators.warehouse import all_present

SERIES = ["coin_key", "currency_key", "interval_key"]


def hours_interval(n: int = 1):
    """A day-time interval of ``n`` hours."""
    return F.make_dt_interval(F.lit(0), F.lit(n))


def daily_candles(fact: DataFrame) -> DataFrame:
    """One daily candle per series and UTC day of the open time."""
    rows = fact.where(all_present([*SERIES, "open_time_utc"]))
    return rows.groupBy(*SERIES, F.to_date("open_time_utc").alias("day")).agg(
        F.min_by("open_price", "open_time_utc").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "open_time_utc").alias("close_price"),
        F.sum("volume").cast(schemas.MONEY).alias("volume"),
        F.sum("quote_asset_volume").cast(schemas.MONEY).alias("quote_asset_volume"),
        F.sum("number_of_trades").cast("long").alias("number_of_trades"),
        F.count("*").alias("hours"))


def daily_vwap(fact: DataFrame, coins: DataFrame) -> DataFrame:
    """Volume-weighted average price per coin, currency and UTC day."""
    rows = fact.where(all_present(["coin_key", "currency_key", "open_time_utc", "volume",
                                   "quote_asset_volume"]))
    rows = rows.join(broadcast_if_small(coins.select("coin_key", "coin_code")), "coin_key")
    g = rows.groupBy("coin_code", "currency_key", F.to_date("open_time_utc").alias("day")).agg(
        F.sum("quote_asset_volume").alias("_q"), F.sum("volume").alias("_v"), F.count("*").alias("candles"))
    vwap = F.when(F.col("_v") != 0, F.col("_q").cast("double") / F.col("_v").cast("double"))
    return g.select("coin_code", "currency_key", "day", vwap.alias("vwap"), "candles")


def hourly_returns(fact: DataFrame) -> DataFrame:
    """Close-to-close return against the same series exactly one hour earlier.

    An equi-join on (series, hour) distributes by hour, so a long series
    spreads over every task.
    """
    rows = fact.where(all_present([*SERIES, "open_time_utc", "close_price"])) \
        .select(*SERIES, "open_time_utc", "close_price")
    prev = rows.where(F.col("close_price") != 0).select(
        *SERIES, (F.col("open_time_utc") + hours_interval()).alias("open_time_utc"),
        F.col("close_price").alias("_prev"))
    j = rows.join(prev, [*SERIES, "open_time_utc"])
    ret = F.col("close_price").cast("double") / F.col("_prev").cast("double") - F.lit(1.0)
    return j.select(*SERIES, "open_time_utc", ret.alias("simple_return"))


def risk_report(fact: DataFrame, coins: DataFrame) -> DataFrame:
    """Volatility, beta against the market and worst fall from a peak of every series with a return.

    The market's return in an hour is the mean over all series of the same
    currency and interval.
    """
    returns = hourly_returns(fact)
    hour = ["currency_key", "interval_key", "open_time_utc"]
    market = returns.groupBy(*hour).agg(F.avg("simple_return").alias("_market"))
    moves = F.var_samp("_market")
    report = returns.join(market, hour).groupBy(*SERIES).agg(
        F.count("*").alias("returns"), F.stddev_samp("simple_return").alias("volatility"),
        F.when(moves > 0, F.covar_samp("simple_return", "_market") / moves).alias("beta"))
    report = report.join(max_drawdown(fact), SERIES, "left") \
        .join(broadcast_if_small(coins.select("coin_key", "coin_code")), "coin_key", "left")
    return report.select(*SERIES, "coin_code", "returns", "volatility", "beta", "max_drawdown")


def max_drawdown(fact: DataFrame) -> DataFrame:
    """The largest fall of each series' close from its highest close so far, as a share of that.

    The running peak is found within each day and carried over from the
    days before, so no task orders the candles of a whole series.
    """
    rows = fact.where(all_present([*SERIES, "open_time_utc"]) & (F.col("close_price") > 0)).select(
        *SERIES, "open_time_utc", F.to_date("open_time_utc").alias("_day"), "close_price")
    earlier = Window.partitionBy(*SERIES).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*SERIES, "_day").agg(F.max("close_price").alias("_high")) \
        .withColumn("_before", F.max("_high").over(earlier)).drop("_high")
    today = Window.partitionBy(*SERIES, "_day").orderBy("open_time_utc").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.greatest(F.max("close_price").over(today), "_before")
    fall = 1 - F.col("close_price").cast("double") / F.col("_peak").cast("double")
    return rows.join(days, [*SERIES, "_day"]).withColumn("_peak", peak).groupBy(*SERIES).agg(
        F.max(fall).alias("max_drawdown"))


def hour_gaps(hours: DataFrame, series: list[str], time_col: str) -> DataFrame:
    """Runs of missing whole hours between the first and last hour of each series.

    ``hours`` holds distinct (series, hour) rows with no null part.  Hours
    whose next hour is absent end an island and hours whose previous hour is
    absent start one; both are found with equi-joins on (series, hour).
    Only these boundary rows are ordered per series, to pair each island
    end with the next start.
    """
    key = [*series, time_col]
    present = hours.select(*key)
    shifted_back = present.select(*series, (F.col(time_col) - hours_interval()).alias(time_col))
    shifted_fwd = present.select(*series, (F.col(time_col) + hours_interval()).alias(time_col))
    starts = present.join(shifted_fwd, key, "left_anti").withColumn("_kind", F.lit(0))
    ends = present.join(shifted_back, key, "left_anti").withColumn("_kind", F.lit(1))
    w = Window.partitionBy(*series).orderBy(time_col, "_kind")
    nxt = starts.unionByName(ends).withColumn("_next", F.lead(time_col).over(w)) \
        .withColumn("_next_kind", F.lead("_kind").over(w))
    gaps = nxt.where((F.col("_kind") == 1) & (F.col("_next_kind") == 0) & F.col("_next").isNotNull()
                     & (F.col("_next") > F.col(time_col)))
    gap_start = F.col(time_col) + hours_interval()
    gap_end = F.col("_next") - hours_interval()
    missing = (F.timestamp_diff("HOUR", gap_start, gap_end) + 1).cast("long")
    return gaps.select(*series, gap_start.alias("gap_start"), gap_end.alias("gap_end"),
                       missing.alias("missing_hours")).where(F.col("missing_hours") > 0)


def hour_grid(opened: DataFrame, series: list[str], time_col: str) -> DataFrame:
    """The distinct whole hours among the open times of each series.

    A series that begins or ends off the hour also gets the whole hour before
    its first and after its last open time, so that gaps are sought between them.
    """
    hour = F.date_trunc("HOUR", time_col).cast("timestamp_ntz")
    ends = opened.groupBy(*series).agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    first, last = (F.date_trunc("HOUR", c).cast("timestamp_ntz") for c in ("_first", "_last"))
    after = F.when(last == F.col("_last"), last).otherwise(last + hours_interval())
    ends = ends.select(*series, F.explode(F.array(first, after)).alias(time_col))
    return opened.where(F.col(time_col) == hour).select(*series, time_col).union(ends).distinct()


def candle_gaps(fact: DataFrame, coins: DataFrame) -> DataFrame:
    """Runs of missing hours inside each fact series, between its first and last candle."""
    opened = fact.where(all_present([*SERIES, "open_time_utc"])).select(*SERIES, "open_time_utc")
    out = hour_gaps(hour_grid(opened, SERIES, "open_time_utc"), SERIES, "open_time_utc")
    out = out.join(broadcast_if_small(coins.select("coin_key", "coin_code")), "coin_key", "left")
    return out.select(*SERIES, "coin_code", "gap_start", "gap_end", "missing_hours")


# Most candles the exchange returns for one request.
MAX_CANDLES_PER_REQUEST = 1000


def refetch_plan(tidy: DataFrame, max_per_request: int = MAX_CANDLES_PER_REQUEST) -> DataFrame:
    """Exchange requests that would fill the holes in each coin's tidy candles.

    Holes are runs of missing hours between a coin's first and last readable
    open hour (per quote currency).  Each hole becomes requests of at most
    ``max_per_request`` candles: a start time (also as epoch ms) and a limit.
    """
    opened = tidy.where(F.col("coin_id").isNotNull() & F.col("vs_currency").isNotNull()) \
        .select("coin_id", "vs_currency", times.candle_instant(F.col("open_time")).alias("open_time"))
    hours = opened.where(F.col("open_time").isNotNull()
                         & (F.minute("open_time") == 0) & (F.second("open_time") == 0)).distinct()
    gaps = hour_gaps(hours, ["coin_id", "vs_currency"], "open_time")
    chunks = gaps.select("coin_id", "vs_currency", "gap_start", "missing_hours",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("missing_hours") - 1,
                                              F.lit(max_per_request).cast("long"))).alias("offset"))
    start = F.timestamp_add("HOUR", F.col("offset"), F.col("gap_start"))
    return chunks.select(
        "coin_id", "vs_currency", start.alias("start_time"),
        (times.time_key(start) * 1000).alias("start_ms"),
        F.least(F.lit(max_per_request).cast("long"), F.col("missing_hours") - F.col("offset"))
        .cast("int").alias("row_limit"))


def latest_close_per_coin(fact: DataFrame, coins: DataFrame, currencies: DataFrame) -> DataFrame:
    """Each (coin, currency)'s newest candle: latest open time, then smallest interval."""
    rows = fact.where(all_present(["coin_key", "currency_key", "open_time_utc"]))
    order = F.struct("open_time_utc", (-F.col("interval_key")).alias("_i"))
    g = rows.groupBy("coin_key", "currency_key").agg(
        F.max_by(F.struct("open_time_utc", "close_price", "volume"), order).alias("w"))
    g = g.join(broadcast_if_small(coins.select("coin_key", "coin_code")), "coin_key", "left") \
        .join(broadcast_if_small(currencies.select("currency_key", "currency_code")), "currency_key", "left")
    return g.select("coin_key", "currency_key", "coin_code", "currency_code",
                    "w.open_time_utc", "w.close_price", "w.volume")


def _null_safe_join(left: DataFrame, right: DataFrame, null_safe: list[str], exact: list[str]) -> DataFrame:
    """Inner join where ``null_safe`` columns match null to null and ``exact`` ones by equality."""
    cols = null_safe + exact
    r = right.select(*[F.col(c).alias("_r_" + c) for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col("_r_" + c)) if c in null_safe else F.col(c) == F.col("_r_" + c)
        cond = e if cond is None else cond & e
    return left.join(r, cond).drop(*["_r_" + c for c in cols])


def latest_n_candles(fact: DataFrame, n: int = 24, salt_buckets: int = 32) -> DataFrame:
    """Rows whose open time is among their series' ``n`` newest distinct open times.

    Two-stage top-N: rank within (series, salt) sub-groups, keep each
    sub-group's newest ``n``, then rank those few candidates per series.
    Null series parts group together.
    """
    times_ = fact.where(F.col("open_time_utc").isNotNull()).select(*SERIES, "open_time_utc").distinct()
    salt = F.abs(F.xxhash64("open_time_utc")) % F.lit(salt_buckets)
    salted = times_.withColumn("_salt", salt)
    w1 = Window.partitionBy(*SERIES, "_salt").orderBy(F.desc("open_time_utc"))
    candidates = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n) \
        .drop("_r", "_salt")
    w2 = Window.partitionBy(*SERIES).orderBy(F.desc("open_time_utc"))
    ranked = candidates.withColumn("recency", F.row_number().over(w2).cast("int")) \
        .where(F.col("recency") <= n)
    kept = _null_safe_join(fact.where(F.col("open_time_utc").isNotNull()), ranked, SERIES, ["open_time_utc"])
    return kept.select("candle_id", *SERIES, "open_time_utc", "close_price", "volume", "recency")


def weekly_activity(fact: DataFrame, coins: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Candles, volume and trades per coin and ISO week, through the time dimension."""
    rows = fact.join(broadcast_if_small(coins.select("coin_key", "coin_code")), "coin_key")
    t = broadcast_if_small(time_dim.select(F.col("ts_utc").alias("open_time_utc"), "year", "week_of_year"))
    rows = rows.join(t, "open_time_utc")
    return rows.groupBy("coin_code", "year", "week_of_year").agg(
        F.count("*").alias("candles"),
        F.sum("volume").cast(schemas.MONEY).alias("volume"),
        F.sum("number_of_trades").cast("long").alias("trades"))


def approx_close_quantiles(fact: DataFrame, coins: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 99th percentile close per (coin, currency), rank error within 1/accuracy.

    ``percentile_approx`` merges partial sketches, so a hot series costs one
    sketch per task instead of one task.
    """
    rows = fact.where(all_present(["coin_key", "currency_key", "close_price"]))
    g = rows.groupBy("coin_key", "currency_key").agg(
        F.count("*").alias("n"),
        F.percentile_approx(F.col("close_price").cast("double"), [0.5, 0.99], accuracy).alias("_q"))
    g = g.join(broadcast_if_small(coins.select("coin_key", "coin_code")), "coin_key", "left")
    return g.select("coin_key", "currency_key", "coin_code", "n",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))

