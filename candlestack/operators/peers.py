"""Coins whose returns move together.

Series of one currency and interval are dealt into groups of about
``GROUP``, and every two groups meet in a task of their own.  The task holds
the returns of these two groups alone and passes on only the best peers it
finds for each of them, so neither the pairs nor the whole market ever lie in
one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestack.operators.analytics import hourly_returns
from candlestack.operators.sizing import broadcast_if_small

GROUP = 32
MARKET = ["currency_key", "interval_key"]
FOUND = "coin_key long, currency_key long, interval_key long, peer_key long, hours long, correlation double"


def correlations(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The correlation of ``one`` with every column of ``others``, and the number of hours both have.

    Absent returns are NaN.  So is the correlation where either side is constant.
    """
    both = ~np.isnan(others) & ~np.isnan(one)[:, None]
    hours = both.sum(axis=0)

    def centred(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        constant = np.where(both, values, -np.inf).max(axis=0) == np.where(both, values, np.inf).min(axis=0)
        mean = np.where(both, values, 0).sum(axis=0) / np.maximum(hours, 1)
        return np.where(both, values - mean, 0), constant
    (a, flat), (b, other_flat) = centred(np.broadcast_to(one[:, None], others.shape)), centred(others)
    size = np.sqrt((a * a).sum(axis=0)) * np.sqrt((b * b).sum(axis=0))
    usable = ~flat & ~other_flat & (size > 0)
    return np.where(usable, (a * b).sum(axis=0) / np.where(usable, size, 1), np.nan), hours


def closest_coins(fact: DataFrame, coins: DataFrame, peers: int = 10, min_hours: int = 20, group: int = GROUP) -> DataFrame:
    """The ``peers`` other series of the same currency and interval whose hourly returns correlate most with each series.

    Two series are compared at the hours for which both have a return, if
    there are ``min_hours`` or more.  ``fact`` has one row per series and open time.
    """
    returns = hourly_returns(fact)
    groups = max(1, -(-coins.count() // group))
    mine = F.pmod(F.xxhash64("coin_key"), F.lit(groups)).cast("int")
    # A row goes to the meetings of its group with every group, its own included.
    meetings = F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: F.struct(
        F.least(g, F.col("_group")).alias("low"), F.greatest(g, F.col("_group")).alias("high")))
    dealt = returns.withColumn("_group", mine).select("*", F.inline(meetings))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = int(rows["low"].iloc[0]), int(rows["high"].iloc[0])
        group_of = rows.groupby("coin_key")["_group"].first()
        table = rows.pivot(index="open_time_utc", columns="coin_key", values="simple_return")
        keys, values = table.columns.to_numpy(), table.to_numpy(dtype=float)
        groups_ = group_of.loc[keys].to_numpy()
        parts = []
        for i in np.flatnonzero(groups_ == low):
            # Each pair is computed once, so it looks the same from both sides.
            other = np.flatnonzero((groups_ == high) & ((keys > keys[i]) if low == high else True))
            if len(other):
                r, hours = correlations(values[:, i], values[:, other])
                parts.append(pd.DataFrame({"coin_key": keys[i], "peer_key": keys[other], "hours": hours, "correlation": r}))
        columns = ["coin_key", *MARKET, "peer_key", "hours", "correlation"]
        if not parts:
            return pd.DataFrame(columns=columns)
        found = pd.concat(parts)
        found = found[(found["hours"] >= min_hours) & found["correlation"].notna()]
        found = pd.concat([found, found.rename(columns={"coin_key": "peer_key", "peer_key": "coin_key"})])
        found = found.sort_values(["correlation", "peer_key"], ascending=[False, True]).groupby("coin_key").head(peers)
        return found.assign(**{c: rows[c].iloc[0] for c in MARKET})[columns]

    found = dealt.groupBy(*MARKET, "low", "high").applyInPandas(meet, FOUND)
    best = Window.partitionBy("coin_key", *MARKET).orderBy(F.desc("correlation"), "peer_key")
    found = found.withColumn("position", F.row_number().over(best)).where(F.col("position") <= peers)
    names = broadcast_if_small(coins.select("coin_key", "coin_code"))
    peer_names = names.select(F.col("coin_key").alias("peer_key"), F.col("coin_code").alias("peer_code"))
    return found.join(names, "coin_key", "left").join(peer_names, "peer_key", "left").select(
        "coin_key", *MARKET, "position", "coin_code", "peer_key", "peer_code", "hours", "correlation")
