"""Estimates against exact answers, and surrogate keys against a plain sort."""


import pytest
from pyspark.sql import functions as F

from candlestack.functions import times
from candlestack.operators import analytics as A
from candlestack.operators import batches as B
from candlestack.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_coins_per_day_within_five_percent(spark, data_dir, scale):
    tidy = tables.read(spark, f"{data_dir}/{scale}", "tidy_batches")
    est = {r["day"]: r["coins"] for r in B.approx_distinct_coins_per_day(tidy).collect()}
    rows = tidy.where(F.col("coin_id").isNotNull()).withColumn("t", times.candle_instant(F.col("open_time")))
    exact = {r["day"]: r["n"] for r in rows.where(F.col("t").isNotNull())
             .groupBy(F.to_date("t").alias("day")).agg(F.count_distinct("coin_id").alias("n")).collect()}
    assert set(est) == set(exact)
    within = sum(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert within >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_close_quantiles_within_rank_tolerance(spark, data_dir, scale):
    wh = tables.read_warehouse(spark, f"{data_dir}/{scale}")
    got = {(r["coin_key"], r["currency_key"]): r for r in
           A.approx_close_quantiles(wh.fact_candle, wh.dim_coin).collect()}
    closes = {}
    for r in wh.fact_candle.where(F.col("coin_key").isNotNull() & F.col("currency_key").isNotNull()
                                  & F.col("close_price").isNotNull()).collect():
        closes.setdefault((r["coin_key"], r["currency_key"]), []).append(float(r["close_price"]))
    assert set(got) == set(closes)
    for key, values in closes.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key][col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_coins_are_exact(spark, data_dir):
    tidy = tables.read(spark, f"{data_dir}/odd", "tidy_batches")
    got = {r["coin_id"]: (r["rows"], r["share"]) for r in B.heavy_coins(tidy).collect()}
    counts = {r["coin_id"]: r["count"] for r in tidy.where(F.col("coin_id").isNotNull())
              .groupBy("coin_id").count().collect()}
    total = sum(counts.values())
    assert got == {c: (n, n / total) for c, n in counts.items() if n / total >= 0.01}
