"""Differences between two versions of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack import schemas
from candlestack.operators import warehouse as W
from candlestack.sources.warehouse_store import WarehouseStore


def fact_differences(store: WarehouseStore, before: int, after: int) -> DataFrame:
    """The candles that one committed version of ``store`` has otherwise than another.

    ``change`` is ``added``, ``removed`` or ``changed``, and
    ``changed_columns`` names the columns of a changed candle that differ.
    The other columns hold the later version's row, or the earlier one's
    where the candle was removed, with codes in place of keys.  Candles are
    told apart by their id.  Only dates whose digests differ are read, so the
    cost follows the size of the difference, not that of the fact.
    """
    days = store.differing_days(before, after)
    columns = [c for c in schemas.FACT_CANDLE.fieldNames() if c != "candle_id"]

    def side(version: int, name: str) -> DataFrame:
        return store.read_fact(store.manifest(version), days).select("candle_id", F.struct(*columns).alias(name))

    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    rows = side(before, "_old").join(side(after, "_new"), "candle_id", "full").where("_old is distinct from _new").select(
        "candle_id", change.alias("change"),
        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.coalesce("_new", "_old").alias("_row")).select("candle_id", "change", "changed_columns", "_row.*")

    # Members are never taken out of a dimension, so the later version knows the codes of both.
    now = store.read_version(after)
    coded = W.fact_with_codes(rows, now.dim_coin, now.dim_currency, now.dim_interval, carry=("change", "changed_columns"))
    return coded.select("change", "changed_columns", *schemas.FACT_WITH_CODES)
