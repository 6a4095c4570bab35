"""Join-side sizing: broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The most rows and bytes a lookup side may have to be shipped to every task.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 128 << 20


def _width(field: T.StructField) -> Column:
    """About how many bytes a value takes."""
    if isinstance(field.dataType, (T.StringType, T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.col(f"`{field.name}`").cast("string")), F.lit(0)) + 8
    return F.lit(16)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                       byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast if it has at most ``limit`` rows and ``byte_limit`` bytes.

    The check reads at most ``limit + 1`` rows.  Larger sides are returned
    unchanged, so the planner (with adaptive execution) picks a shuffled join.
    """
    width = F.lit(0)
    for field in df.schema.fields:
        width = width + _width(field)
    rows, size = df.limit(limit + 1).agg(F.count("*"), F.sum(width)).first()
    return F.broadcast(df) if rows <= limit and (size or 0) <= byte_limit else df


def file_bytes(df: DataFrame) -> int:
    """The size of the files of ``df``, just as read from a folder, from Spark's listing of them."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
