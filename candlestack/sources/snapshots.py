"""Landed snapshot documents as JSON: one document per coin and run.

Spark writes JSON Lines (one document per line, many per file); documents
written one per file and indented span many lines.  The layout must be
given when reading: the wrong setting silently loses documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestack import schemas

LINES, INDENTED = "lines", "indented"


def write_snapshots(docs: DataFrame, out_root: str, partition_by: str = "run_stamp") -> str:
    """Write documents as JSON Lines, one folder per run; null fields are kept."""
    docs.hint("rebalance", partition_by).write.mode("errorifexists") \
        .option("ignoreNullFields", "false").partitionBy(partition_by).json(out_root)
    return out_root


def read_snapshots(spark: SparkSession, paths: str | list[str], layout: str = LINES) -> DataFrame:
    """Read snapshot documents; malformed JSON fails the read.

    Candle fields beyond the twelve known ones are dropped by the explicit
    schema, and absent ones read as null.
    """
    if layout not in (LINES, INDENTED):
        raise ValueError(f"layout must be {LINES!r} or {INDENTED!r}")
    reader = spark.read.schema(schemas.SNAPSHOT_DOCUMENT).option("mode", "FAILFAST") \
        .option("multiLine", "true" if layout == INDENTED else "false")
    return reader.json(paths)
