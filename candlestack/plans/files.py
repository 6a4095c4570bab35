"""Jobs that write and read files: tidy CSV batches, legacy scans and backfills.

Every job writes to a fresh folder under the session's shared work folder
(or a folder the caller names that does not exist yet), never over input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack import schemas, session
from candlestack.operators import backfill as BF
from candlestack.operators.sizing import broadcast_if_small
from candlestack.sources import csv, tables


def _tidy(spark: SparkSession, root: str) -> DataFrame:
    return tables.read(spark, root, "tidy_batches")


def write_tidy_csv(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write every batch as CSV with a header and return what reading it back gives."""
    session.prepare(spark)
    out = out_root or session.fresh_folder(spark, "tidy-csv")
    csv.write_batches(_tidy(spark, root), out)
    return csv.read_batches(spark, out)


def write_legacy_style(tidy: DataFrame, out_root: str) -> str:
    """Write each batch with a header naming only its columns that hold a value.

    The batch table is split by layout (the columns a batch fills) once, and
    every layout is then one write of its own part.  A batch without any value
    names all columns.
    """
    spark = tidy.sparkSession
    named = F.array_join(F.array(*[F.when(F.count(c) > 0, c) for c in schemas.TIDY_NAMES]), ",")
    layouts = session.materialize(tidy.groupBy(csv.BATCH).agg(named.alias("_columns")).select(
        csv.BATCH, F.when(F.col("_columns") == "", ",".join(schemas.TIDY_NAMES)).otherwise(F.col("_columns")).alias("_columns")))
    parts = session.fresh_folder(spark, "batch-layouts")
    tidy.join(broadcast_if_small(layouts), csv.BATCH).write.partitionBy("_columns").parquet(parts)
    rows = spark.read.parquet(parts)
    for i, (columns,) in enumerate(layouts.select("_columns").distinct().collect()):
        csv.write_batches(rows.where(F.col("_columns") == columns), f"{out_root}/layout={i}", columns=columns.split(","))
    return out_root


def scan_legacy_csv(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write batches in their own column layouts, then read every file back by header as text."""
    session.prepare(spark)
    out = out_root or session.fresh_folder(spark, "legacy-csv")
    write_legacy_style(_tidy(spark, root), out)
    scanned = csv.scan_by_header(spark, out)
    return scanned.select(csv.BATCH, *schemas.TIDY_NAMES)


@dataclass
class BackfillReport:
    converted_root: str
    converted: DataFrame
    unconverted: DataFrame


def backfill_batches(tidy: DataFrame, out_root: str) -> BackfillReport:
    """Write converted batches as new CSV files; the input batches stay as the backup."""
    converted, left = BF.backfill(tidy)
    csv.write_batches(converted, out_root)
    return BackfillReport(out_root, converted, left)


def backfill_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every batch with epoch and compact-stamp times converted to ISO text.

    The converted batches are written as new CSV files, and the batches left
    as they are, with the reason, as a table beside them.
    """
    session.prepare(spark)
    out = session.fresh_folder(spark, "backfill")
    report = backfill_batches(_tidy(spark, root), f"{out}/batches")
    report.unconverted.write.parquet(f"{out}/unconverted")
    return report.converted
