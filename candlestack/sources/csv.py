"""Tidy CSV batches: writing, strict staging reads and header-driven legacy scans.

Dialect: a header line, ``"`` as both quote and escape (so quotes inside
text double up), no trimming of leading or trailing spaces, null as an
empty field and the empty string as ``""``.  Reading keeps the two apart
by giving ``nullValue`` a text no field ever holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlestack import schemas
from candlestack.operators.sizing import file_bytes
from candlestack.sources import fs, named_files

BATCH = "batch_file"
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Text that no CSV field holds; an empty unquoted field still reads as null.
NULL_SENTINEL = "\u0000null\u0000"
# A small batch needs no buffer of two megabytes, the default for each file.
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true", "nullValue": NULL_SENTINEL, "inputBufferSize": str(1 << 16)}
# Text that a task reads, in however many files.
TASK_BYTES = 32 << 20
# Marker in a folder once a write to it has finished.
FINISHED_MARKER = "_SUCCESS"


def _file_name(batch: Column) -> Column:
    """The name of a batch's file: its own, with what can't stand in one as percent codes.

    A ``%`` before the ending marks one that the batch's name lacks.
    """
    name = F.coalesce(batch, F.lit(""))
    for character in "%/:":
        name = F.replace(name, F.lit(character), F.lit(f"%{ord(character):02X}"))
    for first in "_.":  # files beginning with these are hidden from readers
        name = F.when(name.startswith(first), F.concat(F.lit(f"%{ord(first):02X}"), F.substr(name, F.lit(2)))).otherwise(name)
    return F.when(name.endswith(".csv"), name).otherwise(F.concat(name, F.lit("%.csv")))


def _read_with_names(reader: DataFrameReader, schema: T.StructType, root: str) -> DataFrame:
    """Rows of CSV files with their batch: from a file's folder if that names one, else from the file's name.

    Spark counts a file as several megabytes at least, so that small batches
    would make a task for every few of them.  Here tasks go by the size of the text.
    """
    rows = reader.schema(schema).csv(root)
    tasks = max(4 * rows.sparkSession.sparkContext.defaultParallelism, file_bytes(rows) // TASK_BYTES)
    if BATCH in rows.columns:  # read again, so that a name of digits stays text
        return reader.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])).csv(root).coalesce(tasks)

    def decoded(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # Spark gives the name as it stands in a URI, so with percent codes of its own.
    file_name = F.col("_metadata.file_name")
    name = F.regexp_replace(decoded(file_name), r"%\.csv$", "")
    plain = ~file_name.contains("%")  # as most are; decoding a name takes nearly as long as reading a row
    return rows.withColumn(BATCH, F.when(plain, file_name).otherwise(F.nullif(decoded(name), F.lit("")))).coalesce(tasks)


def write_batches(rows: DataFrame, out_root: str, columns: list[str] | None = None) -> str:
    """Write each batch's rows as a CSV file with a header, named like the batch.

    ``out_root`` must be new: a batch is never overwritten, so a path
    that is being read can never be replaced under its reader.  A batch too
    large for one task becomes several files of its name.  Stores that only
    Hadoop can reach get a folder per batch instead.
    """
    cols = columns or schemas.TIDY_NAMES
    spark = rows.sparkSession
    together = rows.select(BATCH, *cols).hint("rebalance", BATCH)
    if not named_files.can_write(out_root):
        together.write.mode("errorifexists").options(**WRITE_OPTIONS).partitionBy(BATCH).csv(out_root)
        return out_root
    if fs.exists(spark, out_root):
        raise FileExistsError(out_root)
    # A null alone in its row would leave an empty line, which readers skip.
    options = WRITE_OPTIONS if len(cols) > 1 else {**WRITE_OPTIONS, "nullValue": NULL_SENTINEL}
    lines = together.select(_file_name(F.col(BATCH)).alias("file_name"), F.to_csv(F.struct(*cols), options).alias("line"))
    named_files.write_parts(lines, out_root, header=",".join(cols))
    fs.write_text(spark, f"{out_root}/{FINISHED_MARKER}", "")
    return out_root


def read_batches(spark: SparkSession, root: str, schema: T.StructType = schemas.TIDY_SCHEMA,
                 strict: bool = True) -> DataFrame:
    """Read batches written by ``write_batches``, checking each header against ``schema``.

    With ``strict`` a value that does not fit its type fails the read
    (validated only once every column is read, never by a bare count).
    """
    reader = spark.read.options(**READ_OPTIONS).option("enforceSchema", "false") \
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
    return _read_with_names(reader, schema, root).select(BATCH, *schema.fieldNames())


def scan_by_header(spark: SparkSession, root: str, columns: list[str] = schemas.TIDY_NAMES) -> DataFrame:
    """Read CSV files whose headers name any subset of ``columns``, in any order, as text.

    Each file's first row is its header, by which its other rows are put in
    order as they pass.  A column a file lacks reads as null.  Files with
    quoted line breaks are never split, so a task meets each header before
    its rows, and every file is read once.
    """
    text = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(columns))])
    reader = spark.read.options(**{**READ_OPTIONS, "header": "false"}).option("mode", "PERMISSIVE")
    rows = _read_with_names(reader, text, root).select(F.col("_metadata.file_path").alias("_file"), BATCH, *text.fieldNames())

    def by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, header = None, []
        for batch in batches:
            runs, start, found = pc.run_end_encode(batch["_file"]), 0, []
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if name != file:
                    file, header = name, [batch[f][start].as_py() for f in text.fieldNames()]
                    start += 1
                part = batch.slice(start, end - start)
                found.append(pa.RecordBatch.from_arrays([part[BATCH], *[
                    part[f"_c{header.index(c)}"] if c in header else pa.nulls(len(part), pa.string()) for c in columns]],
                    [BATCH, *columns]))
                start = end
            yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    return rows.mapInArrow(by_header, T.StructType([T.StructField(c, T.StringType()) for c in (BATCH, *columns)]))


def newest_finished_batch(spark: SparkSession, landing_root: str) -> str:
    """The most recently modified batch folder that a finished write left.

    Only folders holding the finished marker are candidates; ties go to the
    greater path.  No finished batch is an error.
    """
    done = [(mtime, path) for path, mtime in fs.list_folders(spark, landing_root)
            if fs.exists(spark, f"{path}/{FINISHED_MARKER}")]
    if not done:
        raise FileNotFoundError(f"no finished batch under {landing_root}")
    return max(done)[1]


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """One tidy CSV batch typed strictly as staging holds it; any bad value fails.

    Columns bind by position after the header, times must be ISO text and
    measures decimal(38,8).  Every column is parsed by a no-op write before
    the frame is returned, because a bare count would parse none of them.
    """
    df = (spark.read.schema(schemas.STAGING_SCHEMA).options(**READ_OPTIONS)
          .option("mode", "FAILFAST").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss'Z'")
          .csv(path))
    df.write.format("noop").mode("overwrite").save()
    return df
