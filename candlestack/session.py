"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import datetime
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on.

    Times are UTC wall-clock values, so the session zone is UTC.  ANSI mode
    makes a narrowing cast (trade count to int, double to decimal) raise
    instead of silently producing null, which is how a load must fail.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without that setting gets a fresh temporary folder of its
    own; a cluster session must configure it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="candlestack-work-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the work root, stamped with the UTC time."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{work_root(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the work root.

    Used where a result feeds several actions and must not be recomputed
    differently (for example surrogate keys), and to survive executor loss.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a new table in the shared work folder, read back from there."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
