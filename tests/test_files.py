"""File sinks and sources: exact round trips, header-driven scans, backfill."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from candlestack import schemas
from candlestack.operators import backfill as BF
from candlestack.operators import tidy as T
from candlestack.plans import files
from candlestack.sources import csv, snapshots, tables

TIDY = ", ".join(f"{n} {t.simpleString()}" for n, t in schemas.TIDY_COLUMNS)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up labels with commas, quotes, edge spaces, empty text and non-ASCII letters.
    rows = [("b1", "2026-02-10T12:57:21Z", "a, \"q\" ", " edge ", "", "usd", "2026-02-10T12:00:00Z",
             None, 1e-05, 2.0, 0.5, 1.5, None, 3.0, 2**33),
            ("b2", None, "ñandu", "ñ", "Ñandu", None, None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "batch_file string, " + TIDY)
    out = tempfile.mkdtemp() + "/csv"
    csv.write_batches(df, out)
    assert _rows(csv.read_batches(spark, out)) == _rows(df)
    text = csv.scan_by_header(spark, out).collect()
    assert {r["coin_id"] for r in text} == {"a, \"q\" ", "ñandu"}
    assert {r["name"] for r in text} == {"", "Ñandu"}


def test_write_tidy_csv_reads_back_every_row(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    back = files.write_tidy_csv(spark, folder, tempfile.mkdtemp() + "/out")
    source = tables.read(spark, folder, "tidy_batches").select("batch_file", *schemas.TIDY_NAMES)
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_legacy_scan_by_header_matches_values(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scanned = files.scan_legacy_csv(spark, folder, tempfile.mkdtemp() + "/legacy")
    source = tables.read(spark, folder, "tidy_batches")
    text_cols = [n for n, t in schemas.TIDY_COLUMNS if t.simpleString() == "string"]
    as_text = source.select("batch_file", *text_cols)
    assert scanned.select("batch_file", *text_cols).exceptAll(as_text).count() == 0
    numbers = scanned.select("batch_file", *[F.col(c).cast(t) for c, t in schemas.TIDY_COLUMNS
                                             if t.simpleString() != "string"])
    typed = source.select("batch_file", *[c for c, t in schemas.TIDY_COLUMNS if t.simpleString() != "string"])
    assert numbers.exceptAll(typed).count() == 0 and typed.exceptAll(numbers).count() == 0


def _brute_force_backfill(rows):
    """Per-batch conversion written out row by row, as a check of the Spark job."""
    import datetime as dt
    import re

    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch_file"], []).append(r)
    iso_re = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")

    def is_iso(s):
        if not iso_re.match(s):
            return False
        try:
            dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%SZ")
            return True
        except ValueError:
            return False

    def is_stamp(s):
        if not re.match(r"^\d{8}T\d{6}Z$", s):
            return False
        try:
            dt.datetime.strptime(s, "%Y%m%dT%H%M%SZ")
            return True
        except ValueError:
            return False

    def conv(s):
        if s is None or not re.match(r"^\d{1,15}$", s):
            return s
        t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(s) // 1000)
        return t.strftime("%Y-%m-%dT%H:%M:%SZ")

    out = []
    for name, rs in by_batch.items():
        ok = all(v is None or re.match(r"^\d{1,15}$", v) or is_iso(v)
                 for r in rs for v in (r["open_time"], r["close_time"]))
        if not ok:
            continue
        stamps = all(r["extracted_at_utc"] is None or is_stamp(r["extracted_at_utc"])
                     or is_iso(r["extracted_at_utc"]) for r in rs)
        for r in rs:
            e = r["extracted_at_utc"]
            if stamps and e is not None and is_stamp(e):
                e = dt.datetime.strptime(e, "%Y%m%dT%H%M%SZ").strftime("%Y-%m-%dT%H:%M:%SZ")
            out.append((name, e, conv(r["open_time"]), conv(r["close_time"])))
    return sorted(out, key=repr)


def test_backfill_matches_brute_force_and_is_idempotent(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        tidy = tables.read(spark, f"{data_dir}/{scale}", "tidy_batches")
        converted, _ = BF.backfill(tidy)
        got = sorted((tuple(r) for r in converted.select(
            "batch_file", "extracted_at_utc", "open_time", "close_time").collect()), key=repr)
        assert got == _brute_force_backfill(tidy.collect())
        twice, left = BF.backfill(converted)
        assert left.count() == 0
        assert twice.exceptAll(converted).count() == 0


def test_snapshot_layouts_read_the_same(spark):
    # Made-up snapshot documents.
    docs = [{"extracted_at_utc": "20260210T125721Z", "coin_id": c, "vs_currency": "usd", "source": "test",
             "market_data": [{"coin_id": c, "symbol": c[:3], "name": c.capitalize(), "open_time": 1770724800000,
                              "open_price": 1.0, "high_price": 2.0, "low_price": 0.5, "close_price": 1.5,
                              "close_time": 1770728399999, "quote_asset_volume": 3.0, "number_of_trades": 7,
                              "extra_field": "dropped"}]} for c in ("alpha", "beta", "gamma")]
    d = tempfile.mkdtemp()
    os.makedirs(f"{d}/indented")
    for doc in docs:
        with open(f"{d}/indented/{doc['coin_id']}_20260210T125721Z.json", "w") as f:
            json.dump(doc, f, indent=2)
    with open(f"{d}/lines.json", "w") as f:
        f.write("\n".join(json.dumps(doc) for doc in docs))
    a = snapshots.read_snapshots(spark, f"{d}/indented", snapshots.INDENTED)
    b = snapshots.read_snapshots(spark, f"{d}/lines.json", snapshots.LINES)
    ta, tb = T.snapshots_to_tidy(a.withColumn("snapshot_id", F.lit(1))), \
        T.snapshots_to_tidy(b.withColumn("snapshot_id", F.lit(1)))
    assert _rows(ta) == _rows(tb) and len(_rows(ta)) == 3
    row = ta.where(F.col("coin_id") == "alpha").first()
    assert row["volume"] is None and row["extracted_at_utc"] == "2026-02-10T12:57:21Z"
    assert row["close_time"] == "2026-02-10T12:59:59Z"


def test_snapshots_to_tidy_keeps_stamps_when_one_fails(spark):
    schema = schemas.SNAPSHOT_DOCUMENT.add("snapshot_id", "long")
    candle = ("x", "x", "X", 1770724800000, 1.0, 1.0, 1.0, 1.0, 1.0, 1770728399999, 1.0, 1)
    ok = spark.createDataFrame([("20260210T125721Z", "x", "usd", "s", [candle], 1),
                                (None, "x", "usd", "s", [candle], 2)], schema)
    assert sorted(r[0] or "" for r in T.snapshots_to_tidy(ok).select("extracted_at_utc").collect()) == \
        ["", "2026-02-10T12:57:21Z"]
    bad = ok.unionByName(spark.createDataFrame([("junk", "x", "usd", "s", [candle], 3)], schema))
    assert sorted(r[0] or "" for r in T.snapshots_to_tidy(bad).select("extracted_at_utc").collect()) == \
        ["", "20260210T125721Z", "junk"]
    empty = spark.createDataFrame([("20260210T125721Z", "x", "usd", "s", None, 4),
                                   ("20260210T125721Z", "x", "usd", "s", [], 5)], schema)
    out = T.snapshots_to_tidy(empty)
    assert out.count() == 0 and out.columns == schemas.TIDY_NAMES


def test_staging_read_is_strict_and_picks_finished_batches(spark):
    root = tempfile.mkdtemp() + "/landing"
    good = [("b1", "2026-02-10T12:57:21Z", "x", "x", "X", "usd", "2026-02-10T12:00:00Z", "2026-02-10T12:59:59Z",
             1.0, 2.0, 0.5, 1.5, 3.0, 4.0, 5)]
    bad = [("b2", "20260210T125721Z", "x", "x", "X", "usd", "junk", None,
            1.0, 2.0, 0.5, 1.5, 3.0, 4.0, 5)]
    for name, rows in (("one", good), ("two", bad)):
        df = spark.createDataFrame(rows, "batch_file string, " + TIDY).drop("batch_file")
        df.coalesce(1).write.options(**csv.WRITE_OPTIONS).csv(f"{root}/{name}")
    os.makedirs(f"{root}/three-unfinished")
    staged = csv.read_staging(spark, f"{root}/one").collect()
    assert staged[0]["open_time"].isoformat() == "2026-02-10T12:00:00"
    assert str(staged[0]["volume"]) == "3.00000000"
    with pytest.raises(Exception):
        csv.read_staging(spark, f"{root}/two")
    newest = csv.newest_finished_batch(spark, root)
    assert newest.endswith("/two")


def test_batches_are_files_of_their_own_names(spark, tmp_path):
    # Made-up names, among them ones that a file can't have or that readers skip.
    names = ["a.csv", "b", "c/d: 1%2F+é.csv", "_e.csv", ".f", "007", "g.gz"]
    df = spark.createDataFrame([(n, n) for n in names], "batch_file string, coin_id string")
    csv.write_batches(df.repartition(3), f"{tmp_path}/new", columns=["coin_id"])
    files_written = [p for p in (tmp_path / "new").rglob("*.csv") if p.is_file() and not p.name.startswith(".")]
    assert len(files_written) == len(names) and "a.csv" in {p.name for p in files_written}
    assert len(list((tmp_path / "new").glob("part=*"))) < len(names)
    df.write.options(**csv.WRITE_OPTIONS).partitionBy("batch_file").csv(f"{tmp_path}/folders")
    for folder in ("new", "folders"):
        back = csv.read_batches(spark, f"{tmp_path}/{folder}", df.select("coin_id").schema)
        assert _rows(back) == sorted(((n, n) for n in names), key=repr)
    with pytest.raises(FileExistsError):
        csv.write_batches(df, f"{tmp_path}/new", columns=["coin_id"])


def test_many_small_batches_are_read_by_few_tasks(spark, tmp_path):
    df = spark.range(120).selectExpr("concat('b', id % 40, '.csv') as batch_file", "cast(id as string) as coin_id", "id * 0.5 as volume")
    small = {"spark.sql.files.maxPartitionBytes": "4m", "spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    before = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        csv.write_batches(df, f"{tmp_path}/new", columns=["coin_id", "volume"])
        back = csv.read_batches(spark, f"{tmp_path}/new", spark.createDataFrame([], "coin_id string, volume double").schema)
        assert back.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism < 40
        assert _rows(back) == _rows(df.withColumn("volume", F.col("volume").cast("double")))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_a_scan_reads_each_file_once_and_keeps_lone_nulls(spark, tmp_path):
    rows = [("a.csv", "x", None), ("a.csv", None, None), ("b.csv", None, 2.0), ("b.csv", "y", 1.0)]
    df = spark.createDataFrame(rows, "batch_file string, coin_id string, volume double")
    tidy = df.select("batch_file", *[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in schemas.TIDY_COLUMNS])
    scanned = csv.scan_by_header(spark, files.write_legacy_style(tidy, f"{tmp_path}/legacy"))
    assert _rows(scanned.select("batch_file", "coin_id", F.col("volume").cast("double"))) == _rows(df)
    plan = scanned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan


def test_backfill_reads_the_batches_once_for_its_plans(spark, tmp_path):
    spark.createDataFrame([("a", "1770724800000")], "batch_file string, open_time string").select("batch_file", *[
        F.col(c) if c == "open_time" else F.lit(None).cast(t).alias(c) for c, t in schemas.TIDY_COLUMNS]).write.parquet(f"{tmp_path}/tidy")
    converted, left = BF.backfill(spark.read.parquet(f"{tmp_path}/tidy"))
    assert [r["open_time"] for r in converted.collect()] == ["2026-02-10T12:00:00Z"]
    scans = [df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") for df in (converted, left)]
    assert scans == [1, 0]
