"""Landing, registering, publishing and partition replacement, each in a new folder."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from meterwise.plans import etl, jobs
from meterwise.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _db():
    return f"t_{uuid.uuid4().hex[:10]}"


def test_partitioned_write_and_month_replace(spark, small_dir, workdir):
    p = jobs.process_trips_exact(spark, small_dir)
    path = f"{workdir}/parts"
    back = etl.write_partitioned_trips(p, path)
    assert _same(back.drop("pickup_year", "pickup_month"), p)
    back = spark.createDataFrame(back.collect(), back.schema)  # snapshot before the replace
    folders = sorted(os.listdir(path))
    assert any(f.startswith("pickup_year=2024") for f in folders)
    assert "pickup_year=__HIVE_DEFAULT_PARTITION__" in folders
    untouched = {}
    for y in folders:
        if y.startswith("pickup_year"):
            for m in os.listdir(os.path.join(path, y)):
                untouched[(y, m)] = sorted(os.listdir(os.path.join(path, y, m)))
    changed = spark.createDataFrame(p.where(F.month("pickup_datetime") == 2).limit(5).collect(), p.schema)
    result = etl.replace_month_partition(changed, path, 2024, 2)
    feb = result.where("pickup_year = 2024 AND pickup_month = 2")
    assert _same(feb.drop("pickup_year", "pickup_month"), changed)
    assert _same(result.where("NOT (pickup_year <=> 2024 AND pickup_month <=> 2)"),
                 back.where("NOT (pickup_year <=> 2024 AND pickup_month <=> 2)"))
    for (y, m), files in untouched.items():
        if (y, m) != ("pickup_year=2024", "pickup_month=2"):
            assert sorted(os.listdir(os.path.join(path, y, m))) == files
    result = spark.createDataFrame(result.collect(), result.schema)
    again = etl.replace_month_partition(changed, path, 2024, 2)
    assert _same(again, result)


def test_replace_month_partition_runner_is_repeatable(spark, small_dir):
    a = jobs.replace_month_partition(spark, small_dir)
    b = jobs.replace_month_partition(spark, small_dir)
    assert _same(a, b)


def test_run_trip_etl(spark, small_dir, workdir):
    lines = read_table(spark, small_dir, "trip_csv_lines")
    db = _db()
    res = etl.run_trip_etl(spark, lines, f"{workdir}/trips_raw", db, "processed", f"{workdir}/processed",
                           database_location=f"{workdir}/{db}.db")
    checks = {r["file_name"]: r["accepted"] for r in jobs.csv_header_check(spark, small_dir).collect()}
    assert res.rejected_files == sorted(f for f, ok in checks.items() if not ok)
    t = res.table
    assert t.schema["VendorID"].dataType.simpleString() == "int"
    assert t.agg(F.max("fare_amount")).first()[0] <= res.cutoff
    n1 = t.count()
    again = etl.run_trip_etl(spark, lines, f"{workdir}/trips_raw", db, "processed", f"{workdir}/processed",
                             database_location=f"{workdir}/{db}.db")
    assert again.table.count() == 2 * n1


def test_run_trip_etl_fails_before_publishing(spark, small_dir, workdir):
    lines = read_table(spark, small_dir, "trip_csv_lines")
    # header and records made up for the test: fare_amount is missing from the header
    bad = spark.createDataFrame(
        [("bad.csv", 1, "trip_id,VendorID", lines.first()["landed_at"]),
         ("bad.csv", 2, "1,2", lines.first()["landed_at"])],
        "file_name string, line_no bigint, line string, landed_at timestamp")
    db = _db()
    with pytest.raises(Exception):
        etl.run_trip_etl(spark, bad, f"{workdir}/trips_raw", db, "processed", f"{workdir}/processed",
                         database_location=f"{workdir}/{db}.db")
    assert not os.path.exists(f"{workdir}/processed")


def test_incremental_etl_once_per_day(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "trip_records")
    path = f"{workdir}/incremental"
    part = etl.incremental_trip_etl(spark, raw, path, days_per_commit=10, max_commits=2)
    first_days = {r[0] for r in part.select("landed_date").distinct().collect()}
    full = etl.incremental_trip_etl(spark, raw, path, days_per_commit=10)
    again = etl.incremental_trip_etl(spark, raw, path, days_per_commit=10)
    assert _same(full, again)
    days = {r[0] for r in full.select("landed_date").distinct().collect()}
    assert first_days < days
    # each landing day equals the transform run over that day's rows alone
    from meterwise.config import EXACT_CONFIG
    from meterwise.plans.processing import run_transform

    for d in sorted(days)[:3] + sorted(days)[-2:]:
        one = run_transform(raw.where(F.to_date("landed_at") == F.lit(d)), EXACT_CONFIG).table
        assert _same(full.where(F.col("landed_date") == F.lit(d)).drop("landed_date"), one), d
