"""Tables that jobs keep on storage: late, repeated and deleted rows, stops and second runs."""

import datetime as dt

from pyspark.sql import functions as F

from meterwise.plans import etl, jobs
from meterwise.schema import RAW_COLUMNS
from meterwise.sources.tables import read_table
from meterwise.streaming import corrections, trips


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _feed(spark, rows):
    return spark.createDataFrame(
        [(i, trip, op, fare, None, None, dt.datetime(2024, 2, day)) for i, trip, op, fare, day in rows],
        "correction_id bigint, trip_id bigint, op string, fare_amount double, tip_amount double, payment_type bigint, "
        "corrected_at timestamp")


def test_clean_stream_keeps_days_delivered_late_and_drops_their_copies(spark, small_dir, workdir):
    raw = read_table(spark, small_dir, "trip_records")
    day = F.to_date("landed_at")
    days = [r[0] for r in raw.select(day).distinct().orderBy(day).limit(4).collect()]
    for part in (days[2], days[0], days[3], days[0], days[1]):  # one day comes twice
        raw.where(day == F.lit(part)).write.mode("append").parquet(f"{workdir}/in")
        trips.start_clean_trip_stream(spark, f"{workdir}/in", raw.schema, f"{workdir}/out", f"{workdir}/ckpt",
                                      max_files_per_trigger=2).awaitTermination()
    raw.where(day.isin(days)).write.parquet(f"{workdir}/tables/trip_records.parquet")
    assert _same(trips.read_clean_trips(spark, f"{workdir}/out"), jobs.trip_features(spark, f"{workdir}/tables"))


def test_side_tables_are_stored_and_stay_the_same_on_a_second_run(spark, medium_dir, workdir):
    for name, job in (("quarantine", jobs.quarantine_invalid_trips), ("review", jobs.orphan_corrections),
                      ("trips", jobs.merge_trip_corrections)):
        first = job(spark, medium_dir, f"{workdir}/{name}")
        assert not first.isEmpty()
        rows = spark.createDataFrame(first.collect(), first.schema)
        assert _same(job(spark, medium_dir, f"{workdir}/{name}"), rows), name
    assert _same(corrections.read_trips_table(spark, f"{workdir}/trips", list(RAW_COLUMNS)), rows)


def test_valid_trips_go_on_when_others_are_quarantined(spark, small_dir, workdir):
    quarantined = jobs.quarantine_invalid_trips(spark, small_dir, f"{workdir}/invalid", f"{workdir}/processed")
    assert quarantined.count() + jobs.filter_valid_trips(spark, small_dir).count() == (
        jobs.dedup_trip_records(spark, small_dir).count())
    processed = spark.read.parquet(f"{workdir}/processed").drop("cumulative_fare")
    assert not processed.isEmpty()
    assert _same(processed, jobs.process_trips_exact(spark, small_dir).drop("cumulative_fare"))


def test_a_month_without_rows_is_emptied(spark, small_dir, workdir):
    table = jobs.process_trips_exact(spark, small_dir)
    before = etl.write_partitioned_trips(table, f"{workdir}/t")
    february = "pickup_year = 2024 AND pickup_month = 2"
    assert not before.where(february).isEmpty()
    others = before.where(f"NOT coalesce({february}, false)")
    rows = spark.createDataFrame(others.collect(), others.schema)
    for _ in range(2):
        assert _same(etl.replace_month_partition(table.limit(0), f"{workdir}/t", 2024, 2), rows)


def test_a_stream_after_another_job_keeps_its_first_batch(spark, workdir):
    """Corrections made up for the test: one batch from a job, then two streams on the same table."""
    table = f"{workdir}/trips"
    schema = "correction_id long, trip_id long, op string, fare_amount double, tip_amount double, payment_type long, corrected_at timestamp"
    trips = spark.sql("SELECT id AS trip_id, 1D AS fare_amount, 0D AS tip_amount, 1L AS payment_type FROM range(4)")
    feed = lambda n: spark.createDataFrame([(n, n, "U", 10.0 + n, None, None, dt.datetime(2024, 1, 1))], schema)
    corrections.create_trips_table(trips, table)
    corrections.upsert_corrections(table, feed(0), corrections.next_batch(spark, table))
    for stream in (1, 2):
        feed(stream).write.parquet(f"{workdir}/{stream}")
        for _ in range(2):
            corrections.start_corrections_upsert_stream(
                spark, f"{workdir}/{stream}", feed(0).schema, table, f"{workdir}/c{stream}", batches_per_merge=2).awaitTermination()
    corrections.upsert_corrections(table, feed(3), corrections.next_batch(spark, table))
    fares = corrections.read_trips_table(spark, table, ["trip_id", "fare_amount"])
    assert sorted(map(tuple, fares.collect())) == [(0, 10.0), (1, 11.0), (2, 12.0), (3, 13.0)]
