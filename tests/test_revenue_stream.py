"""Corrected daily revenue: any order and batching of the two feeds gives the batch result."""

import random

import pytest
from pyspark.sql import functions as F

from meterwise.operators.cleaning import cast_trip_records, dedup_rows, filter_valid_trips
from meterwise.operators.corrections import merge_trip_corrections
from meterwise.sources.tables import read_table
from meterwise.streaming.revenue import read_corrected_revenue, start_corrected_revenue_stream


def _plain(trips, corrections):
    rows = filter_valid_trips(cast_trip_records(merge_trip_corrections(dedup_rows(trips), corrections)))
    found = rows.where("pickup_datetime IS NOT NULL AND NOT isnan(fare_amount)").groupBy(F.to_date("pickup_datetime")).agg(
        F.count("*"), F.sum(F.col("fare_amount").cast("double"))).collect()
    return {r[0]: (r[1], pytest.approx(r[2])) for r in found}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_the_feeds(spark, small_dir, workdir, seed):
    trips = read_table(spark, small_dir, "trip_records")
    ids = [r[0] for r in trips.select("trip_id").distinct().orderBy("trip_id").limit(60).collect()]
    trips = trips.where(F.col("trip_id").isin(ids))
    draw = random.Random(seed)
    # corrections made up for the test: few trips draw many of them, and some delete a trip
    rows = [(i, draw.choice(ids[:40]), draw.choice(["U", "u", " U", "U", "D"] if i % 5 == 0 else ["U"]),
             draw.choice([None, 4.5, -2.0, 11.0]), None, None, 1_700_000_000 + draw.randrange(50)) for i in range(60)]
    corrections = spark.createDataFrame(rows, "correction_id long, trip_id long, op string, fare_amount double, "
                                        "tip_amount double, payment_type long, at long").withColumn(
        "corrected_at", F.timestamp_seconds("at")).drop("at")
    landing = {"t": trips, "c": corrections}
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    for step in range(3):
        for name, df in landing.items():
            key = F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(3))
            # the last step lands some rows once more
            part = df.where((key == step) | ((key == 0) & F.lit(step == 2)))
            part.coalesce(2).write.mode("append").parquet(f"{workdir}/{name}")
        start_corrected_revenue_stream(spark, f"{workdir}/t", trips.schema, f"{workdir}/c", corrections.schema,
                                       f"{workdir}/out", f"{workdir}/checkpoint", max_files_per_trigger=seed).awaitTermination()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = {r.pickup_date: (r.trips, r.fare_sum) for r in read_corrected_revenue(spark, f"{workdir}/out").collect()}
    assert got == _plain(trips, corrections)


def test_trips_are_not_kept_in_memory(spark, small_dir, workdir):
    tables = [read_table(spark, small_dir, name).limit(50) for name in ("trip_records", "trip_corrections")]
    for i, table in enumerate(tables):
        table.write.parquet(f"{workdir}/{i}")
    query = start_corrected_revenue_stream(spark, f"{workdir}/0", tables[0].schema, f"{workdir}/1", tables[1].schema,
                                           f"{workdir}/out", f"{workdir}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == [] and read_corrected_revenue(spark, f"{workdir}/out").count()
