"""Hand-built rows read as text, with duplicates, NULLs, bad text and exact boundaries."""

import math

from pyspark.sql import functions as F

from meterwise.config import EXACT_CONFIG
from meterwise.operators.cumulative import cumulative_fare
from meterwise.plans.processing import run_transform

COLUMNS = ("trip_id,VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
           "fare_amount,tip_amount,payment_type,dropoff_latitude,dropoff_longitude").split(",")
# Made-up trips for the test; an empty field stands for a missing value.
ROWS = """1,1,2024-01-06 23:50:00,2024-01-07 00:10:00,1,1.99,10,2,1,40.63,-73.78
1,1,2024-01-06 23:50:00,2024-01-07 00:10:00,1,1.99,10,2,1,40.63,-73.78
2,2,2024-01-07 00:00:00,2024-01-07 00:01:30,2,2,20,5,2,40.65,-73.76
3,1,2024-02-06 08:00:00,2024-02-06 08:30:00,1,10,40,,3,40.77,-73.88
4,2,2024-01-08 12:00:00,2024-01-08 11:55:00,6,10.01,0,,4,40.78,-73.86
5,1,not-a-time,2024-01-08 12:00:00,1,0,4,1,5,,
6,2,2024-01-31 09:00:00,2024-01-31 09:00:00,1.9,3,8,-2,6,40.64,-73.87
7,1,2024-01-31 10:00:00,2024-01-31 10:06:00,1,NaN,2,4,,0,0
8,1,2024-01-31 10:00:00,2024-01-31 10:06:00,1,NaN,2,4,,0,0
9,1,2024-01-09 10:00:00,2024-01-09 10:05:00,1,1,-1,0,1,0,0
10,1,2024-01-09 10:00:00,2024-01-09 10:05:00,1,-0.5,5,0,1,0,0
11,1,2024-01-09 10:00:00,2024-01-09 10:05:00,0,1,5,0,1,0,0
12,1,2024-01-09 10:00:00,2024-01-09 10:05:00,1,1,abc,0,1,0,0
13,1,2024-01-09 10:00:00,2024-01-09 10:05:00,,1,5,0,1,0,0
14,1,2024-01-09 10:00:00,2024-01-09 10:05:00,1,1,NaN,0,1,0,0"""

# trip_id: day, hour, day of week, weekend, category, tip %, minutes, type, shared, payment, cumulative
EXPECTED = {
    1: (6, 23, 7, 1, "short", 20.0, 20.0, "JFK", 0, "Credit Card", 54.0),
    2: (7, 0, 1, 1, "medium", 25.0, 1.5, "JFK", 1, "Cash", 74.0),
    3: (6, 8, 3, 0, "medium", None, 30.0, "LGA", 0, "No Charge", 54.0),
    4: (8, 12, 2, 0, "long", 0.0, -5.0, "LGA", 1, "Dispute", 74.0),
    5: (None, None, None, 0, "short", 25.0, None, "Regular", 0, "Unknown", 4.0),
    6: (31, 9, 4, 0, "medium", -25.0, 0.0, "Regular", 0, "Voided Trip", 86.0),
    7: (31, 10, 4, 0, "long", 200.0, 6.0, "Regular", 0, "Other", 86.0),
    8: (31, 10, 4, 0, "long", 200.0, 6.0, "Regular", 0, "Other", 86.0),
}


def _raw(spark):
    rows = [tuple(v if v != "" else None for v in line.split(",")) for line in ROWS.splitlines()]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


def test_edge_rows_through_the_transform(spark):
    run = run_transform(_raw(spark), EXACT_CONFIG)
    assert run.cutoff == 40.0
    out = cumulative_fare(run.trimmed).select(
        F.col("trip_id").cast("int"), "pickup_day_of_month", "pickup_hour", "pickup_day_of_week",
        "is_weekend", "trip_category", "tip_percentage", "trip_duration_minutes", "trip_type",
        "is_shared_ride", "payment_type_desc", "cumulative_fare",
    ).collect()
    got = {}
    for r in out:
        got.setdefault(r[0], []).append(tuple(r[1:]))
    assert sorted(got) == sorted(EXPECTED)
    for trip, rows in got.items():
        assert len(rows) == 1, trip
        for a, b in zip(rows[0], EXPECTED[trip]):
            if isinstance(b, float):
                assert a is not None and math.isclose(a, b, rel_tol=1e-6), (trip, rows[0])
            else:
                assert a == b, (trip, rows[0])


def test_quarantine_reasons(spark):
    from meterwise.operators.cleaning import cast_trip_records, dedup_rows, split_valid_invalid

    valid, invalid = split_valid_invalid(cast_trip_records(dedup_rows(_raw(spark))))
    reasons = {int(r[0]): r[1] for r in invalid.select("trip_id", "reason").collect()}
    assert reasons == {9: "fare_negative", 10: "distance_negative", 11: "passengers_below_one",
                       12: "fare_missing", 13: "passengers_missing"}
    assert valid.count() + invalid.count() == dedup_rows(_raw(spark)).count()
