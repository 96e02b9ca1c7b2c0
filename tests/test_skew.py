"""Skew-tolerant operators on rows where one key holds most of the data."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from meterwise.operators.corrections import number_within_groups, trip_fare_history
from meterwise.operators.reports import top_ranked_per_group


def test_numbering_a_hot_group_matches_row_number(spark):
    base = dt.datetime(2024, 1, 1)
    # made-up corrections: trip 1 holds most rows, others few; times repeat within a trip
    rows = [(1, i, base + dt.timedelta(minutes=i // 3)) for i in range(3000)]
    rows += [(k, 10_000 + k * 10 + j, base + dt.timedelta(minutes=j)) for k in range(2, 40) for j in range(3)]
    df = spark.createDataFrame(rows, "trip_id bigint, correction_id bigint, corrected_at timestamp")
    got = number_within_groups(df, "trip_id", ["corrected_at", "correction_id"], "corrected_at",
                               F.date_trunc("hour", "corrected_at"))
    w = Window.partitionBy("trip_id").orderBy("corrected_at", "correction_id")
    expected = df.withColumn("version", F.row_number().over(w).cast("int")).withColumn(
        "next_value", F.lead("corrected_at").over(w))
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert expected.select(*got.columns).exceptAll(got).count() == 0


def test_fare_history_with_hot_trip(spark):
    base = dt.datetime(2024, 1, 2)
    # made-up corrections feed: ops in mixed case, repeats, deletes and NULL fares
    rows = []
    for i in range(2000):
        op = ["U", " u", "d", "U "][i % 4]
        fare = None if (i % 7 == 0 or op.strip().upper() == "D") else float(i)
        rows.append((i, 7, op, fare, None, None, base + dt.timedelta(seconds=i // 2), "audit", None))
    rows += rows[:50]
    df = spark.createDataFrame(rows, "correction_id bigint, trip_id bigint, op string, fare_amount double, "
                               "tip_amount double, payment_type bigint, corrected_at timestamp, "
                               "source string, note string")
    got = trip_fare_history(df).orderBy("version").collect()
    versions = sorted({(r[6], r[0], r[3]) for r in rows if r[2].strip().upper() == "U" and r[3] is not None})
    assert [g["version"] for g in got] == list(range(1, len(versions) + 1))
    assert [(g["valid_from"], g["correction_id"], g["fare_amount"]) for g in got] == versions
    assert [g["valid_to"] for g in got] == [v[0] for v in versions[1:]] + [None]


def test_top_ranked_with_hot_group_keeps_ties(spark):
    rows = [("hot", float(i % 500)) for i in range(5000)] + [("cold", 1.0), ("cold", 1.0), ("cold", 0.5)]
    df = spark.createDataFrame(rows, "g string, d double").repartition(8)
    got = top_ranked_per_group(df, "g", F.col("d").desc(), 3, "r")
    w = Window.partitionBy("g").orderBy(F.col("d").desc())
    expected = df.withColumn("r", F.rank().over(w)).where("r <= 3")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
