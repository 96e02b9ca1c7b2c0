"""Inputs on which a cut, a rounding or a pattern could lose or change rows."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F
from meterwise.functions.parsing import parse_number, parse_whole_number
from meterwise.operators.corrections import number_within_groups
from meterwise.operators.outliers import exact_quantile
from meterwise.operators.sketches import stratified_sample
from meterwise.streaming.trips import read_hourly_revenue, start_hourly_revenue_stream


def test_numbering_a_table_too_large_to_be_sampled_whole(spark):
    df = spark.range(600_000).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 5000).alias("trip_id"), F.col("id").alias("correction_id"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 7 % 8_000_000).alias("corrected_at"))
    order = ["corrected_at", "correction_id"]
    got = number_within_groups(df, "trip_id", order, "corrected_at", F.to_date("corrected_at"))
    w = Window.partitionBy("trip_id").orderBy(*order)
    expected = df.withColumn("version", F.row_number().over(w)).withColumn("next_value", F.lead("corrected_at").over(w))
    assert got.count() == 600_000 and got.exceptAll(expected.select(*got.columns)).count() == 0


def test_numbers_are_truncated_and_suffixes_refused(spark):
    texts = ["1.9999999", "-1.9999999", "5d", "12f", ".5", "-.5", ".", "1e3", " 7 ", "NaN", "1.", "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_whole_number(F.col("t")).alias("n"), parse_number(F.col("t")).cast("string").alias("d")).collect()
    assert [r["n"] for r in rows] == [1, -1, None, None, 0, 0, None, 1000, 7, None, 1, None]
    assert [r["d"] for r in rows] == ["1.9999999", "-1.9999999", None, None, "0.5", "-0.5", None, "1000.0", "7.0",
                                      "NaN", "1.0", None]


def test_exact_cutoff_with_more_values_than_the_bracket_holds(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        values = spark.range(20_000).select((F.col("id") * 0.25).alias("fare_amount"))
        assert exact_quantile(values, max_bracket_values=50) == (20_000, 18_999 * 0.25)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_sample_does_not_depend_on_the_layout(spark):
    rows = spark.range(30_000).select((F.col("id") % 9000).alias("x"), F.lit("short").alias("kind"))
    first, second = (sorted(r["x"] for r in stratified_sample(rows.repartition(n), "kind", 0.1).collect()) for n in (3, 11))
    assert first == second and 2500 < len(first) < 3500


def test_hourly_revenue_counts_files_that_landed_together_or_out_of_order(spark, workdir):
    schema = "pickup_datetime timestamp, landed_at timestamp, fare_amount double"
    pickup = dt.datetime(2024, 1, 5, 10, 30)
    for day in (9, 7, 7, 6):
        spark.createDataFrame([(pickup, dt.datetime(2024, 1, day), 2.0)] * 5, schema).write.mode("append").parquet(
            f"{workdir}/in")
        start_hourly_revenue_stream(spark, f"{workdir}/in", spark.read.parquet(f"{workdir}/in").schema,
                                    f"{workdir}/out", f"{workdir}/ckpt").awaitTermination()
    row = read_hourly_revenue(spark, f"{workdir}/out").first()
    assert (row["trips"], row["fare_sum"], row["late_rows"]) == (15, 30.0, 5)
