"""Laws of the cleaning and window operators, and the shape of the physical plans."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from meterwise.operators.cleaning import dedup_rows
from meterwise.operators.cumulative import cumulative_fare
from meterwise.plans import jobs


def test_dedup_is_idempotent_and_covering(spark, small_dir):
    raw = jobs.raw_trips(spark, small_dir)
    once = dedup_rows(raw)
    assert once.count() == dedup_rows(once).count()
    assert once.count() == once.distinct().count()
    assert raw.subtract(once).count() == 0


def test_cumulative_fare_equals_plain_window(spark, small_dir):
    t = jobs.processed_rows(spark, small_dir)
    ours = cumulative_fare(t).select("trip_id", "landed_at", "cumulative_fare")
    w = Window.orderBy(F.col("pickup_day_of_month").asc_nulls_first())
    plain = t.select("trip_id", "landed_at",
                     F.sum(F.col("fare_amount").cast("double")).over(w).alias("plain"))
    joined = ours.join(plain, ["trip_id", "landed_at"])
    assert joined.where(F.abs(F.col("cumulative_fare") - F.col("plain")) > 1e-6).count() == 0
    total = t.agg(F.sum(F.col("fare_amount").cast("double"))).first()[0]
    assert abs(ours.agg(F.max("cumulative_fare")).first()[0] - total) < 1e-6


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_and_no_trip_level_single_partition(spark, small_dir):
    for name in ("process_trips_exact", "process_trips", "trip_features", "daily_trip_summary",
                 "longest_trips_per_day", "dropoff_zone_by_coordinates", "merge_trip_corrections",
                 "trip_fare_history", "parse_csv_records", "landed_file_inventory"):
        df = getattr(jobs, name)(spark, small_dir)
        df.collect()
        plan = _plan(df)
        assert "EvalPython" not in plan and "BatchEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        # every single-partition exchange sits directly on an aggregate's output
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "SinglePartition" in line:
                below = "\n".join(lines[i + 1:i + 4])
                assert "HashAggregate" in below or "ShuffleQueryStage" in below, (name, below)
