"""Aggregate reports over processed trips.

Every report is one grouped aggregate (partial aggregation map side, a
shuffle of at most one row per group per task) or a window over such an
aggregate's small output.  Inputs are processed trip rows: the published
columns, optionally with ``trip_id`` and zone ids kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.operators.cumulative import running_totals


def _fare() -> Column:
    return F.col("fare_amount").cast("double")


def _date() -> Column:
    return F.to_date("pickup_datetime")


def _mean_non_nan(c: Column) -> Column:
    """Mean over values that are neither NULL nor NaN (NULL when there are none)."""
    return F.avg(F.when(~F.isnan(c), c))


def daily_trip_summary(p: DataFrame) -> DataFrame:
    """Per pickup date (NULL pickups form one group): trips, revenue and means."""
    return p.groupBy(_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(_fare()).alias("fare_sum"),
        _mean_non_nan(F.col("trip_distance").cast("double")).alias("avg_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
    )


def cumulative_fare_by_date(p: DataFrame) -> DataFrame:
    """Revenue per calendar date and its running total across months and years."""
    dated = p.where(F.col("pickup_datetime").isNotNull()).withColumn("pickup_date", _date())
    return running_totals(dated, "pickup_date", "fare_amount").select(
        "pickup_date", "day_fare", "running_fare"
    )


def cumulative_fare_by_day_of_month(p: DataFrame) -> DataFrame:
    """Trips, revenue and cumulative revenue per day of month (NULL day first)."""
    return running_totals(
        p, "pickup_day_of_month", "fare_amount", running_name="cumulative_fare"
    ).select("pickup_day_of_month", "trips", "day_fare", "cumulative_fare")


def hourly_demand_profile(p: DataFrame) -> DataFrame:
    """Trips, mean fare and share of trips per (day of week, hour)."""
    rows = p.where(F.col("pickup_day_of_week").isNotNull() & F.col("pickup_hour").isNotNull())
    grouped = rows.groupBy("pickup_day_of_week", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(_fare()).alias("avg_fare")
    )
    total = F.sum("trips").over(Window.partitionBy())
    return grouped.withColumn("share", F.col("trips") / total)


def payment_type_mix(p: DataFrame) -> DataFrame:
    """Trips, revenue and trip share per payment label."""
    grouped = p.groupBy("payment_type_desc").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(_fare()).alias("fare_sum")
    )
    return grouped.withColumn(
        "trip_share", F.col("trips") / F.sum("trips").over(Window.partitionBy())
    )


def tip_percentage_by_payment(p: DataFrame) -> DataFrame:
    """Mean tip percentage and share of tipped trips per payment label."""
    tip = F.col("tip_percentage")
    return p.groupBy("payment_type_desc").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(tip).alias("avg_tip_percentage"),
        F.try_divide(F.count(F.when(tip > 0, 1)), F.count(tip)).alias("tipped_share"),
    )


def trip_category_summary(p: DataFrame) -> DataFrame:
    """Counts and means per trip category."""
    return p.groupBy("trip_category").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(_fare()).alias("avg_fare"),
        _mean_non_nan(F.col("trip_distance").cast("double")).alias("avg_distance"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
    )


def weekend_vs_weekday_summary(p: DataFrame) -> DataFrame:
    """Counts, revenue, means and shared-ride share per weekend flag."""
    return p.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(_fare()).alias("fare_sum"),
        F.avg(_fare()).alias("avg_fare"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.avg(F.col("is_shared_ride").cast("double")).alias("shared_share"),
    )


def airport_trips_daily(p: DataFrame, airports: tuple[str, ...] = ("JFK", "LGA")) -> DataFrame:
    """Trips, revenue and mean tip percentage per pickup date and airport drop-off."""
    rows = p.where(F.col("trip_type").isin(*airports) & F.col("pickup_datetime").isNotNull())
    return rows.groupBy(_date().alias("pickup_date"), "trip_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(_fare()).alias("fare_sum"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
    )


def shared_ride_share_by_hour(p: DataFrame) -> DataFrame:
    """Trips, shared trips and their share per pickup hour."""
    rows = p.where(F.col("pickup_hour").isNotNull())
    return rows.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("is_shared_ride") == 1, 1)).alias("shared_trips"),
    ).withColumn("shared_share", F.col("shared_trips") / F.col("trips"))


def vendor_daily_summary(p: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per vendor and pickup date."""
    return p.groupBy("VendorID", _date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(_fare()).alias("fare_sum"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def average_speed_by_hour(p: DataFrame) -> DataFrame:
    """Mean and top speed in miles per hour per pickup hour."""
    dist = F.col("trip_distance").cast("double")
    dur = F.col("trip_duration_minutes")
    rows = p.where(
        F.col("pickup_hour").isNotNull() & (dur > 0) & dist.isNotNull() & ~F.isnan(dist)
        & (F.abs(dist) != F.lit(float("inf")))
    )
    speed = dist / (dur / 60)
    return rows.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(speed).alias("avg_mph"), F.max(speed).alias("max_mph")
    )


def fare_histogram(p: DataFrame, width: float = 5.0) -> DataFrame:
    """Trips per fare bucket [low, low + width)."""
    low = (F.floor(_fare() / width) * width).cast("double")
    return p.groupBy(low.alias("bucket_low")).agg(F.count(F.lit(1)).alias("trips"))


def running_revenue_by_vendor(p: DataFrame) -> DataFrame:
    """Each vendor's daily revenue and its running total over dates."""
    rows = p.where(F.col("VendorID").isNotNull() & F.col("pickup_datetime").isNotNull()) \
        .withColumn("pickup_date", _date())
    return running_totals(rows, "pickup_date", "fare_amount", partition_by=("VendorID",)).select(
        "VendorID", "pickup_date", "day_fare", "running_fare"
    )


def rolling_7day_revenue(p: DataFrame, days: int = 7) -> DataFrame:
    """Revenue and trips over the trailing ``days`` calendar days of each date with trips."""
    daily = p.where(F.col("pickup_datetime").isNotNull()).groupBy(_date().alias("pickup_date")).agg(
        F.sum(_fare()).alias("day_fare"), F.count(F.lit(1)).alias("trips")
    )
    day_no = F.unix_date("pickup_date")
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "pickup_date", "day_fare",
        F.sum("day_fare").over(w).alias("fare_7d"),
        F.sum("trips").over(w).alias("trips_7d"),
    )


def hour_over_hour_demand_change(p: DataFrame) -> DataFrame:
    """Trips per clock hour and the change from the hour before (0 when it had none)."""
    hourly = p.where(F.col("pickup_datetime").isNotNull()).groupBy(
        F.date_trunc("hour", "pickup_datetime").alias("pickup_hour_start")
    ).agg(F.count(F.lit(1)).alias("trips"))
    prev = hourly.select(
        (F.col("pickup_hour_start") + F.expr("INTERVAL 1 HOUR")).alias("pickup_hour_start"),
        F.col("trips").alias("prev_trips"),
    )
    joined = hourly.join(prev, "pickup_hour_start", "left").fillna(0, ["prev_trips"])
    return joined.select(
        "pickup_hour_start", "trips", "prev_trips",
        (F.col("trips") - F.col("prev_trips")).alias("change"),
    )


def top_ranked_per_group(
    df: DataFrame, group: str, order: Column, top: int, rank_name: str, salts: int = 64
) -> DataFrame:
    """Rows whose rank (1 plus the rows of the group strictly ahead) is at most ``top``.

    Ties are all kept.  Done in two windows so that a hot group is never
    sorted by one task: each group is split into ``salts`` deterministic
    slices, every slice keeps its own top rows (a superset of the answer,
    since a row ranked k overall ranks at most k in its slice), and the exact
    rank is then taken over those few candidates per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
    local = Window.partitionBy(group, "_salt").orderBy(order)
    candidates = salted.withColumn("_local", F.rank().over(local)).where(F.col("_local") <= top)
    exact = Window.partitionBy(group).orderBy(order)
    return candidates.withColumn(rank_name, F.rank().over(exact)).where(
        F.col(rank_name) <= top
    ).drop("_salt", "_local")


def longest_trips_per_day(p: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` longest trips of each pickup date, ties included."""
    dist = F.col("trip_distance")
    rows = p.where(F.col("pickup_datetime").isNotNull() & ~F.isnan(dist)).withColumn(
        "pickup_date", _date()
    )
    ranked = top_ranked_per_group(rows, "pickup_date", dist.desc(), top, "distance_rank")
    return ranked.select(
        "pickup_date", F.col("distance_rank").cast("int").alias("distance_rank"),
        "pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount", "trip_type",
    )


def revenue_rollup_by_date(p: DataFrame) -> DataFrame:
    """Trips and revenue by (year, month, date) with month, year and grand subtotals."""
    rows = p.where(F.col("pickup_datetime").isNotNull()).select(
        F.year("pickup_datetime").alias("pickup_year"),
        F.month("pickup_datetime").alias("pickup_month"),
        _date().alias("pickup_date"),
        _fare().alias("fare"),
    )
    rolled = rows.rollup("pickup_year", "pickup_month", "pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare").alias("fare_sum"),
        F.grouping_id().alias("gid"),
    )
    level = (F.lit(3) - F.bit_count("gid")).cast("int")
    return rolled.select(
        level.alias("level"), "pickup_year", "pickup_month", "pickup_date", "trips", "fare_sum"
    )


def revenue_cube_vendor_payment_category(p: DataFrame) -> DataFrame:
    """Trips and revenue for every subset of (vendor, payment label, trip category)."""
    cubed = p.cube("VendorID", "payment_type_desc", "trip_category").agg(
        F.grouping_id().cast("int").alias("grouping_mask"),
        F.count(F.lit(1)).alias("trips"),
        F.sum(_fare()).alias("fare_sum"),
    )
    return cubed.select(
        "grouping_mask", "VendorID", "payment_type_desc", "trip_category", "trips", "fare_sum"
    )
