"""Fare anomalies: fares implausible for the trip's distance, duration and rate code.

The global percentile trim only removes the upper fare tail.  This report
looks at each rate code separately: per code, approximate quartiles of the
fare per mile and the fare per minute (mergeable sketches, so a dominant rate
code is no hot spot) set Tukey fences; a trip is flagged when its fare is
outside the fences for both its distance and its duration, or when a
flat-fare code carries another fare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.session import materialize

# Rate code of the flat airport fare and its amount.
FLAT_RATE_CODE = 2
FLAT_FARE = 70.0


def _rated_trips(valid: DataFrame) -> DataFrame:
    """Valid trips with a positive fare and a known distance, with fare per mile and per minute.

    The per-mile rate needs over 0.1 mile, the per-minute rate over one minute.
    """
    fare = F.col("fare_amount").cast("double")
    dist = F.col("trip_distance").cast("double")
    minutes = (F.unix_timestamp("dropoff_datetime") - F.unix_timestamp("pickup_datetime")) / 60
    rows = valid.where(~F.isnan(fare) & (fare > 0) & ~F.isnan(dist)).select(
        "trip_id", "landed_at", "RatecodeID", fare.alias("fare_amount"),
        dist.alias("trip_distance"), minutes.alias("trip_duration_minutes"),
    ).withColumns({
        "fare_per_mile": F.when(F.col("trip_distance") > 0.1, F.col("fare_amount") / F.col("trip_distance")),
        "fare_per_minute": F.when(F.col("trip_duration_minutes") > 1,
                                  F.col("fare_amount") / F.col("trip_duration_minutes")),
    })
    return rows


def fare_rate_by_ratecode(valid: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per rate code: trips and approximate quartiles of fare per mile and per minute."""
    rows = _rated_trips(valid)
    q = [0.25, 0.5, 0.75]
    out = rows.groupBy("RatecodeID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("fare_per_mile").alias("mile_rated"),
        F.percentile_approx("fare_per_mile", q, accuracy).alias("pm"),
        F.count("fare_per_minute").alias("minute_rated"),
        F.percentile_approx("fare_per_minute", q, accuracy).alias("pt"),
    )
    return out.select(
        "RatecodeID", "trips", "mile_rated",
        *[F.col("pm")[i].alias(f"per_mile_p{p}") for i, p in enumerate((25, 50, 75))],
        "minute_rated",
        *[F.col("pt")[i].alias(f"per_minute_p{p}") for i, p in enumerate((25, 50, 75))],
    )


def fare_anomalies(valid: DataFrame, fence: float = 3.0, accuracy: int = 1000) -> DataFrame:
    """Valid trips with an implausible fare, with the rates and the reason.

    The rated trips are written once, for the fences and for the comparison with them.
    """
    rows = materialize(_rated_trips(valid), "rated-trips")
    q = [0.25, 0.75]
    fences = materialize(rows.groupBy("RatecodeID").agg(
        F.percentile_approx("fare_per_mile", q, accuracy).alias("pm"),
        F.percentile_approx("fare_per_minute", q, accuracy).alias("pt"),
    ).select(
        F.col("RatecodeID").alias("_code"),
        (F.col("pm")[0] - fence * (F.col("pm")[1] - F.col("pm")[0])).alias("pm_lo"),
        (F.col("pm")[1] + fence * (F.col("pm")[1] - F.col("pm")[0])).alias("pm_hi"),
        (F.col("pt")[0] - fence * (F.col("pt")[1] - F.col("pt")[0])).alias("pt_lo"),
        (F.col("pt")[1] + fence * (F.col("pt")[1] - F.col("pt")[0])).alias("pt_hi"),
    ), "fare-fences")
    joined = rows.join(fences, F.col("RatecodeID").eqNullSafe(F.col("_code")), "left")
    off_mile = (F.col("fare_per_mile") < F.col("pm_lo")) | (F.col("fare_per_mile") > F.col("pm_hi"))
    off_minute = (F.col("fare_per_minute") < F.col("pt_lo")) | (F.col("fare_per_minute") > F.col("pt_hi"))
    reason = (
        F.when((F.col("RatecodeID") == FLAT_RATE_CODE) & (F.col("fare_amount") != FLAT_FARE),
               F.lit("flat_fare_mismatch"))
        .when(~F.col("RatecodeID").eqNullSafe(FLAT_RATE_CODE) & off_mile & off_minute,
              F.lit("rate_outlier"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "trip_id", "landed_at", "RatecodeID", "fare_amount", "trip_distance",
        "trip_duration_minutes", "fare_per_mile", "fare_per_minute", "reason",
    )
