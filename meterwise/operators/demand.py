"""Hourly demand per zone, and its forecast from a seasonal model.

Most zones see few pickups in an hour, so the mean of a zone's own past hours is
mostly noise.  The model starts from the zone's overall level times the city's
weekly profile, and follows the zone's own weekly pattern as far as its counts
support it.  How far that is, is learned by forecasting the last weeks of the
training time from those before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many pickups' worth of trust the common profile gets; the model picks one.
TRUST = (0.3, 1.0, 3.0, 10.0, 30.0, 100.0, 1000.0)
#: Share of the training time that the choice is tested on.
TESTED_SHARE = 0.25
HOUR = dt.timedelta(hours=1)


def _hours(first: dt.datetime, end: dt.datetime) -> Column:
    """All clock hours from ``first`` up to but not including ``end`` (UTC), as an array."""
    return F.sequence(*[F.lit(f"{t:%Y-%m-%d %H:%M:%S}+00:00").cast("timestamp") for t in (first, end - HOUR)],
                      F.expr("interval 1 hour"))


def _slot(time: str) -> Column:
    """Hour of the week."""
    return (F.dayofweek(time) * 24 + F.hour(time)).alias("slot")


def hourly_pickups(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per zone and clock hour, for hours that have any: (zone_id, pickup_hour_start, trips)."""
    counts = valid.where("pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL").groupBy(
        F.col("PULocationID").alias("zone_id"), F.date_trunc("hour", "pickup_datetime").alias("pickup_hour_start")
    ).agg(F.count(F.lit(1)).alias("trips"))
    return counts.join(zones.select(F.col("zone_id").cast("bigint")), "zone_id", "left_semi")


def _weekly_counts(pickups: DataFrame, zones: DataFrame, first: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per zone and hour of the week, quiet ones included: pickups, and how often that hour came by."""
    spark = pickups.sparkSession
    times = spark.range(1).select(F.explode(_hours(first, end)).alias("t")).groupBy(_slot("t")).agg(
        F.count(F.lit(1)).alias("hours"))
    within = (F.col("pickup_hour_start") >= F.lit(first.replace(tzinfo=dt.timezone.utc))) & (
        F.col("pickup_hour_start") < F.lit(end.replace(tzinfo=dt.timezone.utc)))
    counts = pickups.where(within).groupBy("zone_id", _slot("pickup_hour_start")).agg(F.sum("trips").alias("trips"))
    grid = zones.select("zone_id", F.explode(F.sequence(F.lit(24), F.lit(191))).alias("slot"))
    return grid.join(F.broadcast(times), "slot").join(counts, ["zone_id", "slot"], "left").fillna(0, ["trips"])


def _with_common_rate(weekly: DataFrame) -> DataFrame:
    """Add ``common``: the zone's mean pickups an hour, times the city's profile over the week."""
    city = weekly.groupBy("slot").agg((F.sum("trips") / F.first("hours")).alias("city_rate"))
    level = weekly.groupBy("zone_id").agg((F.sum("trips") / F.sum("hours")).alias("level"))
    mean = weekly.agg((F.sum("trips") / F.sum("hours") * F.countDistinct("zone_id")).alias("mean")).first()["mean"]
    common = F.col("level") * F.col("city_rate") / F.lit(mean or 1.0)
    return weekly.join(city, "slot").join(level, "zone_id").withColumn("common", common)


def _rate(trust: float) -> Column:
    """Forecast pickups an hour: the common rate, corrected by the zone's own counts in that hour of the week."""
    return F.col("common") * (F.col("trips") + trust) / (F.col("hours") * F.col("common") + trust)


def fit_demand_model(pickups: DataFrame, zones: DataFrame, first: dt.datetime, end: dt.datetime) -> DataFrame:
    """Forecast pickups per zone and hour of the week, learned from [first, end): (zone_id, slot, rate)."""
    split = end - dt.timedelta(days=round((end - first).days * TESTED_SHARE))
    earlier = _with_common_rate(_weekly_counts(pickups, zones, first, split))
    later = _weekly_counts(pickups, zones, split, end).select(
        "zone_id", "slot", F.col("trips").alias("later_trips"), F.col("hours").alias("later_hours"))
    # squared errors, but for a term that all candidates share
    errors = [F.sum(F.col("later_hours") * _rate(t) * _rate(t) - 2 * _rate(t) * F.col("later_trips")) for t in TRUST]
    found = earlier.join(later, ["zone_id", "slot"]).agg(*errors).first()
    trust = min(zip(found, TRUST, strict=True), key=lambda e: (e[0] or 0.0, e[1]))[1]
    return _with_common_rate(_weekly_counts(pickups, zones, first, end)).select("zone_id", "slot", _rate(trust).alias("rate"))


def forecast_demand(pickups: DataFrame, zones: DataFrame, model: DataFrame, first: dt.datetime,
                    end: dt.datetime) -> DataFrame:
    """Actual and forecast pickups for every zone and every hour of [first, end)."""
    grid = zones.select("zone_id", F.explode(_hours(first, end)).alias("pickup_hour_start"))
    actual = grid.join(pickups, ["zone_id", "pickup_hour_start"], "left").fillna(0, ["trips"])
    return actual.withColumn("slot", _slot("pickup_hour_start")).join(model, ["zone_id", "slot"]).select(
        F.col("zone_id").cast("int"), "pickup_hour_start", "trips", F.col("rate").alias("predicted_trips"))
