"""Per-trip feature expressions.

Each function maps Columns to a Column, so the whole feature set compiles
into one projection.  Thresholds, boxes and labels come from ``EtlConfig``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwise.config import DEFAULT_CONFIG, EtlConfig


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_hour(ts: Column | str) -> Column:
    """Hour of the day, 0-23."""
    return F.hour(_col(ts))


def pickup_day_of_week(ts: Column | str) -> Column:
    """Day of the week, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_col(ts))


def pickup_day_of_month(ts: Column | str) -> Column:
    """Day of the month, 1-31."""
    return F.dayofmonth(_col(ts))


def is_weekend(dow: Column | str, days: tuple[int, ...] = DEFAULT_CONFIG.weekend_days) -> Column:
    """1 on the given weekend days, else 0; a NULL day gives 0."""
    return F.when(_col(dow).isin(*days), F.lit(1)).otherwise(F.lit(0))


def trip_category(
    distance: Column | str,
    low: float = DEFAULT_CONFIG.short_below,
    high: float = DEFAULT_CONFIG.long_above,
) -> Column:
    """'short' below ``low``; 'medium' from ``low`` to ``high``, both included; else 'long'."""
    d = _col(distance)
    return (
        F.when(d < low, F.lit("short"))
        .when((d >= low) & (d <= high), F.lit("medium"))
        .otherwise(F.lit("long"))
    )


def tip_percentage(tip: Column | str, fare: Column | str) -> Column:
    """Tip as a percentage of a positive fare, in double; 0.0 when the fare is not positive."""
    t, f = _col(tip).cast("double"), _col(fare).cast("double")
    return F.when(f > 0, t / f * 100).otherwise(F.lit(0.0))


def trip_duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Signed minutes between whole epoch seconds of both ends."""
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / 60


def trip_type(
    lat: Column | str,
    lon: Column | str,
    zones=DEFAULT_CONFIG.airports,
    default: str = DEFAULT_CONFIG.regular_label,
) -> Column:
    """Label of the first geofence containing the point, else ``default``."""
    la, lo = _col(lat), _col(lon)
    expr = None
    for box in zones:
        cond = la.between(box.min_lat, box.max_lat) & lo.between(box.min_lon, box.max_lon)
        expr = F.when(cond, F.lit(box.label)) if expr is None else expr.when(cond, F.lit(box.label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def is_shared_ride(passengers: Column | str) -> Column:
    """1 with more than one passenger, else 0."""
    return F.when(_col(passengers) > 1, F.lit(1)).otherwise(F.lit(0))


def payment_type_desc(
    code: Column | str,
    labels=DEFAULT_CONFIG.payment_labels,
    default: str = DEFAULT_CONFIG.other_payment_label,
) -> Column:
    """Label of a payment code; unknown codes and NULL give ``default``."""
    c = _col(code)
    expr = None
    for value, label in labels:
        expr = F.when(c == value, F.lit(label)) if expr is None else expr.when(c == value, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def feature_columns(config: EtlConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """All derived features of a cast trip row, by output name."""
    dow = pickup_day_of_week("pickup_datetime")
    return {
        "pickup_day_of_month": pickup_day_of_month("pickup_datetime"),
        "trip_duration_minutes": trip_duration_minutes("pickup_datetime", "dropoff_datetime"),
        "tip_percentage": tip_percentage("tip_amount", "fare_amount"),
        "payment_type_desc": payment_type_desc(
            "payment_type", config.payment_labels, config.other_payment_label
        ),
        "pickup_hour": pickup_hour("pickup_datetime"),
        "pickup_day_of_week": dow,
        "is_weekend": is_weekend(dow, config.weekend_days),
        "trip_category": trip_category("trip_distance", config.short_below, config.long_above),
        "trip_type": trip_type(
            "dropoff_latitude", "dropoff_longitude", config.airports, config.regular_label
        ),
        "is_shared_ride": is_shared_ride("passenger_count"),
    }
