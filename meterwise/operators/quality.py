"""Data quality reports over raw and validated trip rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from meterwise.functions.features import trip_duration_minutes
from meterwise.functions.parsing import timestamp_to_utc


def _lenient_cast(df: DataFrame, name: str):
    """The lenient cast the transform applies to a raw column, or None if it keeps it."""
    if name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        return timestamp_to_utc(name)
    if name in ("passenger_count", "payment_type"):
        if isinstance(df.schema[name].dataType, IntegralType):
            return F.col(name).try_cast("int")
        return F.col(name).try_cast("double").try_cast("int")
    if name in ("trip_distance", "fare_amount", "tip_amount"):
        return F.col(name).try_cast("double").try_cast("float")
    return None


def data_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, NaNs and non-NULL values the lenient casts turn into NULL.

    One pass computes every count in a single aggregate row (map-side
    combined), which is then unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows_total")]
    for i, name in enumerate(raw.columns):
        c = F.col(name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if isinstance(raw.schema[name].dataType, (DoubleType, FloatType)):
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x{i}"))
        cast = _lenient_cast(raw, name)
        if cast is None:
            aggs.append(F.lit(0).cast("bigint").alias(f"u{i}"))
        else:
            aggs.append(F.count(F.when(c.isNotNull() & cast.isNull(), 1)).alias(f"u{i}"))
    one = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
            F.col(f"x{i}").alias("nans"), F.col(f"u{i}").alias("unreadable"),
        )
        for i, name in enumerate(raw.columns)
    ])
    return one.select("rows_total", F.inline(rows)).select(
        "column_name", "rows_total", "nulls", "nans", "unreadable"
    )


def late_landed_trips(dedup: DataFrame, max_hours: float = 96.0) -> DataFrame:
    """Rows whose landing came more than ``max_hours`` after their (readable) pickup."""
    pickup = timestamp_to_utc("tpep_pickup_datetime")
    rows = dedup.select("trip_id", "landed_at", pickup.alias("pickup_datetime"))
    hours = (F.unix_micros("landed_at") - F.unix_micros("pickup_datetime")) / 3.6e9
    return rows.where(F.col("pickup_datetime").isNotNull()).withColumn(
        "lateness_hours", hours
    ).where(F.col("lateness_hours") > max_hours)


def duplicate_trip_report(raw: DataFrame, key: str = "trip_id") -> DataFrame:
    """Keys held by more than one distinct row, with the columns in which those rows differ.

    Distinct rows are counted in one aggregate over all columns; a second
    aggregate by key keeps, per column, its min, max and NULL count, from which
    "holds more than one value" follows (NULL and NaN equal themselves).  Both
    aggregates combine map side, so a key with many copies is no hot spot.
    """
    others = [c for c in raw.columns if c != key]
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(others):
        aggs += [
            F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"),
            F.count(c).alias(f"nn{i}"),
        ]
    per_key = versions.groupBy(key).agg(*aggs).where(F.col("versions") > 1)
    differs = [
        F.when(
            ~F.col(f"lo{i}").eqNullSafe(F.col(f"hi{i}"))
            | ((F.col(f"nn{i}") > 0) & (F.col(f"nn{i}") < F.col("versions"))),
            F.lit(c),
        )
        for i, c in enumerate(others)
    ]
    return per_key.select(
        key, F.col("copies").cast("bigint").alias("copies"), "versions",
        F.array_compact(F.array(*differs)).alias("differing_columns"),
    )


CHARGE_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "improvement_surcharge")


def total_amount_mismatch(dedup: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Rows whose total differs from the sum of its charges by more than ``tolerance``."""
    cols = ("total_amount",) + CHARGE_COLUMNS
    ok = None
    for c in cols:
        cond = F.col(c).isNotNull() & ~F.isnan(c)
        ok = cond if ok is None else ok & cond
    components = None
    for c in CHARGE_COLUMNS:
        v = F.col(c).cast("double")
        components = v if components is None else components + v
    rows = dedup.where(ok).select(
        "trip_id", "landed_at", "total_amount", components.alias("components")
    ).withColumn("difference", F.col("total_amount") - F.col("components"))
    return rows.where(F.abs("difference") > tolerance)


def negative_duration_trips(valid: DataFrame) -> DataFrame:
    """Validated trips whose drop-off precedes the pickup."""
    dur = trip_duration_minutes("pickup_datetime", "dropoff_datetime")
    return valid.select(
        "trip_id", "landed_at", "VendorID", "pickup_datetime", "dropoff_datetime",
        dur.alias("trip_duration_minutes"),
    ).where(F.col("trip_duration_minutes") < 0)


def late_landing_by_vendor(dedup: DataFrame, max_hours: float = 96.0) -> DataFrame:
    """Per vendor and landing week: records with a readable pickup, late ones and the late share.

    A record is late when it landed more than ``max_hours`` after its pickup.
    The landing week starts on Monday (UTC).  NULL vendors form a group.
    """
    pickup = timestamp_to_utc("tpep_pickup_datetime")
    hours = (F.unix_micros("landed_at") - F.unix_micros(pickup)) / 3.6e9
    rows = dedup.where(pickup.isNotNull()).select(
        "VendorID", F.to_date(F.date_trunc("week", "landed_at")).alias("landing_week"),
        (hours > max_hours).alias("late"),
    )
    return rows.groupBy("VendorID", "landing_week").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("late"), 1)).alias("late_records"),
    ).withColumn("late_share", F.col("late_records") / F.col("records"))
