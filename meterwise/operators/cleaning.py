"""Dedup, lenient casts and the validity rule.

The order matters and follows the transform: dedup runs first over every raw
column, then the casts, then the validity filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from meterwise.config import DEFAULT_CONFIG, EtlConfig
from meterwise.functions.parsing import timestamp_to_utc, to_float
from meterwise.schema import CAST_COLUMNS, REQUIRED_COLUMNS


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column.

    NULL equals NULL and NaN equals NaN (Spark normalizes floating keys).
    Planned as a partial and a final hash aggregate, so identical copies
    collapse inside each map task before the shuffle: a group of copies
    holding a third of the data costs one row per task, not a hot reducer.
    """
    return df.dropDuplicates()


def require_columns(df: DataFrame, columns=REQUIRED_COLUMNS) -> None:
    """Raise when a column the transform needs is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")


def _int_cast(df: DataFrame, name: str) -> Column:
    field = df.schema[name].dataType
    if isinstance(field, IntegralType):
        return F.col(name).try_cast("int")
    return F.col(name).try_cast("double").try_cast("int")


def cast_timestamps(df: DataFrame) -> DataFrame:
    """Add ``pickup_datetime`` and ``dropoff_datetime`` read leniently as UTC."""
    return df.withColumns(
        {
            "pickup_datetime": timestamp_to_utc("tpep_pickup_datetime"),
            "dropoff_datetime": timestamp_to_utc("tpep_dropoff_datetime"),
        }
    )


def cast_measures(df: DataFrame) -> DataFrame:
    """Narrow distance, fare and tip to 32-bit floats."""
    return df.withColumns(
        {c: to_float(c) for c in ("trip_distance", "fare_amount", "tip_amount")}
    )


def cast_codes(df: DataFrame) -> DataFrame:
    """Passenger count and payment type as ints, fractions truncated."""
    return df.withColumns({c: _int_cast(df, c) for c in ("passenger_count", "payment_type")})


def cast_coordinates(df: DataFrame) -> DataFrame:
    """Coordinates as doubles (never narrowed: 40.65 as a float leaves the JFK box)."""
    cols = [c for c in ("pickup_latitude", "pickup_longitude", "dropoff_latitude",
                        "dropoff_longitude") if c in df.columns]
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols})


def cast_trip_records(df: DataFrame) -> DataFrame:
    """All lenient casts; other columns keep their values and types."""
    return df.transform(cast_timestamps).transform(cast_measures).transform(
        cast_codes
    ).transform(cast_coordinates)


def select_cast_columns(df: DataFrame) -> DataFrame:
    """The working columns of a cast trip row, in their standard order."""
    return df.select(*[c for c in CAST_COLUMNS if c in df.columns])


def validity_condition(config: EtlConfig = DEFAULT_CONFIG) -> Column:
    """Non-negative fare and distance and enough passengers; NULL fails, NaN passes."""
    return (
        (F.col("fare_amount") >= 0)
        & (F.col("trip_distance") >= 0)
        & (F.col("passenger_count") >= config.min_passengers)
    )


def filter_valid_trips(df: DataFrame, config: EtlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows passing the validity rule on cast values."""
    return df.filter(validity_condition(config))


def invalid_reason(config: EtlConfig = DEFAULT_CONFIG) -> Column:
    """The first validity check a cast row breaks, or NULL when it passes."""
    fare, dist, pax = F.col("fare_amount"), F.col("trip_distance"), F.col("passenger_count")
    return (
        F.when(fare.isNull(), F.lit("fare_missing"))
        .when(fare < 0, F.lit("fare_negative"))
        .when(dist.isNull(), F.lit("distance_missing"))
        .when(dist < 0, F.lit("distance_negative"))
        .when(pax.isNull(), F.lit("passengers_missing"))
        .when(pax < config.min_passengers, F.lit("passengers_below_one"))
    )


def split_valid_invalid(
    cast_rows: DataFrame, config: EtlConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Valid rows, and the others tagged with the first rule they break.

    Both come from the same cast frame; materialize it first when both are
    consumed, so the upstream dedup runs once.
    """
    tagged = cast_rows.withColumn("reason", invalid_reason(config))
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    invalid = tagged.filter(F.col("reason").isNotNull())
    return valid, invalid


def cleaned_trips(raw: DataFrame, config: EtlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dedup, cast and validate raw trips: the valid trip rows."""
    require_columns(raw)
    return filter_valid_trips(cast_trip_records(dedup_rows(raw)), config)
