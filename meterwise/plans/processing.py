"""The trip transform: raw trip rows to the 16-column analysis table.

Order: dedup over every raw column, lenient casts, validity filter, one fare
cutoff, trim, features, cumulative fare, projection.  The validated rows are
written once to the shared scratch folder, so the cutoff passes and the final
plan read a compact copy instead of repeating the dedup shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.config import DEFAULT_CONFIG, EtlConfig
from meterwise.functions.features import feature_columns
from meterwise.operators.cleaning import (
    cast_trip_records, cleaned_trips, dedup_rows, require_columns, select_cast_columns, split_valid_invalid,
)
from meterwise.operators.cumulative import cumulative_fare
from meterwise.operators.outliers import fare_quantile, filter_fare_outliers, quantile_stats
from meterwise.schema import FEATURE_COLUMNS, OUTPUT_COLUMNS
from meterwise.session import materialize


def add_features(df: DataFrame, config: EtlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add every derived feature to cast trip rows (one projection)."""
    return df.withColumns(feature_columns(config))


def trip_features(valid: DataFrame, config: EtlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Feature rows, keyed by trip_id, of validated trips (no trim, no cumulative fare)."""
    return add_features(valid, config).select(*FEATURE_COLUMNS)


def select_output_columns(df: DataFrame) -> DataFrame:
    """The 16 published columns, in order."""
    return df.select(*OUTPUT_COLUMNS)


@dataclass
class ProcessedTrips:
    """Stages of one transform run.

    ``valid`` holds the validated rows, ``cutoff`` the fare cutoff taken once,
    ``trimmed`` the valid rows at or below it with their features (and
    ``trip_id``, ``landed_at``, zone ids and coordinates kept for reports), and
    ``table`` the published 16-column frame.
    """

    valid: DataFrame
    cutoff: float | None
    trimmed: DataFrame

    @property
    def table(self) -> DataFrame:
        return select_output_columns(cumulative_fare(self.trimmed))


def run_transform(
    raw: DataFrame, config: EtlConfig = DEFAULT_CONFIG, materialize_valid: bool = True
) -> ProcessedTrips:
    """Run the transform's eager part (the cutoff) and return its lazy stages."""
    valid = select_cast_columns(cleaned_trips(raw, config))
    stats = None
    if materialize_valid:
        # The cutoff's count and sketch are gathered while the rows are written.
        valid, seen = materialize(
            valid, "valid-trips",
            observe=quantile_stats("fare_amount", config.fare_quantile, config.relative_error),
        )
        stats = (seen["n"], seen["b"])
    cutoff = fare_quantile(valid, "fare_amount", config.fare_quantile, config.relative_error,
                           materialize_values=not materialize_valid, stats=stats)
    trimmed = add_features(filter_fare_outliers(valid, cutoff), config)
    return ProcessedTrips(valid=valid, cutoff=cutoff, trimmed=trimmed)


def process_and_quarantine(raw: DataFrame, config: EtlConfig = DEFAULT_CONFIG) -> tuple[ProcessedTrips, DataFrame]:
    """Run the transform on the valid trips; also return the others, each with the first rule that it breaks.

    The deduplicated, cast rows are written once and feed both.
    """
    require_columns(raw)
    cast = materialize(cast_trip_records(dedup_rows(raw)), "cast-trips")
    valid, invalid = split_valid_invalid(cast, config)
    valid = select_cast_columns(valid)
    cutoff = fare_quantile(valid, "fare_amount", config.fare_quantile, config.relative_error, materialize_values=False)
    trimmed = add_features(filter_fare_outliers(valid, cutoff), config)
    return ProcessedTrips(valid=valid, cutoff=cutoff, trimmed=trimmed), invalid


def process_trips(raw: DataFrame, config: EtlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw trips to the published 16-column table (the cutoff is taken once, eagerly)."""
    return run_transform(raw, config).table


def with_pickup_date(df: DataFrame) -> DataFrame:
    """Add the calendar date of pickup."""
    return df.withColumn("pickup_date", F.to_date("pickup_datetime"))
