"""Column lists of the raw, working and published trip tables."""

from __future__ import annotations

# Raw trip columns as the crawled table exposes them, in table order.
RAW_COLUMNS: tuple[str, ...] = (
    "trip_id", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "passenger_count", "trip_distance", "pickup_longitude", "pickup_latitude",
    "RatecodeID", "store_and_fwd_flag", "dropoff_longitude", "dropoff_latitude",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount",
    "PULocationID", "DOLocationID", "landed_at",
)

# The twenty columns of a landed trip CSV file, in their standard order.
STANDARD_CSV_COLUMNS: tuple[str, ...] = RAW_COLUMNS[:20]

# Integer-valued CSV columns (read as whole numbers, fractions truncated).
CSV_INTEGER_COLUMNS: frozenset[str] = frozenset(
    {"trip_id", "VendorID", "passenger_count", "RatecodeID", "payment_type"}
)
# CSV columns kept as text.
CSV_TEXT_COLUMNS: frozenset[str] = frozenset(
    {"tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag"}
)

# Columns the transform needs from its input; any other column takes part in
# dedup and is then dropped.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance",
    "fare_amount", "tip_amount", "passenger_count", "payment_type",
    "dropoff_latitude", "dropoff_longitude",
)

# Working columns after the lenient casts, in the order the validated
# trip table exposes them.
CAST_COLUMNS: tuple[str, ...] = (
    "trip_id", "landed_at", "VendorID", "PULocationID", "DOLocationID",
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "fare_amount", "tip_amount", "payment_type", "pickup_latitude",
    "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
)

# The published analysis table, in order.
OUTPUT_COLUMNS: tuple[str, ...] = (
    "VendorID", "pickup_datetime", "dropoff_datetime", "pickup_day_of_month",
    "trip_distance", "trip_duration_minutes", "fare_amount", "cumulative_fare",
    "tip_percentage", "payment_type_desc", "pickup_hour", "pickup_day_of_week",
    "is_weekend", "trip_category", "trip_type", "is_shared_ride",
)

# Per-trip feature rows: the output columns without cumulative_fare, keyed by trip_id.
FEATURE_COLUMNS: tuple[str, ...] = ("trip_id",) + tuple(
    c for c in OUTPUT_COLUMNS if c != "cumulative_fare"
)

# The partitioned trips when no month is left.
EMPTY_PARTITIONED_TRIPS = (
    "pickup_year int, pickup_month int, VendorID bigint, pickup_datetime timestamp, dropoff_datetime timestamp, "
    "pickup_day_of_month int, trip_distance float, trip_duration_minutes double, fare_amount float, "
    "cumulative_fare double, tip_percentage double, payment_type_desc string, pickup_hour int, "
    "pickup_day_of_week int, is_weekend int, trip_category string, trip_type string, is_shared_ride int"
)
