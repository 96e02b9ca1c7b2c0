"""Query runners: each takes a session and the folder holding the input tables.

A runner reads ``trip_records`` (and ``taxi_zones``, ``trip_corrections`` or
``trip_csv_lines`` where it needs them) from ``tables_dir`` and returns its
result as a DataFrame.  The fare cutoff, where one is needed, is taken once,
eagerly; everything else stays lazy for the caller to collect or write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.config import DEFAULT_CONFIG, EXACT_CONFIG, EtlConfig
from meterwise.operators import (
    cleaning, corrections, graph, learning, quality, reports, sketches, zones,
)
from meterwise.operators.anomalies import fare_anomalies
from meterwise.operators.outliers import approx_quantile, exact_quantile, filter_fare_outliers
from meterwise.plans import etl
from meterwise.plans.processing import (
    ProcessedTrips, process_and_quarantine, run_transform, trip_features as _features,
)
from meterwise.schema import CAST_COLUMNS, RAW_COLUMNS
from meterwise.session import pin_utc, scratch_path
from meterwise.sources import catalog, landed_csv
from meterwise.sources.tables import read_table
from meterwise.streaming import corrections as trips_table


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip rows, with the session pinned to UTC."""
    pin_utc(spark)
    return read_table(spark, tables_dir, "trip_records")


def transform(spark: SparkSession, tables_dir: str, config: EtlConfig = EXACT_CONFIG) -> ProcessedTrips:
    """The trip transform over the raw trip table."""
    return run_transform(raw_trips(spark, tables_dir), config)


def processed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed trips (exact cutoff) with features, before the cumulative fare."""
    return transform(spark, tables_dir).trimmed


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, cast, validated trip rows (lazy)."""
    raw = raw_trips(spark, tables_dir)
    return cleaning.select_cast_columns(cleaning.cleaned_trips(raw))


# ---- cleaning stages -------------------------------------------------------

def dedup_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of raw trip rows equal in every column."""
    return cleaning.dedup_rows(raw_trips(spark, tables_dir)).select(*RAW_COLUMNS)


def cast_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its working types pinned by lenient casts."""
    raw = raw_trips(spark, tables_dir)
    return cleaning.select_cast_columns(cleaning.cast_trip_records(raw))


def filter_valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, cast rows passing the validity rule."""
    return valid_trips(spark, tables_dir)


def _side_table(df: DataFrame, name: str, path: str | None) -> DataFrame:
    """Write a table at ``path`` (by default a new scratch folder), replacing its earlier copy; read it back."""
    path = path or scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def quarantine_invalid_trips(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None,
                             processed_path: str | None = None) -> DataFrame:
    """Deduplicated, cast rows failing validity, with the first rule broken, stored as a table for inspection.

    The valid rows go on through the transform; its result is stored at ``processed_path``.
    """
    processed, invalid = process_and_quarantine(raw_trips(spark, tables_dir), EXACT_CONFIG)
    _side_table(processed.table, "processed-trips", processed_path)
    return _side_table(invalid.select("trip_id", "landed_at", "reason"), "quarantined-trips", quarantine_path)


def _cutoff_row(spark: SparkSession, n: int, cutoff: float | None) -> DataFrame:
    return spark.createDataFrame([(n, cutoff)], "fares bigint, cutoff double")


def fare_cutoff_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of valid non-NaN fares and their exact 95th percentile (lower discrete)."""
    n, c = exact_quantile(valid_trips(spark, tables_dir), "fare_amount", EXACT_CONFIG.fare_quantile)
    return _cutoff_row(spark, n, c)


def fare_cutoff_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of valid fares and their approximate 95th percentile (rank error 0.01)."""
    n, c = approx_quantile(
        valid_trips(spark, tables_dir), "fare_amount", DEFAULT_CONFIG.fare_quantile,
        DEFAULT_CONFIG.relative_error,
    )
    return _cutoff_row(spark, n, c)


def trim_fare_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows at or below the exact fare cutoff."""
    t = transform(spark, tables_dir)
    return filter_fare_outliers(t.valid, t.cutoff).select(*CAST_COLUMNS)


def trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of every valid trip, before any fare trim."""
    return _features(valid_trips(spark, tables_dir))


def process_trips_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16-column table with the exact fare cutoff."""
    return transform(spark, tables_dir, EXACT_CONFIG).table


def process_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16-column table with the approximate fare cutoff (rank error 0.01)."""
    return transform(spark, tables_dir, DEFAULT_CONFIG).table


# ---- reports over processed trips ------------------------------------------

def cumulative_fare_by_day_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline figure: cumulative revenue by day of month."""
    return reports.cumulative_fare_by_day_of_month(processed_rows(spark, tables_dir))


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date: trips, revenue, mean distance, duration and tip percentage."""
    return reports.daily_trip_summary(processed_rows(spark, tables_dir))


def cumulative_fare_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar date and its running total across months and years."""
    return reports.cumulative_fare_by_date(processed_rows(spark, tables_dir))


def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean fare and share of trips per day of week and hour, for staffing and pricing."""
    return reports.hourly_demand_profile(processed_rows(spark, tables_dir))


def payment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and share of trips per payment method."""
    return reports.payment_type_mix(processed_rows(spark, tables_dir))


def tip_percentage_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tip percentage and share of tipped trips per payment method."""
    return reports.tip_percentage_by_payment(processed_rows(spark, tables_dir))


def trip_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short, medium and long trips compared: counts, mean fare, distance and tip percentage."""
    return reports.trip_category_summary(processed_rows(spark, tables_dir))


def weekend_vs_weekday_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend against weekday trips: counts, revenue, means and shared-ride share."""
    return reports.weekend_vs_weekday_summary(processed_rows(spark, tables_dir))


def airport_trips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean tip percentage per pickup date and airport drop-off."""
    return reports.airport_trips_daily(processed_rows(spark, tables_dir))


def shared_ride_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of shared rides (more than one passenger) per pickup hour."""
    return reports.shared_ride_share_by_hour(processed_rows(spark, tables_dir))


def vendor_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per vendor and pickup date."""
    return reports.vendor_daily_summary(processed_rows(spark, tables_dir))


def average_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and top speed in miles per hour per pickup hour, a congestion indicator."""
    return reports.average_speed_by_hour(processed_rows(spark, tables_dir))


def fare_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed fares in five-dollar buckets."""
    return reports.fare_histogram(processed_rows(spark, tables_dir))


def running_revenue_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's daily revenue and its running total over dates."""
    return reports.running_revenue_by_vendor(processed_rows(spark, tables_dir))


def rolling_7day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and trips over the trailing seven calendar days of each date with trips."""
    return reports.rolling_7day_revenue(processed_rows(spark, tables_dir))


def hour_over_hour_demand_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per clock hour and the change from the previous clock hour."""
    return reports.hour_over_hour_demand_change(processed_rows(spark, tables_dir))


def longest_trips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three longest processed trips of each pickup date, ties included."""
    return reports.longest_trips_per_day(processed_rows(spark, tables_dir))


def revenue_rollup_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue by year, month and date with subtotals and a grand total."""
    return reports.revenue_rollup_by_date(processed_rows(spark, tables_dir))


def revenue_cube_vendor_payment_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue for every subset of vendor, payment method and trip category."""
    return reports.revenue_cube_vendor_payment_category(processed_rows(spark, tables_dir))


# ---- raw data quality --------------------------------------------------------

def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: NULL, NaN and unreadable counts."""
    return quality.data_quality_report(raw_trips(spark, tables_dir))


def late_landed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated records that landed more than four days after pickup."""
    return quality.late_landed_trips(cleaning.dedup_rows(raw_trips(spark, tables_dir)))


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids with several distinct versions and the columns that differ."""
    return quality.duplicate_trip_report(raw_trips(spark, tables_dir))


def total_amount_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated trips whose total disagrees with the sum of charges."""
    return quality.total_amount_mismatch(cleaning.dedup_rows(raw_trips(spark, tables_dir)))


def negative_duration_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips with a drop-off before the pickup."""
    return quality.negative_duration_trips(valid_trips(spark, tables_dir))


# ---- zones -------------------------------------------------------------------

def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zones")


def zone_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones with trips and revenue, ranked by revenue within their borough."""
    return zones.zone_revenue_ranking(valid_trips(spark, tables_dir), _zones(spark, tables_dir))


def dropoff_zone_by_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid trip's drop-off point assigned to the smallest zone box containing it."""
    return zones.dropoff_zone_by_coordinates(valid_trips(spark, tables_dir), _zones(spark, tables_dir))


def coordinate_zone_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips whose drop-off point lies outside their recorded drop-off zone's box."""
    return zones.coordinate_zone_mismatch(valid_trips(spark, tables_dir), _zones(spark, tables_dir))


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix of valid trips with mean fare and duration."""
    return zones.zone_pair_flows(valid_trips(spark, tables_dir))


def top_zone_pairs_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest origin-destination zone pairs of each pickup borough."""
    flows = zones.zone_pair_flows(valid_trips(spark, tables_dir))
    return zones.top_zone_pairs_per_borough(flows, _zones(spark, tables_dir))


def borough_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup borough and month."""
    return zones.borough_monthly_revenue(valid_trips(spark, tables_dir), _zones(spark, tables_dir))


# ---- corrections -------------------------------------------------------------

def _corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "trip_corrections")


def latest_correction_per_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest correction of each trip, with normalized operation codes."""
    return corrections.latest_correction_per_trip(_corrections(spark, tables_dir))


def merge_trip_corrections(spark: SparkSession, tables_dir: str, trips_path: str | None = None) -> DataFrame:
    """Deduplicated trips, stored at ``trips_path``, with the corrections feed merged into the stored table."""
    path = trips_path or scratch_path(spark, "corrected-trips")
    trips_table.create_trips_table(cleaning.dedup_rows(raw_trips(spark, tables_dir)).select(*RAW_COLUMNS), path)
    trips_table.upsert_corrections(path, _corrections(spark, tables_dir), trips_table.next_batch(spark, path))
    return trips_table.read_trips_table(spark, path, list(RAW_COLUMNS))


def orphan_corrections(spark: SparkSession, tables_dir: str, review_path: str | None = None) -> DataFrame:
    """Corrections of unknown trips, written to a review table and read back."""
    orphans = corrections.orphan_corrections(
        _corrections(spark, tables_dir), raw_trips(spark, tables_dir)
    )
    return _side_table(orphans, "orphan-corrections", review_path)


def trip_fare_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each trip's corrected fare, one version per fare-setting update."""
    return corrections.trip_fare_history(_corrections(spark, tables_dir))


# ---- sketches, samples, graphs -------------------------------------------------

def fare_quantiles_by_category_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per trip category."""
    return sketches.fare_quantiles_by_category_approx(processed_rows(spark, tables_dir))


def duration_percentiles_by_hour_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile trip duration per pickup hour."""
    return sketches.duration_percentiles_by_hour_approx(processed_rows(spark, tables_dir))


def approx_distinct_pickup_zones_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact trips and an approximate count of distinct pickup zones per day."""
    return sketches.approx_distinct_pickup_zones_per_day(valid_trips(spark, tables_dir))


def top_pickup_zones_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup zones with their trip counts."""
    return sketches.top_pickup_zones(valid_trips(spark, tables_dir))


def stratified_trip_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A 1% Bernoulli sample of processed trips, drawn within each trip category."""
    return sketches.stratified_sample(transform(spark, tables_dir).table, "trip_category", 0.01, seed)


def zone_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of zones over the trip flow graph."""
    return graph.pagerank(graph.flow_edges(valid_trips(spark, tables_dir)))


# ---- models and anomalies ------------------------------------------------------

def kmeans_dropoff_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight drop-off hotspots from k-means over valid trips' drop-off points."""
    return learning.kmeans_hotspots(learning.dropoff_points(valid_trips(spark, tables_dir)), k=8)


def _model_path(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name)


def fare_amount_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted fare model trained on January-February, scored on March (model saved)."""
    return learning.fare_amount_model(processed_rows(spark, tables_dir), _model_path(spark, "fare-model"))


def trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted duration model (absolute loss) trained on January-February, scored on March."""
    return learning.trip_duration_model(
        processed_rows(spark, tables_dir), _model_path(spark, "duration-model")
    )


def tip_percentage_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted tip-percentage model for card-paid trips, scored on March."""
    return learning.tip_percentage_model(processed_rows(spark, tables_dir), _model_path(spark, "tip-model"))


def fare_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips whose fare is implausible for their distance, duration and rate code."""
    return fare_anomalies(cleaning.cleaned_trips(raw_trips(spark, tables_dir)))


# ---- landed CSV files, catalog and publishing -----------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "trip_csv_lines")


def _workspace(spark: SparkSession, name: str) -> tuple[str, str, str]:
    """(folder, database name, database location) for one run of a publishing job."""
    folder = scratch_path(spark, name)
    database = f"meterwise_{name.replace('-', '_')}_{uuid.uuid4().hex[:8]}"
    return folder, database, f"{folder}/{database}.db"


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's header checked against the standard trip columns."""
    return landed_csv.header_check(landed_csv.file_headers(_lines(spark, tables_dir)))


def landed_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, blank lines, records, short, long and repeated records."""
    return landed_csv.landed_file_inventory(_lines(spark, tables_dir))


def parse_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw trip records from the landed CSV files, fields bound by header name."""
    return landed_csv.parse_csv_records(_lines(spark, tables_dir))


def infer_csv_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types of the accepted landed CSV files."""
    return landed_csv.infer_csv_schema(_lines(spark, tables_dir))


def land_raw_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the CSV records under a raw folder and return them read back."""
    folder, _, _ = _workspace(spark, "landing")
    return catalog.land_raw_csv(_lines(spark, tables_dir), f"{folder}/trips_raw")


def register_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the CSV records, register the raw table and describe it."""
    folder, database, location = _workspace(spark, "register")
    raw_path = f"{folder}/trips_raw"
    catalog.land_raw_csv(_lines(spark, tables_dir), raw_path)
    name, schema, _ = catalog.register_raw_table(spark, raw_path, database, database_location=location)
    rows = spark.table(name).count()
    return spark.createDataFrame(
        [(database, catalog.raw_table_name(raw_path), rows, len(schema.fields))],
        "database string, table_name string, row_count bigint, column_count int",
    )


def run_trip_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV lines to a published Parquet table of processed trips (approximate cutoff)."""
    folder, database, location = _workspace(spark, "trip-etl")
    result = etl.run_trip_etl(
        spark, _lines(spark, tables_dir), f"{folder}/trips_raw", database, "processed_trips",
        f"{folder}/processed_trips", database_location=location,
    )
    return result.table


def publish_processed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the processed trips (exact cutoff) as a cataloged Snappy Parquet table."""
    folder, database, location = _workspace(spark, "publish")
    return catalog.publish_catalog_table(
        process_trips_exact(spark, tables_dir), database, "processed_trips",
        f"{folder}/processed_trips", database_location=location,
    )


def write_partitioned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed trips written partitioned by pickup year and month, read back."""
    folder, _, _ = _workspace(spark, "partitioned")
    return etl.write_partitioned_trips(process_trips_exact(spark, tables_dir), f"{folder}/trips")


def replace_month_partition(
    spark: SparkSession, tables_dir: str, year: int = 2024, month: int = 2
) -> DataFrame:
    """Reprocess one pickup month from corrected trips and replace only that partition."""
    folder, _, _ = _workspace(spark, "month-replace")
    path = f"{folder}/trips"
    etl.write_partitioned_trips(process_trips_exact(spark, tables_dir), path)
    trips = cleaning.dedup_rows(raw_trips(spark, tables_dir)).select(*RAW_COLUMNS)
    merged = corrections.merge_trip_corrections(trips, _corrections(spark, tables_dir))
    reprocessed = run_transform(merged, EXACT_CONFIG).table
    return etl.replace_month_partition(reprocessed, path, year, month)


def incremental_trip_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records processed landing day by landing day, each day appended once."""
    folder, _, _ = _workspace(spark, "incremental")
    return etl.incremental_trip_etl(spark, raw_trips(spark, tables_dir), f"{folder}/trips")


def pickup_zone_by_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid trip's pickup point assigned to a zone box, and whether it agrees with PULocationID."""
    return zones.pickup_zone_by_coordinates(valid_trips(spark, tables_dir), _zones(spark, tables_dir))


def late_landing_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and landing week: records, records landing over four days late, and their share."""
    return quality.late_landing_by_vendor(cleaning.dedup_rows(raw_trips(spark, tables_dir)))


def fare_rate_by_ratecode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rate code: approximate quartiles of fare per mile and per minute, the rates behind the anomaly fences."""
    from meterwise.operators.anomalies import fare_rate_by_ratecode as rates

    return rates(cleaning.cleaned_trips(raw_trips(spark, tables_dir)))
