"""Runners compared with their expected-result SQL on the sf0.001 tables."""

import pytest

from meterwise.plans import jobs, jobs_sql
from tests.compare import assert_same_rows, duck

CASES = [
    ("cast_trip_records", jobs_sql.CAST_TRIP_RECORDS_SQL),
    ("dedup_trip_records", jobs_sql.DEDUP_TRIP_RECORDS_SQL),
    ("filter_valid_trips", jobs_sql.VALID_TRIPS_SQL),
    ("quarantine_invalid_trips", jobs_sql.QUARANTINE_INVALID_TRIPS_SQL),
    ("trip_features", jobs_sql.TRIP_FEATURES_SQL),
    ("fare_cutoff_exact", jobs_sql.FARE_CUTOFF_EXACT_SQL),
    ("trim_fare_outliers", jobs_sql.TRIM_FARE_OUTLIERS_SQL),
    ("process_trips_exact", jobs_sql.PROCESSED_TRIPS_EXACT_SQL),
    ("cumulative_fare_by_day_of_month", jobs_sql.CUMULATIVE_FARE_BY_DAY_OF_MONTH_SQL),
    ("daily_trip_summary", jobs_sql.DAILY_TRIP_SUMMARY_SQL),
    ("cumulative_fare_by_date", jobs_sql.CUMULATIVE_FARE_BY_DATE_SQL),
    ("hourly_demand_profile", jobs_sql.HOURLY_DEMAND_PROFILE_SQL),
    ("payment_type_mix", jobs_sql.PAYMENT_TYPE_MIX_SQL),
    ("tip_percentage_by_payment", jobs_sql.TIP_PERCENTAGE_BY_PAYMENT_SQL),
    ("trip_category_summary", jobs_sql.TRIP_CATEGORY_SUMMARY_SQL),
    ("weekend_vs_weekday_summary", jobs_sql.WEEKEND_VS_WEEKDAY_SUMMARY_SQL),
    ("airport_trips_daily", jobs_sql.AIRPORT_TRIPS_DAILY_SQL),
    ("shared_ride_share_by_hour", jobs_sql.SHARED_RIDE_SHARE_BY_HOUR_SQL),
    ("vendor_daily_summary", jobs_sql.VENDOR_DAILY_SUMMARY_SQL),
    ("average_speed_by_hour", jobs_sql.AVERAGE_SPEED_BY_HOUR_SQL),
    ("fare_histogram", jobs_sql.FARE_HISTOGRAM_SQL),
    ("running_revenue_by_vendor", jobs_sql.RUNNING_REVENUE_BY_VENDOR_SQL),
    ("rolling_7day_revenue", jobs_sql.ROLLING_7DAY_REVENUE_SQL),
    ("hour_over_hour_demand_change", jobs_sql.HOUR_OVER_HOUR_DEMAND_CHANGE_SQL),
    ("longest_trips_per_day", jobs_sql.LONGEST_TRIPS_PER_DAY_SQL),
    ("revenue_rollup_by_date", jobs_sql.REVENUE_ROLLUP_BY_DATE_SQL),
    ("revenue_cube_vendor_payment_category", jobs_sql.REVENUE_CUBE_VENDOR_PAYMENT_CATEGORY_SQL),
    ("late_landed_trips", jobs_sql.LATE_LANDED_TRIPS_SQL),
    ("total_amount_mismatch", jobs_sql.TOTAL_AMOUNT_MISMATCH_SQL),
    ("negative_duration_trips", jobs_sql.NEGATIVE_DURATION_TRIPS_SQL),
    ("zone_revenue_ranking", jobs_sql.ZONE_REVENUE_RANKING_SQL),
    ("dropoff_zone_by_coordinates", jobs_sql.DROPOFF_ZONE_BY_COORDINATES_SQL),
    ("coordinate_zone_mismatch", jobs_sql.COORDINATE_ZONE_MISMATCH_SQL),
    ("zone_pair_flows", jobs_sql.ZONE_PAIR_FLOWS_SQL),
    ("top_zone_pairs_per_borough", jobs_sql.TOP_ZONE_PAIRS_PER_BOROUGH_SQL),
    ("borough_monthly_revenue", jobs_sql.BOROUGH_MONTHLY_REVENUE_SQL),
    ("latest_correction_per_trip", jobs_sql.LATEST_CORRECTION_PER_TRIP_SQL),
    ("merge_trip_corrections", jobs_sql.MERGE_TRIP_CORRECTIONS_SQL),
    ("orphan_corrections", jobs_sql.ORPHAN_CORRECTIONS_SQL),
    ("trip_fare_history", jobs_sql.TRIP_FARE_HISTORY_SQL),
    ("pickup_zone_by_coordinates", jobs_sql.PICKUP_ZONE_BY_COORDINATES_SQL),
    ("late_landing_by_vendor", jobs_sql.LATE_LANDING_BY_VENDOR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_runner_matches_sql(spark, small_dir, name, sql):
    con = duck(small_dir)
    assert_same_rows(getattr(jobs, name)(spark, small_dir), con, sql)
