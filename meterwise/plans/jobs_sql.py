"""Expected-result SQL (DuckDB dialect) stating what several runners in ``jobs`` return.

Each constant is a complete query over views named after the input tables
(``trip_records``, ``taxi_zones``, ``trip_corrections``, ``trip_csv_lines``).
The tests run them in DuckDB and compare the results with the Spark runners.
Timestamps come out as naive UTC values.
"""

# Raw rows with lenient casts (no dedup), in the working column order.
_CAST = r"""
  SELECT trip_id, landed_at, VendorID, PULocationID, DOLocationID,
    CASE WHEN regexp_matches(tpep_pickup_datetime,
      '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$')
      THEN TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) END AS pickup_datetime,
    CASE WHEN regexp_matches(tpep_dropoff_datetime,
      '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$')
      THEN TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) END AS dropoff_datetime,
    TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
    trip_distance::FLOAT AS trip_distance,
    fare_amount::FLOAT AS fare_amount,
    tip_amount::FLOAT AS tip_amount,
    TRY_CAST(payment_type AS INTEGER) AS payment_type,
    pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
"""

CAST_TRIP_RECORDS_SQL = f"SELECT * FROM ({_CAST} FROM trip_records)"

DEDUP_TRIP_RECORDS_SQL = "SELECT DISTINCT * FROM trip_records"

_VALID_CTE = f"""
valid AS (
  SELECT * FROM ({_CAST} FROM (SELECT DISTINCT * FROM trip_records))
  WHERE fare_amount >= 0 AND trip_distance >= 0 AND passenger_count >= 1
)"""

VALID_TRIPS_SQL = f"WITH {_VALID_CTE} SELECT * FROM valid"

_FEATURES = """
    trip_id, VendorID, pickup_datetime, dropoff_datetime,
    day(pickup_datetime)::INT AS pickup_day_of_month,
    trip_distance,
    date_diff('second', pickup_datetime, dropoff_datetime) / 60e0 AS trip_duration_minutes,
    fare_amount,
    CASE WHEN fare_amount > 0 THEN tip_amount::DOUBLE / fare_amount::DOUBLE * 100
         ELSE 0.0 END AS tip_percentage,
    CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
      WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip'
      ELSE 'Other' END AS payment_type_desc,
    hour(pickup_datetime)::INT AS pickup_hour,
    (dayofweek(pickup_datetime) + 1)::INT AS pickup_day_of_week,
    CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN trip_distance < 2 THEN 'short'
         WHEN trip_distance >= 2 AND trip_distance <= 10 THEN 'medium'
         ELSE 'long' END AS trip_category,
    CASE WHEN dropoff_latitude BETWEEN 40.63 AND 40.65
              AND dropoff_longitude BETWEEN -73.78 AND -73.76 THEN 'JFK'
         WHEN dropoff_latitude BETWEEN 40.77 AND 40.78
              AND dropoff_longitude BETWEEN -73.88 AND -73.86 THEN 'LGA'
         ELSE 'Regular' END AS trip_type,
    CASE WHEN passenger_count > 1 THEN 1 ELSE 0 END AS is_shared_ride
"""

TRIP_FEATURES_SQL = f"WITH {_VALID_CTE} SELECT {_FEATURES} FROM valid"

# The exact cutoff: the fare at rank ceil(0.95 n) among non-NaN valid fares.
_CUTOFF_CTE = f"""{_VALID_CTE},
ranked AS (
  SELECT fare_amount, row_number() OVER (ORDER BY fare_amount) AS r, count(*) OVER () AS n
  FROM valid WHERE NOT isnan(fare_amount)
),
cut AS (SELECT max(n) AS n, max(fare_amount) FILTER (WHERE r = ceil(n * 95 / 100)) AS c FROM ranked)"""

FARE_CUTOFF_EXACT_SQL = f"""WITH {_CUTOFF_CTE}
SELECT coalesce(n, 0)::BIGINT AS fares, c::DOUBLE AS cutoff FROM cut"""

TRIM_FARE_OUTLIERS_SQL = f"""WITH {_CUTOFF_CTE}
SELECT valid.* FROM valid, cut WHERE valid.fare_amount <= cut.c AND NOT isnan(valid.fare_amount)"""

# Processed rows with features (before the cumulative fare), as view "p".
_P_CTE = f"""{_CUTOFF_CTE},
trimmed AS (
  SELECT valid.* FROM valid, cut
  WHERE valid.fare_amount <= cut.c AND NOT isnan(valid.fare_amount)
),
p AS (SELECT {_FEATURES}, PULocationID, DOLocationID FROM trimmed)"""

PROCESSED_TRIPS_EXACT_SQL = f"""WITH {_P_CTE}
SELECT VendorID, pickup_datetime, dropoff_datetime, pickup_day_of_month, trip_distance,
  trip_duration_minutes, fare_amount,
  sum(fare_amount::DOUBLE) OVER (ORDER BY pickup_day_of_month ASC NULLS FIRST
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_fare,
  tip_percentage, payment_type_desc, pickup_hour, pickup_day_of_week, is_weekend,
  trip_category, trip_type, is_shared_ride
FROM p"""

CUMULATIVE_FARE_BY_DAY_OF_MONTH_SQL = f"""WITH {_P_CTE},
d AS (SELECT pickup_day_of_month, count(*) AS trips, sum(fare_amount::DOUBLE) AS day_fare
      FROM p GROUP BY 1)
SELECT pickup_day_of_month, trips, day_fare,
  sum(day_fare) OVER (ORDER BY pickup_day_of_month ASC NULLS FIRST) AS cumulative_fare
FROM d"""

DAILY_TRIP_SUMMARY_SQL = f"""WITH {_P_CTE}
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips,
  sum(fare_amount::DOUBLE) AS fare_sum,
  avg(trip_distance::DOUBLE) FILTER (WHERE NOT isnan(trip_distance)) AS avg_distance,
  avg(trip_duration_minutes) AS avg_duration_minutes,
  avg(tip_percentage) AS avg_tip_percentage
FROM p GROUP BY 1"""

CUMULATIVE_FARE_BY_DATE_SQL = f"""WITH {_P_CTE},
d AS (SELECT pickup_datetime::DATE AS pickup_date, sum(fare_amount::DOUBLE) AS day_fare
      FROM p WHERE pickup_datetime IS NOT NULL GROUP BY 1)
SELECT pickup_date, day_fare, sum(day_fare) OVER (ORDER BY pickup_date) AS running_fare FROM d"""

HOURLY_DEMAND_PROFILE_SQL = f"""WITH {_P_CTE},
g AS (SELECT pickup_day_of_week, pickup_hour, count(*) AS trips,
        avg(fare_amount::DOUBLE) AS avg_fare
      FROM p WHERE pickup_day_of_week IS NOT NULL AND pickup_hour IS NOT NULL GROUP BY 1, 2)
SELECT *, trips / sum(trips) OVER () AS share FROM g"""

PAYMENT_TYPE_MIX_SQL = f"""WITH {_P_CTE},
g AS (SELECT payment_type_desc, count(*) AS trips, sum(fare_amount::DOUBLE) AS fare_sum
      FROM p GROUP BY 1)
SELECT *, trips / sum(trips) OVER () AS trip_share FROM g"""

TIP_PERCENTAGE_BY_PAYMENT_SQL = f"""WITH {_P_CTE}
SELECT payment_type_desc, count(*) AS trips, avg(tip_percentage) AS avg_tip_percentage,
  count(*) FILTER (WHERE tip_percentage > 0) / count(tip_percentage) AS tipped_share
FROM p GROUP BY 1"""

TRIP_CATEGORY_SUMMARY_SQL = f"""WITH {_P_CTE}
SELECT trip_category, count(*) AS trips, avg(fare_amount::DOUBLE) AS avg_fare,
  avg(trip_distance::DOUBLE) FILTER (WHERE NOT isnan(trip_distance)) AS avg_distance,
  avg(tip_percentage) AS avg_tip_percentage
FROM p GROUP BY 1"""

WEEKEND_VS_WEEKDAY_SUMMARY_SQL = f"""WITH {_P_CTE}
SELECT is_weekend, count(*) AS trips, sum(fare_amount::DOUBLE) AS fare_sum,
  avg(fare_amount::DOUBLE) AS avg_fare, avg(trip_duration_minutes) AS avg_duration_minutes,
  avg(is_shared_ride::DOUBLE) AS shared_share
FROM p GROUP BY 1"""

AIRPORT_TRIPS_DAILY_SQL = f"""WITH {_P_CTE}
SELECT pickup_datetime::DATE AS pickup_date, trip_type, count(*) AS trips,
  sum(fare_amount::DOUBLE) AS fare_sum, avg(tip_percentage) AS avg_tip_percentage
FROM p WHERE trip_type IN ('JFK', 'LGA') AND pickup_datetime IS NOT NULL GROUP BY 1, 2"""

SHARED_RIDE_SHARE_BY_HOUR_SQL = f"""WITH {_P_CTE}
SELECT pickup_hour, count(*) AS trips, count(*) FILTER (WHERE is_shared_ride = 1) AS shared_trips,
  count(*) FILTER (WHERE is_shared_ride = 1) / count(*) AS shared_share
FROM p WHERE pickup_hour IS NOT NULL GROUP BY 1"""

VENDOR_DAILY_SUMMARY_SQL = f"""WITH {_P_CTE}
SELECT VendorID, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
  sum(fare_amount::DOUBLE) AS fare_sum, avg(trip_duration_minutes) AS avg_duration_minutes
FROM p GROUP BY 1, 2"""

AVERAGE_SPEED_BY_HOUR_SQL = f"""WITH {_P_CTE}
SELECT pickup_hour, count(*) AS trips,
  avg(trip_distance::DOUBLE / (trip_duration_minutes / 60)) AS avg_mph,
  max(trip_distance::DOUBLE / (trip_duration_minutes / 60)) AS max_mph
FROM p WHERE pickup_hour IS NOT NULL AND trip_duration_minutes > 0 AND isfinite(trip_distance)
GROUP BY 1"""

FARE_HISTOGRAM_SQL = f"""WITH {_P_CTE}
SELECT (5 * floor(fare_amount::DOUBLE / 5))::DOUBLE AS bucket_low, count(*) AS trips
FROM p GROUP BY 1"""

RUNNING_REVENUE_BY_VENDOR_SQL = f"""WITH {_P_CTE},
d AS (SELECT VendorID, pickup_datetime::DATE AS pickup_date, sum(fare_amount::DOUBLE) AS day_fare
      FROM p WHERE VendorID IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT VendorID, pickup_date, day_fare,
  sum(day_fare) OVER (PARTITION BY VendorID ORDER BY pickup_date) AS running_fare FROM d"""

ROLLING_7DAY_REVENUE_SQL = f"""WITH {_P_CTE},
d AS (SELECT pickup_datetime::DATE AS pickup_date, sum(fare_amount::DOUBLE) AS day_fare,
        count(*) AS trips
      FROM p WHERE pickup_datetime IS NOT NULL GROUP BY 1)
SELECT a.pickup_date, a.day_fare, sum(b.day_fare) AS fare_7d, sum(b.trips)::BIGINT AS trips_7d
FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY 1, 2"""

HOUR_OVER_HOUR_DEMAND_CHANGE_SQL = f"""WITH {_P_CTE},
h AS (SELECT date_trunc('hour', pickup_datetime) AS pickup_hour_start, count(*) AS trips
      FROM p WHERE pickup_datetime IS NOT NULL GROUP BY 1)
SELECT a.pickup_hour_start, a.trips, coalesce(b.trips, 0) AS prev_trips,
  a.trips - coalesce(b.trips, 0) AS change
FROM h a LEFT JOIN h b ON b.pickup_hour_start = a.pickup_hour_start - INTERVAL 1 HOUR"""

LONGEST_TRIPS_PER_DAY_SQL = f"""WITH {_P_CTE},
r AS (SELECT pickup_datetime::DATE AS pickup_date,
        rank() OVER (PARTITION BY pickup_datetime::DATE ORDER BY trip_distance DESC)::INT
          AS distance_rank,
        pickup_datetime, dropoff_datetime, trip_distance, fare_amount, trip_type
      FROM p WHERE pickup_datetime IS NOT NULL AND NOT isnan(trip_distance))
SELECT * FROM r WHERE distance_rank <= 3"""

REVENUE_ROLLUP_BY_DATE_SQL = f"""WITH {_P_CTE}
SELECT (3 - bit_count(grouping(year(pickup_datetime), month(pickup_datetime),
          pickup_datetime::DATE)::INT))::INT AS level,
  year(pickup_datetime)::INT AS pickup_year, month(pickup_datetime)::INT AS pickup_month,
  pickup_datetime::DATE AS pickup_date, count(*) AS trips, sum(fare_amount::DOUBLE) AS fare_sum
FROM p WHERE pickup_datetime IS NOT NULL
GROUP BY ROLLUP (year(pickup_datetime), month(pickup_datetime), pickup_datetime::DATE)"""

REVENUE_CUBE_VENDOR_PAYMENT_CATEGORY_SQL = f"""WITH {_P_CTE}
SELECT grouping(VendorID, payment_type_desc, trip_category)::INT AS grouping_mask,
  VendorID, payment_type_desc, trip_category, count(*) AS trips,
  sum(fare_amount::DOUBLE) AS fare_sum
FROM p GROUP BY CUBE (VendorID, payment_type_desc, trip_category)"""

QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT trip_id, landed_at,
  CASE WHEN fare_amount IS NULL THEN 'fare_missing' WHEN fare_amount < 0 THEN 'fare_negative'
       WHEN trip_distance IS NULL THEN 'distance_missing'
       WHEN trip_distance < 0 THEN 'distance_negative'
       WHEN passenger_count IS NULL THEN 'passengers_missing'
       ELSE 'passengers_below_one' END AS reason
FROM ({_CAST} FROM (SELECT DISTINCT * FROM trip_records))
WHERE NOT coalesce(fare_amount >= 0 AND trip_distance >= 0 AND passenger_count >= 1, false)"""



LATE_LANDED_TRIPS_SQL = f"""
SELECT trip_id, landed_at, pickup_datetime,
  (epoch_us(landed_at) - epoch_us(pickup_datetime)) / 3.6e9 AS lateness_hours
FROM ({_CAST} FROM (SELECT DISTINCT * FROM trip_records))
WHERE pickup_datetime IS NOT NULL
  AND (epoch_us(landed_at) - epoch_us(pickup_datetime)) / 3.6e9 > 96"""

TOTAL_AMOUNT_MISMATCH_SQL = """
SELECT trip_id, landed_at, total_amount,
  fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge AS components,
  total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
                  + improvement_surcharge) AS difference
FROM (SELECT DISTINCT * FROM trip_records)
WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
  AND extra IS NOT NULL AND NOT isnan(extra)
  AND mta_tax IS NOT NULL AND NOT isnan(mta_tax)
  AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
  AND tolls_amount IS NOT NULL AND NOT isnan(tolls_amount)
  AND improvement_surcharge IS NOT NULL AND NOT isnan(improvement_surcharge)
  AND abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
                          + improvement_surcharge)) > 0.005"""

NEGATIVE_DURATION_TRIPS_SQL = f"""WITH {_VALID_CTE}
SELECT trip_id, landed_at, VendorID, pickup_datetime, dropoff_datetime,
  date_diff('second', pickup_datetime, dropoff_datetime) / 60e0 AS trip_duration_minutes
FROM valid WHERE date_diff('second', pickup_datetime, dropoff_datetime) < 0"""

ZONE_REVENUE_RANKING_SQL = f"""WITH {_VALID_CTE},
z AS (SELECT zone_id, borough, zone_name, count(*) AS trips, sum(fare_amount::DOUBLE) AS fare_sum
      FROM valid JOIN taxi_zones ON PULocationID = zone_id
      WHERE NOT isnan(fare_amount) GROUP BY 1, 2, 3)
SELECT *, (rank() OVER (PARTITION BY borough ORDER BY fare_sum DESC))::INT AS borough_rank FROM z"""

DROPOFF_ZONE_BY_COORDINATES_SQL = f"""WITH {_VALID_CTE},
v AS (SELECT row_number() OVER () AS rid, * FROM valid),
m AS (SELECT rid, zone_id, (max_latitude - min_latitude) * (max_longitude - min_longitude) AS area
      FROM v JOIN taxi_zones ON dropoff_latitude BETWEEN min_latitude AND max_latitude
        AND dropoff_longitude BETWEEN min_longitude AND max_longitude),
best AS (SELECT rid, arg_min(zone_id, (area, zone_id)) AS zone_id FROM m GROUP BY rid)
SELECT trip_id, landed_at, best.zone_id::INT AS dropoff_zone_id
FROM v LEFT JOIN best USING (rid)"""

COORDINATE_ZONE_MISMATCH_SQL = f"""WITH {_VALID_CTE}
SELECT trip_id, landed_at, DOLocationID, dropoff_latitude, dropoff_longitude
FROM valid JOIN taxi_zones ON DOLocationID = zone_id
WHERE dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL
  AND NOT (dropoff_latitude = 0 AND dropoff_longitude = 0)
  AND min_latitude IS NOT NULL AND max_latitude IS NOT NULL
  AND min_longitude IS NOT NULL AND max_longitude IS NOT NULL
  AND NOT (dropoff_latitude BETWEEN min_latitude AND max_latitude
           AND dropoff_longitude BETWEEN min_longitude AND max_longitude)"""

ZONE_PAIR_FLOWS_SQL = f"""WITH {_VALID_CTE}
SELECT PULocationID, DOLocationID, count(*) AS trips,
  avg(fare_amount::DOUBLE) FILTER (WHERE NOT isnan(fare_amount)) AS avg_fare,
  avg(date_diff('second', pickup_datetime, dropoff_datetime) / 60e0) AS avg_duration_minutes
FROM valid WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2"""

TOP_ZONE_PAIRS_PER_BOROUGH_SQL = f"""WITH {_VALID_CTE},
f AS (SELECT PULocationID, DOLocationID, count(*) AS trips FROM valid
      WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2),
r AS (SELECT borough, (row_number() OVER (PARTITION BY borough
        ORDER BY trips DESC, PULocationID, DOLocationID))::INT AS pair_rank,
        PULocationID, DOLocationID, trips
      FROM f JOIN taxi_zones ON PULocationID = zone_id)
SELECT * FROM r WHERE pair_rank <= 5"""

BOROUGH_MONTHLY_REVENUE_SQL = f"""WITH {_VALID_CTE}
SELECT borough, date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS trips,
  sum(fare_amount::DOUBLE) AS fare_sum
FROM valid JOIN taxi_zones ON PULocationID = zone_id
WHERE pickup_datetime IS NOT NULL AND NOT isnan(fare_amount) GROUP BY 1, 2"""

_NORM_CORRECTIONS = """(SELECT DISTINCT correction_id, trip_id, upper(trim(op)) AS op, fare_amount,
   tip_amount, payment_type, corrected_at FROM trip_corrections)"""

LATEST_CORRECTION_PER_TRIP_SQL = f"""
SELECT trip_id, correction_id, op, fare_amount, tip_amount, payment_type, corrected_at
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id
        ORDER BY corrected_at DESC, correction_id DESC) AS rn FROM {_NORM_CORRECTIONS})
WHERE rn = 1"""

MERGE_TRIP_CORRECTIONS_SQL = f"""
WITH c AS {_NORM_CORRECTIONS},
e AS (
  SELECT trip_id AS t,
    bool_or(op = 'D') AS deleted,
    arg_max(fare_amount, (corrected_at, correction_id))
      FILTER (WHERE op = 'U' AND fare_amount IS NOT NULL) AS new_fare,
    arg_max(tip_amount, (corrected_at, correction_id))
      FILTER (WHERE op = 'U' AND tip_amount IS NOT NULL) AS new_tip,
    arg_max(payment_type, (corrected_at, correction_id))
      FILTER (WHERE op = 'U' AND payment_type IS NOT NULL) AS new_payment
  FROM c GROUP BY trip_id)
SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
  trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag,
  dropoff_longitude, dropoff_latitude, coalesce(new_payment, payment_type) AS payment_type,
  coalesce(new_fare, fare_amount) AS fare_amount, extra, mta_tax,
  coalesce(new_tip, tip_amount) AS tip_amount, tolls_amount, improvement_surcharge,
  total_amount, PULocationID, DOLocationID, landed_at
FROM (SELECT DISTINCT * FROM trip_records) r LEFT JOIN e ON r.trip_id = e.t
WHERE NOT coalesce(deleted, false)"""

ORPHAN_CORRECTIONS_SQL = """
SELECT DISTINCT correction_id, trip_id, op, corrected_at FROM trip_corrections
WHERE trip_id NOT IN (SELECT trip_id FROM trip_records)"""

TRIP_FARE_HISTORY_SQL = f"""
SELECT trip_id,
  (row_number() OVER (PARTITION BY trip_id ORDER BY corrected_at, correction_id))::INT AS version,
  correction_id, fare_amount, corrected_at AS valid_from,
  lead(corrected_at) OVER (PARTITION BY trip_id ORDER BY corrected_at, correction_id) AS valid_to
FROM {_NORM_CORRECTIONS} WHERE op = 'U' AND fare_amount IS NOT NULL"""

PICKUP_ZONE_BY_COORDINATES_SQL = f"""WITH {_VALID_CTE},
v AS (SELECT row_number() OVER () AS rid, * FROM valid),
m AS (SELECT rid, zone_id, (max_latitude - min_latitude) * (max_longitude - min_longitude) AS area
      FROM v JOIN taxi_zones ON pickup_latitude BETWEEN min_latitude AND max_latitude
        AND pickup_longitude BETWEEN min_longitude AND max_longitude),
best AS (SELECT rid, arg_min(zone_id, (area, zone_id)) AS zone_id FROM m GROUP BY rid)
SELECT trip_id, landed_at, PULocationID, best.zone_id::INT AS pickup_zone_id,
  best.zone_id = PULocationID AS zone_agrees
FROM v LEFT JOIN best USING (rid)"""

LATE_LANDING_BY_VENDOR_SQL = f"""
SELECT VendorID, date_trunc('week', landed_at)::DATE AS landing_week, count(*) AS records,
  count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(pickup_datetime)) / 3.6e9 > 96)
    AS late_records,
  count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(pickup_datetime)) / 3.6e9 > 96)
    / count(*) AS late_share
FROM (SELECT VendorID, landed_at, CASE WHEN regexp_matches(tpep_pickup_datetime,
        '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?$')
        THEN TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) END AS pickup_datetime
      FROM (SELECT DISTINCT * FROM trip_records))
WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2"""

# Every landed row with its outcome: all but one of equal rows are duplicates.
TRIP_LOAD_RECONCILIATION_SQL = rf"""WITH {_CUTOFF_CTE},
copies AS (SELECT *, fare_amount AS raw_fare, count(*) AS n FROM trip_records GROUP BY ALL),
judged AS (SELECT * FROM ({_CAST}, raw_fare, n FROM copies)),
outcomes AS (
  SELECT landed_at, raw_fare, n, CASE
    WHEN fare_amount IS NULL THEN 'fare_missing' WHEN fare_amount < 0 THEN 'fare_negative'
    WHEN trip_distance IS NULL THEN 'distance_missing' WHEN trip_distance < 0 THEN 'distance_negative'
    WHEN passenger_count IS NULL THEN 'passengers_missing' WHEN passenger_count < 1 THEN 'passengers_below_one'
    WHEN isnan(fare_amount) THEN 'fare_not_a_number'
    WHEN fare_amount > (SELECT c FROM cut) THEN 'fare_outlier' ELSE 'published' END AS outcome
  FROM judged
  UNION ALL SELECT landed_at, raw_fare, n, 'duplicate' FROM judged, range(1, n)
)
SELECT landed_at::DATE AS landed_date, outcome, count(*) AS trip_rows,
  coalesce(sum(raw_fare) FILTER (WHERE NOT isnan(raw_fare)), 0) AS fare_sum
FROM outcomes GROUP BY ALL"""
