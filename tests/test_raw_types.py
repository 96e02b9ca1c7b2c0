"""Values that other rows of a column must not change."""
from meterwise.operators.anomalies import fare_anomalies
from meterwise.operators.cleaning import cast_trip_records


def test_rate_outlier_without_a_rate_code(spark):
    """Rows made up for the test: one of fifty trips without a rate code costs a hundred times as much."""
    rows = [(i, None, "2024-01-02 10:00:00", "2024-01-02 10:10:00", 1, 2.0 + i / 100, 1000.0 if i == 7 else 10.0)
            for i in range(50)]
    trips = spark.createDataFrame(rows, "trip_id long, RatecodeID long, tpep_pickup_datetime string, "
                                  "tpep_dropoff_datetime string, passenger_count long, trip_distance double, "
                                  "fare_amount double").selectExpr("*", "0D AS tip_amount", "1L AS payment_type",
                                                                   "timestamp'2024-01-03' AS landed_at")
    assert [(r.trip_id, r.reason) for r in fare_anomalies(cast_trip_records(trips)).collect()] == [(7, "rate_outlier")]
