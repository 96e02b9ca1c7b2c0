"""Hourly revenue: each hour is emitted once, when it is final, and late rows stay apart."""

import datetime as dt

from meterwise.streaming.trips import read_final_hours, read_hourly_revenue, start_hourly_revenue_stream

HOUR = dt.timedelta(hours=1)


def test_final_hours(spark, workdir):
    start = dt.datetime(2024, 1, 1)
    schema = "landed_at timestamp, pickup_datetime timestamp, fare_amount float"
    # (hours until landing, pickup hour, fare) in order of landing; rows made up for the test
    rows = [(1, 0, 5.0), (2, 1, 7.0), (73, 0, 1.0), (73.5, 1, 2.0), (74, 1, 3.0), (75, 0, 100.0), (80, None, 4.0),
            (80, 60, float("nan")), (80, 60, 6.0), (200, 1, 50.0), (200, 150, 8.0)]
    seen = []
    for i, (landed, hour, fare) in enumerate(rows):
        row = (start + landed * HOUR, None if hour is None else start + hour * HOUR, fare)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        if i % 3 == 2 or i == len(rows) - 1:
            start_hourly_revenue_stream(spark, f"{workdir}/in", spark.read.parquet(f"{workdir}/in").schema,
                                        f"{workdir}/out", f"{workdir}/c").awaitTermination()
            seen.append(sorted(((r[0] - start) // HOUR, *r[1:]) for r in read_final_hours(spark, f"{workdir}/out").collect()))
    assert seen == [[], [(0, 2, 6.0), (1, 3, 12.0)], [(0, 2, 6.0), (1, 3, 12.0)],
                    [(0, 2, 6.0), (1, 3, 12.0), (60, 1, 6.0)]]
    totals = sorted(((r[0] - start) // HOUR, *r[1:]) for r in read_hourly_revenue(spark, f"{workdir}/out").collect())
    assert totals == [(0, 2, 6.0, 1), (1, 3, 12.0, 1), (60, 1, 6.0, 0), (150, 1, 8.0, 0)]
