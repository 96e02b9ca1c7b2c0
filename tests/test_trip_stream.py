"""Distinct rows of arriving batches: compared with stored rows of their own landing days only."""

import datetime as dt

from meterwise.streaming.trips import new_rows


def test_new_days_are_stored_without_a_comparison(spark, workdir):
    def batch(*rows):
        return spark.createDataFrame([(i, dt.datetime(2024, 1, day) if day else None) for i, day in rows],
                                     "trip_id long, landed_at timestamp")

    def store(number, rows):
        spark.sparkContext.setJobGroup(f"{workdir}-{number}", "")
        found = sorted(r.trip_id for r in new_rows(rows, number, workdir).collect())
        spark.sparkContext.setJobGroup("other", "")
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(f"{workdir}-{number}")
        return found, len(jobs)

    assert store(0, batch((1, 1), (1, 1), (2, 2), (3, None)))[0] == [1, 2, 3]
    new_days, jobs = store(1, batch((1, 3), (4, 4), (4, 4)))
    late, more_jobs = store(2, batch((1, 1), (2, 2), (2, 1), (3, None), (5, 5), (4, 4)))
    assert (new_days, late) == ([1, 4], [2, 5])
    # two jobs find the days, two write the distinct rows and one reads them back
    assert jobs <= 5 < more_jobs
