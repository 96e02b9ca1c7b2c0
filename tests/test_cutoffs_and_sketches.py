"""Approximate operators checked by their rank and error bounds, exact ones by brute force."""

import math

import pytest
from pyspark.sql import functions as F

from meterwise.operators.outliers import approx_quantile, exact_quantile, target_rank
from meterwise.operators.sketches import sample_count_bound
from meterwise.plans import jobs


def _ranks_ok(values, c, p, n, err=0.01):
    """Some rank of c (ties take consecutive ranks) lies within err * n of p * n.

    Below 100 values no rank can meet a 1% bound, so one rank of slack is allowed.
    """
    below = sum(1 for v in values if v < c)
    at_or_below = sum(1 for v in values if v <= c)
    lo, hi = below + 1, at_or_below
    target = min(max(p * n, lo), hi)
    return at_or_below > below and abs(target - p * n) <= max(err * n, 1.0)


@pytest.mark.parametrize("values,expected", [
    (list(range(1, 101)), 95.0),
    (list(range(1, 1001)), 950.0),
    ([7.0] * 50, 7.0),
    ([1.0, 2.0, float("nan"), None], 2.0),
    ([], None),
])
def test_exact_quantile_brute_force(spark, values, expected):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "fare_amount float")
    assert exact_quantile(df, "fare_amount", 0.95)[1] == expected
    approx = approx_quantile(df, "fare_amount", 0.95, 0.01)[1]
    finite = [float(v) for v in values if v is not None and not math.isnan(v)]
    if finite:
        assert _ranks_ok(finite, approx, 0.95, len(finite))
    else:
        assert approx is None


def test_exact_quantile_narrow_brackets(spark):
    # a tiny bracket limit forces the refinement path
    vals = [float(i % 997) + (i % 3) / 10 for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "fare_amount double").repartition(7)
    srt = sorted(vals)
    assert exact_quantile(df, "fare_amount", 0.95, max_bracket_values=5)[1] == srt[target_rank(len(vals), 0.95) - 1]


def test_fare_cutoffs_on_tables(spark, medium_dir):
    fares = [r[0] for r in jobs.valid_trips(spark, medium_dir).select("fare_amount").collect()]
    finite = sorted(float(f) for f in fares if f is not None and not math.isnan(f))
    exact = jobs.fare_cutoff_exact(spark, medium_dir).first()
    assert exact["fares"] == len(finite)
    assert exact["cutoff"] == finite[math.ceil(0.95 * len(finite)) - 1]
    approx = jobs.fare_cutoff_approx(spark, medium_dir).first()
    assert approx["fares"] == len(finite)
    assert _ranks_ok(finite, approx["cutoff"], 0.95, len(finite))


def test_process_trips_approx_is_exact_transform_at_its_cutoff(spark, medium_dir):
    approx = jobs.process_trips(spark, medium_dir)
    c = approx.agg(F.max("fare_amount")).first()[0]
    fares = sorted(float(r[0]) for r in jobs.valid_trips(spark, medium_dir).select("fare_amount").collect()
                   if r[0] is not None and not math.isnan(r[0]))
    assert _ranks_ok(fares, c, 0.95, len(fares))
    from meterwise.config import EXACT_CONFIG
    from meterwise.operators.cumulative import cumulative_fare
    from meterwise.operators.outliers import filter_fare_outliers
    from meterwise.plans.processing import add_features, select_output_columns

    valid = jobs.valid_trips(spark, medium_dir)
    expected = select_output_columns(cumulative_fare(add_features(filter_fare_outliers(valid, c), EXACT_CONFIG)))
    assert approx.exceptAll(expected).count() == 0 and expected.exceptAll(approx).count() == 0


def test_grouped_percentiles_rank_bound(spark, medium_dir):
    p = jobs.processed_rows(spark, medium_dir)
    fares = {}
    for r in p.select("trip_category", "fare_amount").collect():
        fares.setdefault(r[0], []).append(float(r[1]))
    got = jobs.fare_quantiles_by_category_approx(spark, medium_dir).collect()
    assert {r["trip_category"] for r in got} == set(fares)
    for r in got:
        vals = fares[r["trip_category"]]
        assert r["trips"] == len(vals)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _ranks_ok(vals, r[name], q, len(vals)), (r, name)
    durs = {}
    for r in p.where("pickup_hour IS NOT NULL AND trip_duration_minutes IS NOT NULL").select(
            "pickup_hour", "trip_duration_minutes").collect():
        durs.setdefault(r[0], []).append(r[1])
    for r in jobs.duration_percentiles_by_hour_approx(spark, medium_dir).collect():
        vals = durs[r["pickup_hour"]]
        assert r["trips"] == len(vals)
        assert _ranks_ok(vals, r["p50"], 0.5, len(vals)) and _ranks_ok(vals, r["p95"], 0.95, len(vals))


def test_approx_distinct_zones(spark, medium_dir):
    v = jobs.valid_trips(spark, medium_dir).where("pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL")
    exact = {r[0]: (r[1], r[2]) for r in v.groupBy(F.to_date("pickup_datetime")).agg(
        F.count(F.lit(1)), F.countDistinct("PULocationID")).collect()}
    got = jobs.approx_distinct_pickup_zones_per_day(spark, medium_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        trips, zones = exact[r["pickup_date"]]
        assert r["trips"] == trips and abs(r["zones_estimate"] - zones) <= 0.05 * zones


def test_top_pickup_zones(spark, medium_dir):
    v = jobs.valid_trips(spark, medium_dir).where("PULocationID IS NOT NULL")
    counts = sorted(((r[1], r[0]) for r in v.groupBy("PULocationID").count().collect()), reverse=True)
    n = sum(c for c, _ in counts)
    got = jobs.top_pickup_zones_approx(spark, medium_dir).orderBy("zone_rank").collect()
    assert [r["zone_rank"] for r in got] == list(range(1, 11))
    exact = {z: c for c, z in counts}
    tenth = counts[9][0]
    for r in got:
        assert abs(r["trips_estimate"] - exact[r["PULocationID"]]) <= 0.001 * n
    listed = {r["PULocationID"] for r in got}
    assert all(z in listed for c, z in counts if c > tenth + 0.002 * n)
    assert got[0]["PULocationID"] == counts[0][1]


def test_stratified_sample(spark, medium_dir):
    p = jobs.process_trips_exact(spark, medium_dir)
    s1 = jobs.stratified_trip_sample(spark, medium_dir, seed=5)
    assert s1.exceptAll(p).count() == 0
    sizes = {r[0]: r[1] for r in p.groupBy("trip_category").count().collect()}
    for cat, k in s1.groupBy("trip_category").count().collect():
        assert abs(k - 0.01 * sizes[cat]) <= sample_count_bound(sizes[cat])
    s2 = jobs.stratified_trip_sample(spark, medium_dir, seed=5)
    assert s1.exceptAll(s2).count() == 0 and s2.exceptAll(s1).count() == 0
