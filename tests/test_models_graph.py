"""k-means, PageRank and the regressions checked against their definitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.operators import graph, learning
from meterwise.plans import jobs


def test_kmeans_converged(spark, small_dir):
    pts = learning.dropoff_points(jobs.valid_trips(spark, small_dir))
    xy = np.array([(r[0], r[1]) for r in pts.collect()])
    got = sorted(jobs.kmeans_dropoff_hotspots(spark, small_dir).collect(), key=lambda r: r["cluster_id"])
    assert [r["cluster_id"] for r in got] == list(range(8))
    centers = np.array([(r["center_latitude"], r["center_longitude"]) for r in got])
    d = ((xy[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    nearest = d.argmin(1)
    for i, r in enumerate(got):
        members = xy[nearest == i]
        assert len(members) == r["points"] > 0
        assert np.allclose(members.mean(0), centers[i], atol=1e-4)
    assert sum(r["points"] for r in got) == len(xy)


def test_pagerank_warns_when_stopped_early(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 2.0), (3, 2, 1.0)], "src int, dst int, w double")
    with pytest.warns(UserWarning, match="not converged"):
        ranks = graph.pagerank(edges, max_iter=2).collect()
    assert abs(sum(r["rank"] for r in ranks) - 1) < 1e-9


def test_pagerank_matches_power_iteration(spark):
    # a small graph with a dangling node (4) and a self-loop (1 -> 1)
    edges = spark.createDataFrame(
        [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (1, 1, 1.0), (3, 4, 1.0)], "src bigint, dst bigint, w double"
    )
    got = {r["zone_id"]: r["rank"] for r in graph.pagerank(edges).collect()}
    nodes = [1, 2, 3, 4]
    w = np.zeros((4, 4))
    for s, t, x in [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (1, 1, 1.0), (3, 4, 1.0)]:
        w[s - 1, t - 1] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    rank = np.full(4, 0.25)
    for _ in range(2000):
        rank = 0.15 / 4 + 0.85 * (rank @ p + rank[out == 0].sum() / 4)
    assert abs(sum(got.values()) - 1) < 1e-9
    for i, v in enumerate(nodes):
        assert abs(got[v] - rank[i]) < 1e-9


def test_models_beat_baselines(spark, small_dir):
    for name, metric in (("fare_amount_model", "rmse"), ("trip_duration_model", "mae"),
                         ("tip_percentage_model", "rmse")):
        r = getattr(jobs, name)(spark, small_dir).first()
        assert r["train_rows"] > 0 and r["test_rows"] > 0, name
        assert r[metric] < r[f"baseline_{metric}"], (name, r)


def test_model_row_counts(spark, small_dir):
    p = jobs.processed_rows(spark, small_dir).where(
        F.col("pickup_datetime").isNotNull() & (F.year("pickup_datetime") == 2024) & ~F.isnan("trip_distance"))
    train = p.where(F.month("pickup_datetime").isin(1, 2)).count()
    test = p.where(F.month("pickup_datetime") == 3).count()
    r = jobs.fare_amount_model(spark, small_dir).first()
    assert (r["train_rows"], r["test_rows"]) == (train, test)


def test_fare_anomalies_are_valid_trips(spark, small_dir):
    flagged = jobs.fare_anomaly_detection(spark, small_dir)
    assert set(flagged.columns) >= {"trip_id", "reason"}
    valid_ids = {r[0] for r in jobs.valid_trips(spark, small_dir).select("trip_id").collect()}
    assert {r[0] for r in flagged.select("trip_id").collect()} <= valid_ids


def test_fare_rate_quartiles_rank_bound(spark, small_dir):
    import math

    from meterwise.operators.cleaning import cleaned_trips

    v = cleaned_trips(jobs.raw_trips(spark, small_dir)).select(
        "RatecodeID", "fare_amount", "trip_distance", "pickup_datetime", "dropoff_datetime").collect()
    per_code: dict = {}
    for r in v:
        fare, dist = float(r["fare_amount"]), float(r["trip_distance"])
        if math.isnan(fare) or fare <= 0 or math.isnan(dist):
            continue
        per_code.setdefault(r["RatecodeID"], []).append(fare / dist if dist > 0.1 else None)
    got = {r["RatecodeID"]: r for r in jobs.fare_rate_by_ratecode(spark, small_dir).collect()}
    assert set(got) == set(per_code)
    for code, rates in per_code.items():
        vals = sorted(x for x in rates if x is not None)
        r = got[code]
        assert r["trips"] == len(rates) and r["mile_rated"] == len(vals)
        for q, name in ((0.25, "per_mile_p25"), (0.5, "per_mile_p50"), (0.75, "per_mile_p75")):
            if vals:
                rank_hi = sum(1 for x in vals if x <= r[name])
                rank_lo = sum(1 for x in vals if x < r[name]) + 1
                assert rank_lo - 1 <= q * len(vals) + max(0.01 * len(vals), 1)
                assert rank_hi + 1 >= q * len(vals) - max(0.01 * len(vals), 1)
