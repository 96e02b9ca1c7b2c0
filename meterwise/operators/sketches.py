"""Approximate summaries: grouped percentiles, distinct counts, heavy hitters, sampling.

All are mergeable aggregates (Greenwald-Khanna quantile sketches,
HyperLogLog++) or per-row Bernoulli draws, so they run with partial
aggregation and tolerate a group holding a large share of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy used by the grouped percentiles: rank error 1/1000 of the
# group's size, well inside a 1% bound.
PERCENTILE_ACCURACY = 1000


def grouped_percentiles(
    df: DataFrame, group: str, value: str, probs: dict[str, float],
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Exact row count and approximate percentiles of ``value`` per group."""
    v = F.col(value).cast("double")
    names = list(probs)
    q = F.percentile_approx(v, [probs[n] for n in names], accuracy)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select(group, "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def fare_quantiles_by_category_approx(p: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per trip category."""
    return grouped_percentiles(p, "trip_category", "fare_amount",
                               {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def duration_percentiles_by_hour_approx(p: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile duration per pickup hour."""
    rows = p.where(F.col("pickup_hour").isNotNull() & F.col("trip_duration_minutes").isNotNull())
    return grouped_percentiles(rows, "pickup_hour", "trip_duration_minutes",
                               {"p50": 0.5, "p95": 0.95})


def approx_distinct_pickup_zones_per_day(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and an approximate distinct pickup-zone count per pickup date."""
    rows = valid.where(F.col("pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull())
    return rows.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("PULocationID", rsd).alias("zones_estimate"),
    )


def top_pickup_zones(valid: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest pickup zones with their trip counts.

    Counting per zone is a partial aggregate: each task reduces its rows to at
    most one row per zone before the shuffle, so the hot airport zone is one
    row per task.  The zone domain is small, so the counts are exact (which
    meets any heavy-hitter error bound); the final top-k is a
    take-ordered over those per-zone rows.
    """
    counts = valid.where(F.col("PULocationID").isNotNull()).groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips_estimate")
    )
    w = Window.orderBy(F.col("trips_estimate").desc(), F.col("PULocationID").asc())
    leaders = counts.orderBy(F.col("trips_estimate").desc(), F.col("PULocationID").asc()).limit(top)
    return leaders.select(
        F.row_number().over(w).cast("int").alias("zone_rank"), "PULocationID", "trips_estimate"
    )


def stratified_sample(
    df: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 42,
    strata: tuple[str, ...] = ("short", "medium", "long"), leave_out: tuple[str, ...] = ("cumulative_fare",),
) -> DataFrame:
    """Keep each row independently with probability ``fraction``, drawn within each stratum.

    Each row draws from a seeded hash of its values and, among equal rows, its
    number, so a seed gives the same sample however the rows are laid out.  Columns in
    ``leave_out``, whose last bits depend on the order of a sum, do not take part.
    """
    values = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns if c not in leave_out])
    copy = F.row_number().over(Window.partitionBy("_values").orderBy("_values"))
    drawn = df.where(F.col(stratum).isin(*strata)).withColumn("_values", values).withColumn("_copy", copy)
    draw = F.pmod(F.xxhash64("_values", "_copy"), F.lit(2**40)) / F.lit(float(2**40))
    return drawn.where(draw < fraction).drop("_values", "_copy")


def sample_count_bound(n: int, fraction: float = 0.01) -> float:
    """Largest expected deviation of a Bernoulli sample count (four standard deviations plus 3)."""
    return 4 * math.sqrt(fraction * n) + 3
