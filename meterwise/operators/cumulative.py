"""Running fare totals.

A cumulative sum ordered by a low-cardinality key (day of month, date) is
computed on the per-key totals, not on the trips: the trips are aggregated
(partial aggregation map side), the window runs over at most a few thousand
key rows, and the running totals are broadcast back.  The broadcast side is
bounded by the key's domain (32 rows for day of month, one row per calendar
date otherwise), so the trips and the write stay fully parallel; a plain
``Window.orderBy`` over the trips would plan a single-partition exchange of
every trip row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Keys whose domain is a small fixed set (at most 32 values with NULL), so
# their per-key totals are broadcast without a size check.
SMALL_DOMAIN_KEYS = frozenset({"pickup_day_of_month", "pickup_hour", "pickup_day_of_week"})


def running_totals(
    df: DataFrame, key: str, value: str, total_name: str = "day_fare",
    running_name: str = "running_fare", partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Per-key sums and their running total in key order (NULL key first)."""
    keys = [*partition_by, key]
    sums = df.groupBy(*keys).agg(
        F.sum(F.col(value).cast("double")).alias(total_name),
        F.count(F.lit(1)).alias("trips"),
    )
    w = Window.partitionBy(*partition_by).orderBy(F.col(key).asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sums.withColumn(running_name, F.sum(total_name).over(w))


def cumulative_fare(
    df: DataFrame, value: str = "fare_amount", order: str = "pickup_day_of_month",
    name: str = "cumulative_fare",
) -> DataFrame:
    """Each row gets the sum of ``value`` over all rows whose ``order`` key is at most its own.

    The frame is RANGE UNBOUNDED PRECEDING to CURRENT ROW with NULLs first:
    rows sharing a key share one total, and rows with a NULL key total only
    the NULL-key values, which count in every other total.
    """
    totals = running_totals(df, order, value, running_name=name).select(order, name)
    # A small-domain key's totals are broadcast; for any other key, adaptive
    # execution broadcasts them only if their measured size is small enough.
    side = totals.withColumnRenamed(order, "_key")
    if order in SMALL_DOMAIN_KEYS:
        side = F.broadcast(side)
    joined = df.join(side, F.col(order).eqNullSafe(F.col("_key")), "left")
    return joined.drop("_key")
