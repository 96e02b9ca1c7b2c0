"""The fare corrections feed: normalization, latest-per-trip, merge, orphans, history.

The feed is delivered at least once and one trip can draw a large share of
it.  Every per-trip reduction here is an aggregate (``max_by``, ``max``) that
combines map side, so a hot trip never lands whole in one task; the
per-version history numbers rows with a range-partitioned sort instead of a
window over each trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CORRECTED_FIELDS = ("fare_amount", "tip_amount", "payment_type")


def normalize_corrections(corrections: DataFrame) -> DataFrame:
    """Trim and upper-case the operation code ('u', ' U' become 'U')."""
    return corrections.withColumn("op", F.upper(F.trim("op")))


def _order() -> Column:
    """Order of corrections: by time, then by id."""
    return F.struct("corrected_at", "correction_id")


def latest_correction_per_trip(corrections: DataFrame) -> DataFrame:
    """The newest correction of each trip (ties by larger correction id), values as delivered.

    Identical repeated deliveries cannot change a maximum, so no separate
    dedup pass is needed.
    """
    norm = normalize_corrections(corrections)
    row = F.struct("correction_id", "op", "fare_amount", "tip_amount", "payment_type", "corrected_at")
    latest = norm.groupBy("trip_id").agg(F.max_by(row, _order()).alias("c"))
    return latest.select(
        "trip_id", "c.correction_id", "c.op", "c.fare_amount", "c.tip_amount",
        "c.payment_type", "c.corrected_at",
    )


def correction_effects(corrections: DataFrame) -> DataFrame:
    """Per trip: whether any delete arrived, and each field's value from its last update.

    A field takes the value of the last 'U' correction (by time, then id)
    where that field is not NULL; NULL means unchanged.
    """
    norm = normalize_corrections(corrections)
    is_update = F.col("op") == "U"
    aggs = [F.max((F.col("op") == "D").cast("int")).alias("_deleted")]
    for field in CORRECTED_FIELDS:
        order = F.when(is_update & F.col(field).isNotNull(), _order())
        aggs.append(F.max_by(F.col(field), order).alias(f"_new_{field}"))
    return norm.groupBy(F.col("trip_id").alias("_trip")).agg(*aggs)


def merge_trip_corrections(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to trip rows: deletes remove a trip, updates set fields.

    Corrections of trips absent from ``trips`` have no effect.  The merge is
    idempotent: applying the same feed again changes nothing.
    """
    effects = correction_effects(corrections)
    joined = trips.join(effects, F.col("trip_id") == F.col("_trip"), "left")
    kept = joined.where(F.coalesce(F.col("_deleted"), F.lit(0)) == 0)
    updated = kept.withColumns({
        f: F.coalesce(F.col(f"_new_{f}"), F.col(f)).cast(trips.schema[f].dataType)
        for f in CORRECTED_FIELDS
    })
    return updated.select(*trips.columns)


def orphan_corrections(corrections: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct corrections whose trip id appears in no trip row."""
    known = trips.select(F.col("trip_id").alias("_trip")).distinct()
    rows = corrections.select("correction_id", "trip_id", "op", "corrected_at").distinct()
    return rows.join(known, F.col("trip_id") == F.col("_trip"), "left_anti")


def number_within_groups(
    df: DataFrame, group: str, order: list[str], next_of: str, slice_of: Column,
    number_name: str = "version", next_name: str = "next_value",
) -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order``, with the next row's ``next_of``.

    Equivalent to ``row_number()`` and ``lead()`` over ``Window.partitionBy(group)``,
    but a hot group is not sorted by one task: its rows are numbered within
    slices, and the slices' offsets and successors come from a small aggregate.
    ``slice_of`` must never fall as ``order`` rises, such as the date of a time;
    being a value of the row, it is the same wherever it is computed.
    """
    sliced = df.withColumn("_slice", slice_of)
    local_w = Window.partitionBy(group, "_slice").orderBy(*order)
    local = sliced.withColumn("_local", F.row_number().over(local_w)).withColumn(
        "_local_next", F.lead(next_of).over(local_w)
    )
    slices = sliced.groupBy(group, "_slice").agg(
        F.count(F.lit(1)).alias("_rows"), F.min_by(F.col(next_of), F.struct(*order)).alias("_first")
    )
    sw = Window.partitionBy(group).orderBy("_slice")
    offsets = slices.select(
        F.col(group).alias("_g"), F.col("_slice").alias("_s"),
        (F.sum("_rows").over(sw) - F.col("_rows")).alias("_offset"),
        F.lead("_first").over(sw).alias("_slice_next"),
    )
    joined = local.join(
        offsets, F.col(group).eqNullSafe(F.col("_g")) & F.col("_slice").eqNullSafe(F.col("_s")), "inner"
    )
    return joined.withColumn(number_name, (F.col("_local") + F.col("_offset")).cast("int")).withColumn(
        next_name, F.coalesce(F.col("_local_next"), F.col("_slice_next"))
    ).drop("_slice", "_local", "_local_next", "_g", "_s", "_offset", "_slice_next")


def trip_fare_history(corrections: DataFrame) -> DataFrame:
    """Validity intervals of each trip's corrected fare, one version per fare-setting update."""
    norm = normalize_corrections(corrections).select(
        "trip_id", "correction_id", "op", "fare_amount", "corrected_at"
    ).distinct()
    versions = norm.where((F.col("op") == "U") & F.col("fare_amount").isNotNull())
    numbered = number_within_groups(
        versions, "trip_id", ["corrected_at", "correction_id"], "corrected_at",
        F.to_date("corrected_at"), number_name="version", next_name="valid_to",
    )
    return numbered.select(
        "trip_id", "version", "correction_id", "fare_amount",
        F.col("corrected_at").alias("valid_from"), "valid_to",
    )
