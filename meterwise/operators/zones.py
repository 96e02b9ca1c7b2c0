"""Zone lookups: joins of trips to the zone table and point-in-box assignment.

The zone table is a small dimension.  It is broadcast only after its size is
checked (``broadcast_if_small``); beyond the limit the join falls back to a
shuffle join.  Trip-side aggregates are computed before the join wherever the
result is per zone, so trips are never shuffled just to meet the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension (rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000
# Side of the grid cells that index zone boxes, in degrees.
CELL_DEGREES = 0.01


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def zones_with_box(zones: DataFrame) -> DataFrame:
    """Zones whose bounding box is fully known."""
    box = ["min_latitude", "max_latitude", "min_longitude", "max_longitude"]
    cond = None
    for c in box:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return zones.where(cond)


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("bigint")


def zone_cell_index(zones: DataFrame, size: float = CELL_DEGREES) -> DataFrame:
    """One row per grid cell that some zone box touches.

    Each row holds the zones touching that cell, ordered by box area then
    zone id, so the first one containing a point is the smallest box.  Edges
    are included: a box reaching a cell boundary also indexes the next cell.
    """
    boxes = zones_with_box(zones).select(
        "zone_id", "min_latitude", "max_latitude", "min_longitude", "max_longitude",
        ((F.col("max_latitude") - F.col("min_latitude"))
         * (F.col("max_longitude") - F.col("min_longitude"))).alias("area"),
    )
    cells = boxes.withColumn(
        "lat_cell", F.explode(F.sequence(_cell(F.col("min_latitude"), size),
                                         _cell(F.col("max_latitude"), size)))
    ).withColumn(
        "lon_cell", F.explode(F.sequence(_cell(F.col("min_longitude"), size),
                                         _cell(F.col("max_longitude"), size)))
    )
    return cells.groupBy("lat_cell", "lon_cell").agg(
        F.array_sort(F.collect_list(F.struct(
            "area", "zone_id", "min_latitude", "max_latitude", "min_longitude", "max_longitude"
        ))).alias("candidates")
    )


def assign_zone_by_point(
    df: DataFrame, zones: DataFrame, lat: str, lon: str, name: str = "zone_id",
    size: float = CELL_DEGREES,
) -> DataFrame:
    """Add ``name``: the smallest-area zone whose box contains (lat, lon), ties by zone id.

    A range join done as an equi-join on grid cells: trips look up their own
    cell in the (size-checked, broadcast) cell index and test only the few
    boxes listed there.  NULL coordinates or no containing box give NULL.
    """
    index = broadcast_if_small(zone_cell_index(zones, size))
    keyed = df.withColumns({"_lat_cell": _cell(F.col(lat), size), "_lon_cell": _cell(F.col(lon), size)})
    joined = keyed.join(
        index,
        (F.col("_lat_cell") == F.col("lat_cell")) & (F.col("_lon_cell") == F.col("lon_cell")),
        "left",
    )
    la, lo = F.col(lat), F.col(lon)
    hit = F.filter(
        "candidates",
        lambda z: (la >= z["min_latitude"]) & (la <= z["max_latitude"])
        & (lo >= z["min_longitude"]) & (lo <= z["max_longitude"]),
    )
    return joined.withColumn(name, F.try_element_at(hit, F.lit(1))["zone_id"]).drop(
        "_lat_cell", "_lon_cell", "lat_cell", "lon_cell", "candidates"
    )


def dropoff_zone_by_coordinates(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Each validated trip with the zone containing its drop-off point."""
    out = assign_zone_by_point(
        valid.select("trip_id", "landed_at", "dropoff_latitude", "dropoff_longitude"),
        zones, "dropoff_latitude", "dropoff_longitude", "dropoff_zone_id",
    )
    return out.select("trip_id", "landed_at", F.col("dropoff_zone_id").cast("int"))


def coordinate_zone_mismatch(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Validated trips whose drop-off point lies outside their recorded drop-off zone's box."""
    boxes = broadcast_if_small(zones_with_box(zones).select(
        F.col("zone_id").cast("bigint").alias("_zone"),
        "min_latitude", "max_latitude", "min_longitude", "max_longitude",
    ))
    la, lo = F.col("dropoff_latitude"), F.col("dropoff_longitude")
    rows = valid.where(la.isNotNull() & lo.isNotNull() & ~((la == 0.0) & (lo == 0.0)))
    joined = rows.join(boxes, F.col("DOLocationID") == F.col("_zone"), "inner")
    inside = la.between(F.col("min_latitude"), F.col("max_latitude")) & lo.between(
        F.col("min_longitude"), F.col("max_longitude")
    )
    return joined.where(~inside).select(
        "trip_id", "landed_at", "DOLocationID", "dropoff_latitude", "dropoff_longitude"
    )


def _fare() -> Column:
    return F.col("fare_amount").cast("double")


def zone_revenue_ranking(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup zones with trips and revenue, ranked by revenue within their borough."""
    per_zone = valid.where(~F.isnan("fare_amount") & F.col("PULocationID").isNotNull()).groupBy(
        "PULocationID"
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum(_fare()).alias("fare_sum"))
    dim = zones.select("zone_id", "borough", "zone_name")
    joined = per_zone.join(dim, F.col("PULocationID") == F.col("zone_id"), "inner")
    w = Window.partitionBy("borough").orderBy(F.col("fare_sum").desc())
    return joined.select(
        "zone_id", "borough", "zone_name", "trips", "fare_sum",
        F.rank().over(w).cast("int").alias("borough_rank"),
    )


def zone_pair_flows(valid: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, mean fare and mean duration per zone pair."""
    fare = _fare()
    dur = (F.unix_timestamp("dropoff_datetime") - F.unix_timestamp("pickup_datetime")) / 60
    rows = valid.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return rows.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.when(~F.isnan(fare), fare)).alias("avg_fare"),
        F.avg(dur).alias("avg_duration_minutes"),
    )


def top_zone_pairs_per_borough(flows: DataFrame, zones: DataFrame, top: int = 5) -> DataFrame:
    """The busiest ``top`` zone pairs of each pickup borough."""
    dim = zones.select(F.col("zone_id").cast("bigint").alias("_zone"), "borough")
    joined = flows.join(dim, F.col("PULocationID") == F.col("_zone"), "inner")
    w = Window.partitionBy("borough").orderBy(
        F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()
    )
    return joined.withColumn("pair_rank", F.row_number().over(w).cast("int")).where(
        F.col("pair_rank") <= top
    ).select("borough", "pair_rank", "PULocationID", "DOLocationID", "trips")


def borough_monthly_revenue(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup borough and pickup month."""
    rows = valid.where(F.col("pickup_datetime").isNotNull() & ~F.isnan("fare_amount"))
    per_zone = rows.groupBy(
        "PULocationID", F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum(_fare()).alias("fare_sum"))
    dim = zones.select(F.col("zone_id").cast("bigint").alias("_zone"), "borough")
    joined = per_zone.join(dim, F.col("PULocationID") == F.col("_zone"), "inner")
    return joined.groupBy("borough", "pickup_month").agg(
        F.sum("trips").cast("bigint").alias("trips"), F.sum("fare_sum").alias("fare_sum")
    )


def pickup_zone_by_coordinates(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Each validated trip's pickup point assigned to a zone box, next to the recorded zone.

    ``zone_agrees`` is true when the box zone equals PULocationID, false when
    they differ and NULL when either is unknown, which measures how often the
    two devices that report pickups disagree.
    """
    out = assign_zone_by_point(
        valid.select("trip_id", "landed_at", "PULocationID", "pickup_latitude", "pickup_longitude"),
        zones, "pickup_latitude", "pickup_longitude", "pickup_zone_id",
    )
    return out.select(
        "trip_id", "landed_at", "PULocationID", F.col("pickup_zone_id").cast("int"),
        (F.col("pickup_zone_id") == F.col("PULocationID")).alias("zone_agrees"),
    )
