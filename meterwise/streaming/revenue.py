"""Daily revenue kept current from two live feeds, trips and corrections.

What has come of both feeds is stored by batch: distinct trip records with their
fares, and deletes and updates of fares.  A batch reports what it changes on each
day: it adds its new trips as corrected so far, and for earlier trips that it
corrects, it takes back what they added and adds what they are worth now.  So it
does not matter which feed runs ahead, how rows are batched, or how often they come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterwise.operators.cleaning import cast_trip_records
from meterwise.operators.corrections import normalize_corrections
from meterwise.sources.folders import folder_numbers, write_once
from meterwise.streaming.trips import new_rows

_TRIP = "trip_id long, day int, fare double"
_CORRECTION = "trip_id long, deleted boolean, fare double, corrected_at timestamp, correction_id long"


def _trip_fares(rows: DataFrame) -> DataFrame:
    """The day and fare of distinct trip records that count if their fare is valid."""
    counts = (F.col("trip_distance") >= 0) & (F.col("passenger_count") >= 1) & F.col("pickup_datetime").isNotNull()
    return cast_trip_records(rows).where(counts).select(
        F.col("trip_id").cast("long").alias("trip_id"), F.unix_date(F.to_date("pickup_datetime")).alias("day"),
        F.col("fare_amount").cast("double").alias("fare"))


def _fare_corrections(corrections: DataFrame) -> DataFrame:
    """Deletes, and updates of the fare."""
    rows = normalize_corrections(corrections)
    deleted = F.col("op") == "D"
    return rows.where(deleted | ((F.col("op") == "U") & F.col("fare_amount").isNotNull())).select(
        F.col("trip_id").cast("long").alias("trip_id"), deleted.alias("deleted"),
        F.col("fare_amount").cast("float").cast("double").alias("fare"), "corrected_at",
        F.col("correction_id").cast("long").alias("correction_id"))


def _stored(spark: SparkSession, path: str, schema: str, batches: list[int]) -> DataFrame:
    """What these batches stored, with their ``batch_id``."""
    if not batches:
        return spark.createDataFrame([], f"{schema}, batch_id long")
    return spark.read.schema(f"{schema}, batch_id long").option("basePath", path).parquet(
        *[f"{path}/batch_id={b}" for b in batches])


def _corrected(corrections: DataFrame, batch_id: int) -> DataFrame:
    """Per trip: whether it is deleted and its newest fare, now and before this batch, and whether the batch corrects it."""
    def known(since: Column, name: str) -> list[Column]:
        order = F.when(since & ~F.col("deleted"), F.struct("corrected_at", "correction_id"))
        return [F.max(since & F.col("deleted")).alias(f"{name}_deleted"), F.max_by("fare", order).alias(f"{name}_fare")]

    return corrections.groupBy("trip_id").agg(
        *known(F.lit(True), "now"), *known(F.col("batch_id") < batch_id, "before"),
        F.max(F.col("batch_id") == batch_id).alias("changed"))


def _reported(trips: DataFrame, name: str, sign: int) -> DataFrame:
    """What trips add to each day as corrected now or before; taken back if ``sign`` is -1."""
    fare = F.coalesce(f"{name}_fare", "fare")
    counts = ~F.coalesce(f"{name}_deleted", F.lit(False)) & (fare >= 0) & ~F.isnan(fare)
    return trips.where(counts).select("day", F.lit(sign).alias("trips"), (fare * sign).alias("fare_sum"))


def start_corrected_revenue_stream(
    spark: SparkSession, trips_path: str, trips_schema: StructType, corrections_path: str,
    corrections_schema: StructType, output_path: str, checkpoint_path: str, max_files_per_trigger: int = 12,
    available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    """Follow trip and correction files as they land, and report what each batch changes per pickup date.

    A batch writes its own folders and gives the same changes when it is run again after a stop.
    """
    def feed(path: str, schema: StructType, name: str) -> DataFrame:
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
        return rows.select(F.struct(*rows.columns).alias(name))

    events = feed(trips_path, trips_schema, "trip").unionByName(
        feed(corrections_path, corrections_schema, "correction"), allowMissingColumns=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        trips_at, corrections_at = f"{output_path}/_trips", f"{output_path}/_corrections"
        rows = new_rows(batch.where("trip IS NOT NULL").select("trip.*"), batch_id, f"{output_path}/_rows")
        write_once(_trip_fares(rows), f"{trips_at}/batch_id={batch_id}")
        write_once(_fare_corrections(batch.where("correction IS NOT NULL").select("correction.*")),
                   f"{corrections_at}/batch_id={batch_id}")
        earlier = [b for b in folder_numbers(spark, trips_at, "batch_id") if b < batch_id]
        corrected = _corrected(_stored(spark, corrections_at, _CORRECTION, [*earlier, batch_id]), batch_id)
        new = _stored(spark, trips_at, _TRIP, [batch_id]).join(corrected, "trip_id", "left")
        old = _stored(spark, trips_at, _TRIP, earlier).join(corrected.where("changed"), "trip_id")
        changes = _reported(new, "now", 1).union(_reported(old, "now", 1)).union(_reported(old, "before", -1))
        changes.groupBy("day").agg(F.sum("trips").alias("trips"), F.sum("fare_sum").alias("fare_sum")).write.mode(
            "overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = events.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_corrected_revenue(spark: SparkSession, output_path: str) -> DataFrame:
    """Trips and revenue per pickup date as known now; dates whose last trip was deleted are left out."""
    totals = spark.read.parquet(output_path).groupBy("day").agg(
        F.sum("trips").alias("trips"), F.sum("fare_sum").alias("fare_sum"))
    return totals.where("trips > 0").select(F.date_from_unix_date("day").alias("pickup_date"), "trips", "fare_sum")
