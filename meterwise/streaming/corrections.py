"""Streaming upsert of the corrections feed into the deduplicated trips table.

The table is merged on read.  A micro-batch reduces its corrections per trip
(map-side combined) and stores only those effects, in a folder of its own, so a
small batch costs little however large the table is.  Readers join the trips with
the effects stored since the last merged copy; now and then the stream writes a
new merged copy.

Each field keeps the (time, id) order of the correction that set it.  The value
with the larger order wins and any delete drops the trip, so the result does not
depend on how the feed is batched, on repeated deliveries, or on a batch being run
again after a stop.  Every folder appears in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterwise.operators.corrections import CORRECTED_FIELDS, normalize_corrections
from meterwise.sources.folders import folder_numbers, folders_like, make_folder, write_once

#: Stored batches after which the stream writes a new merged copy of the trips.
BATCHES_PER_MERGE = 500


def _order():
    return F.struct("corrected_at", "correction_id")


def create_trips_table(trips: DataFrame, path: str) -> None:
    """Write the starting trips table, no field corrected yet; a table already at ``path`` is kept."""
    none = F.lit(None).cast("struct<corrected_at:timestamp,correction_id:bigint>")
    write_once(trips.withColumns({f"_at_{f}": none for f in CORRECTED_FIELDS}), f"{path}/merged=0")


def batch_effects(corrections: DataFrame) -> DataFrame:
    """Per trip of the batch: delete flag and, per field, the latest update's value and order."""
    norm = normalize_corrections(corrections)
    is_update = F.col("op") == "U"
    aggs = [F.max((F.col("op") == "D").cast("int")).alias("_deleted")]
    for f in CORRECTED_FIELDS:
        order = F.when(is_update & F.col(f).isNotNull(), _order())
        aggs.append(F.max_by(F.struct(F.col(f).alias("v"), order.alias("o")), order).alias(f"_new_{f}"))
    return norm.groupBy(F.col("trip_id").alias("_trip")).agg(*aggs)


def combined_effects(stored: DataFrame) -> DataFrame:
    """The effects of several batches as those of one; the order and repeats of batches do not matter."""
    newest = [F.max_by(f"_new_{f}", F.col(f"_new_{f}")["o"]).alias(f"_new_{f}") for f in CORRECTED_FIELDS]
    return stored.groupBy("_trip").agg(F.max("_deleted").alias("_deleted"), *newest)


def upsert_corrections(path: str, corrections: DataFrame, batch_id: int) -> None:
    """Store one batch of corrections with the trips table; a batch already stored is left alone."""
    write_once(batch_effects(corrections), f"{path}/_effects/batch_id={batch_id}")


def _pending(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """The number of the newest merged copy, and the batches that it does not hold."""
    merged = folder_numbers(spark, path, "merged")[-1]
    return merged, [b for b in folder_numbers(spark, f"{path}/_effects", "batch_id") if b >= merged]


def next_batch(spark: SparkSession, path: str) -> int:
    """The number of the next batch to store."""
    merged, batches = _pending(spark, path)
    return batches[-1] + 1 if batches else merged


def stream_batch(spark: SparkSession, path: str, stream: str, batch_id: int) -> int:
    """The number under which the table stores a stream's batch; the same if the batch is run again.

    Streams count their batches from 0, each for itself, and other jobs store
    batches too, so the number is noted beside the table before the batch is stored.
    """
    noted = folder_numbers(spark, f"{path}/_streams/{stream}", f"batch_{batch_id}")
    if noted:
        return noted[0]
    taken = [int(f.rsplit("=", 1)[1]) for f in folders_like(spark, f"{path}/_streams", "*/batch_*=*")]
    number = max([next_batch(spark, path), *(n + 1 for n in taken)])
    make_folder(spark, f"{path}/_streams/{stream}/batch_{batch_id}={number}")
    return number


def _current(spark: SparkSession, path: str) -> DataFrame:
    merged, batches = _pending(spark, path)
    trips = spark.read.parquet(f"{path}/merged={merged}")
    if not batches:
        return trips
    stored = spark.read.parquet(*[f"{path}/_effects/batch_id={b}" for b in batches])
    joined = trips.join(combined_effects(stored), F.col("trip_id") == F.col("_trip"), "left")
    cols = {}
    for f in CORRECTED_FIELDS:
        new, at = F.col(f"_new_{f}"), F.col(f"_at_{f}")
        take = new["o"].isNotNull() & (at.isNull() | (new["o"] > at))
        cols[f] = F.when(take, new["v"].cast(trips.schema[f].dataType)).otherwise(F.col(f))
        cols[f"_at_{f}"] = F.when(take, new["o"]).otherwise(at)
    return joined.where(F.coalesce("_deleted", F.lit(0)) == 0).withColumns(cols).select(*trips.columns)


def merge_stored_corrections(spark: SparkSession, path: str) -> None:
    """Write a new merged copy of the trips, so that readers need not join the batches stored so far."""
    merged, batches = _pending(spark, path)
    # a batch that was noted but not stored yet keeps its number: later ones are joined again, which changes nothing
    whole = next(n for n in range(merged, merged + len(batches) + 1) if n not in batches)
    if whole > merged:
        write_once(_current(spark, path), f"{path}/merged={whole}")


def start_corrections_upsert_stream(
    spark: SparkSession, source_path: str, schema: StructType, table_path: str,
    checkpoint_path: str, max_files_per_trigger: int = 1, available_now: bool = True,
    interval: str = "1 minute", batches_per_merge: int = BATCHES_PER_MERGE,
) -> StreamingQuery:
    """Apply correction files landing in ``source_path`` to the trips table at ``table_path``."""
    feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        source_path
    )

    stream = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_path).hex

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_corrections(table_path, batch, stream_batch(spark, table_path, stream, batch_id))
        if len(_pending(spark, table_path)[1]) >= batches_per_merge:
            merge_stored_corrections(spark, table_path)

    writer = feed.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_trips_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The trips with all stored corrections applied, without bookkeeping columns."""
    return _current(spark, path).select(*columns)
