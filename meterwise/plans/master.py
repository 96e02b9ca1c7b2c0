"""The master table: one current record per trip from all feeds, with corrections applied.

The stored table takes in batches of records and corrections.  A batch is first
reduced to one record and one set of corrections per trip and stored as such, so a
small batch costs little.  Readers combine what is stored, and now and then a job
combines it for good.  Which record is current and which correction counts depends
on the rows alone, so neither the order of batches nor a batch given twice matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators.cleaning import cast_trip_records, filter_valid_trips
from meterwise.operators.corrections import CORRECTED_FIELDS, merge_trip_corrections
from meterwise.schema import RAW_COLUMNS
from meterwise.sources.file_lists import Part, read_list, remove_unlisted, switch_list, write_part
from meterwise.sources.landed_csv import parse_csv_records
from meterwise.streaming.corrections import batch_effects, combined_effects

MASTER_COLUMNS = ("trip_id", "feed", *RAW_COLUMNS[1:])
#: Stored batches after which they are combined for good.
BATCHES_PER_MERGE = 50


def feed_records(trips: DataFrame, lines: DataFrame) -> DataFrame:
    """The records of both feeds in one form: crawled rows, and landed CSV records with their file's landing time."""
    crawled = trips.withColumn("feed", F.lit("crawled"))
    csv = parse_csv_records(lines, with_landing=True).withColumns({
        "feed": F.lit("csv"), "PULocationID": F.lit(None).cast("bigint"), "DOLocationID": F.lit(None).cast("bigint")})
    return crawled.select(*MASTER_COLUMNS).union(csv.select(*MASTER_COLUMNS))


def current_records(records: DataFrame, keys: tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """Per trip, the record that landed last; of several, the largest, column by column.

    An aggregate that combines within each task, so a trip with very many records
    costs one row per task.
    """
    rest = [c for c in records.columns if c not in keys and c != "landed_at"]
    newest = records.groupBy(*keys).agg(F.max(F.struct("landed_at", *rest)).alias("r"))
    return newest.select(*keys, "r.*").select(*records.columns)


def current_trips(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """The master table of these records and corrections, not stored."""
    return merge_trip_corrections(current_records(records), corrections)


def _of_kind(parts: list[Part], kind: str) -> list[Part]:
    return [p for p in parts if kind in p.holds]


def merge_into_master(spark: SparkSession, path: str, records: DataFrame, corrections: DataFrame) -> None:
    """Take a batch of records (as ``feed_records`` gives them) and corrections into the master table at ``path``."""
    number, parts = read_list(spark, path)
    known = records.where(F.col("trip_id").isNotNull())
    parts = [*parts, write_part(current_records(known), path, ("records",)),
             write_part(batch_effects(corrections), path, ("corrections",))]
    switch_list(spark, path, number, parts)
    if len(_of_kind(parts, "records")) >= BATCHES_PER_MERGE:
        combine_master_batches(spark, path)


def _stored(spark: SparkSession, path: str) -> tuple[int, list[Part], DataFrame, DataFrame]:
    """The list's number, its parts, the current records and the combined corrections."""
    number, parts = read_list(spark, path)
    if not parts:
        raise ValueError(f"there is no master table at {path}")
    frames = []
    for kind, combine in (("records", current_records), ("corrections", combined_effects)):
        stored = _of_kind(parts, kind)
        rows = spark.read.parquet(*[f"{path}/{p.folder}" for p in stored])
        frames.append(combine(rows) if len(stored) > 1 else rows)
    return number, parts, *frames


def combine_master_batches(spark: SparkSession, path: str) -> None:
    """Store one record and one set of corrections per trip in place of all batches."""
    number, _, records, effects = _stored(spark, path)
    switch_list(spark, path, number, [write_part(records, path, ("records",)),
                                      write_part(effects, path, ("corrections",))])
    remove_unlisted(spark, path)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """One row per trip: its current record with corrections applied; deleted trips are left out."""
    _, _, records, effects = _stored(spark, path)
    joined = records.join(effects, F.col("trip_id") == F.col("_trip"), "left")
    kept = joined.where(F.coalesce("_deleted", F.lit(0)) == 0)
    corrected = {f: F.coalesce(F.col(f"_new_{f}")["v"].cast(records.schema[f].dataType), F.col(f))
                 for f in CORRECTED_FIELDS}
    return kept.withColumns(corrected).select(*MASTER_COLUMNS)


def valid_master_trips(master: DataFrame) -> DataFrame:
    """Master rows with working types that pass the validity rule."""
    return filter_valid_trips(cast_trip_records(master))


# ---- what was known when a month was closed -----------------------------------

#: A month closes at the start of this day of the next month.
CLOSING_DAY = 6


def _counted(trips: DataFrame) -> DataFrame:
    """Valid trips with a pickup time and a fare: (trip_id, pickup_month, fare)."""
    rows = valid_master_trips(trips).where(F.col("pickup_datetime").isNotNull() & ~F.isnan("fare_amount"))
    return rows.select("trip_id", F.trunc("pickup_datetime", "month").alias("pickup_month"),
                       F.col("fare_amount").cast("double").alias("fare"))


def month_close_restatement(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Each pickup month's trips and revenue as known when it was closed, and as known now.

    A trip's record can change its pickup month, so a trip is looked at once for
    each month that any of its records names: with the records and corrections
    that had arrived when that month closed.
    """
    month = F.trunc(F.col("pickup_datetime"), "month")
    months = cast_trip_records(records).select("trip_id", month.alias("month")).where("month IS NOT NULL").distinct()
    closing = F.date_add(F.add_months("month", 1), CLOSING_DAY - 1).cast("timestamp")
    months = months.select(F.col("trip_id").alias("_id"), F.struct("trip_id", "month").alias("_trip_month"),
                           closing.alias("_closing"))

    def known(rows: DataFrame, arrived: str) -> DataFrame:
        """The rows that had arrived at a month's closing, with the trip and the month as trip_id."""
        joined = rows.join(months, F.col("trip_id") == F.col("_id")).where(F.col(arrived) < F.col("_closing"))
        return joined.withColumn("trip_id", F.col("_trip_month")).select(*rows.columns)

    closed = _counted(current_trips(known(records, "landed_at"), known(corrections, "corrected_at")))
    closed = closed.where(F.col("trip_id.month") == F.col("pickup_month")).select(
        F.col("trip_id.trip_id").alias("trip_id"), "pickup_month", F.col("fare").alias("fare_then"))
    now = _counted(current_trips(records, corrections))
    then, today = F.col("fare_then").isNotNull(), F.col("fare").isNotNull()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return closed.join(now, ["trip_id", "pickup_month"], "full").groupBy("pickup_month").agg(
        F.count_if(then).alias("trips_at_close"), total("fare_then").alias("fare_at_close"),
        F.count_if(today).alias("trips_now"), total("fare").alias("fare_now"),
        F.count_if(today & ~then).alias("added_trips"), F.count_if(then & ~today).alias("removed_trips"),
        F.count_if(F.col("fare_then") != F.col("fare")).alias("repriced_trips"))
