"""Streaming trip records: cleaning with dedup against all history, and two live reports.

The cleaned stream ("silver") keeps the distinct raw rows it has seen, by landing
day.  Copies of a row share its landing time, so a batch is compared only with the
stored rows of its own landing days, however late these arrive.  The reports read
the silver output as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterwise.config import DEFAULT_CONFIG, EtlConfig
from meterwise.operators.cleaning import cast_trip_records, filter_valid_trips, require_columns
from meterwise.plans.processing import add_features
from meterwise.schema import FEATURE_COLUMNS
from meterwise.sources.folders import folder_numbers, folders_like, path_exists, write_once


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def new_rows(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The batch's distinct rows that no earlier batch holds, stored under ``path`` and read back."""
    spark = batch.sparkSession
    day = F.coalesce(F.to_date("landed_at").cast("string"), F.lit("none")).alias("landed_day")
    rows = batch.select("*", day).distinct()
    own = f"{path}/batch_id={batch_id}"
    if not path_exists(spark, own):
        earlier = _stored_days(spark, path, batch_id)
        # the days need no more than one column of the batch, and new days have no stored rows to compare with
        days = {r[0] for r in batch.select(day).distinct().collect()} if earlier else set()
        same_days = [folder for folder, stored_day in earlier if stored_day in days]
        if same_days:
            stored = spark.read.schema(rows.schema).option("basePath", path).parquet(*same_days)
            rows = rows.subtract(stored.select(*rows.columns))
        write_once(rows, own, ("landed_day",))
    return spark.read.schema(rows.schema).parquet(own).select(*batch.columns)


def _stored_days(spark: SparkSession, path: str, before: int) -> list[tuple[str, str]]:
    """The folders in which batches before this one stored rows, each with its landing day."""
    folders = [f.split("/") for f in folders_like(spark, path, "batch_id=*/landed_day=*")]
    return [(f"{path}/{batch}/{day}", day.split("=", 1)[1]) for batch, day in folders
            if int(batch.split("=", 1)[1]) < before]


def clean_trip_rows(rows: DataFrame, config: EtlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cast, validate and featurize distinct raw trip rows.

    The result keeps ``landed_at`` next to the feature columns, for reports
    that need the landing time.
    """
    valid = filter_valid_trips(cast_trip_records(rows), config)
    return add_features(valid, config).select("landed_at", *FEATURE_COLUMNS)


def start_clean_trip_stream(
    spark: SparkSession, source_path: str, schema: StructType, output_path: str,
    checkpoint_path: str, max_files_per_trigger: int = 1, available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Stream Parquet trip files landing in ``source_path`` into cleaned rows at ``output_path``.

    Files are taken oldest first.  A batch writes folders of its own, each in one
    step and only once, so every landed row appears in the output exactly once.
    """
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        source_path
    )
    require_columns(raw)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = new_rows(batch, batch_id, f"{output_path}/_rows")
        write_once(clean_trip_rows(rows), f"{output_path}/batch_id={batch_id}")

    writer = raw.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    return _trigger(writer, available_now, interval).start()


def read_clean_trips(spark: SparkSession, output_path: str) -> DataFrame:
    """The cleaned rows the stream has committed (trip_features columns)."""
    return spark.read.parquet(output_path).select(*FEATURE_COLUMNS)


# ---- live airport drop-off counts ---------------------------------------------

def airport_counts(silver: DataFrame, airports: tuple[str, ...] = ("JFK", "LGA")) -> DataFrame:
    """Trips and non-NaN fare sum per (pickup date, airport)."""
    fare = F.col("fare_amount").cast("double")
    rows = silver.where(F.col("trip_type").isin(*airports) & F.col("pickup_datetime").isNotNull())
    return rows.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "trip_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum(F.when(~F.isnan(fare), fare)), F.lit(0.0)).alias("fare_sum"),
    )


def start_airport_count_stream(
    spark: SparkSession, silver_path: str, silver_schema: StructType, output_path: str,
    checkpoint_path: str, available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    """Keep per-(date, airport) counts current as cleaned rows arrive.

    The running counts live in the query's checkpointed state; after each
    micro-batch the changed groups (update mode) are written as that batch's
    own folder, so a replayed batch rewrites the same folder.  The current
    counts are the latest row per group (``read_airport_counts``).
    """
    silver = spark.readStream.schema(silver_schema).parquet(silver_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output_path}/batch_id={batch_id}"
        )

    writer = airport_counts(silver).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(write_batch)
    return _trigger(writer, available_now, interval).start()


def read_airport_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Current counts: for each group, the row of the latest batch that updated it."""
    updates = spark.read.parquet(output_path)
    latest = updates.groupBy("pickup_date", "trip_type").agg(
        F.max_by(F.struct("trips", "fare_sum"), "batch_id").alias("c")
    )
    return latest.select("pickup_date", "trip_type", "c.trips", "c.fare_sum")


# ---- hourly revenue with late rows counted apart ------------------------------

def _deadline(hour, lateness_hours: float):
    """Landing time (microseconds) after which rows of a pickup hour are late."""
    return F.unix_micros(hour) + F.lit(int((1 + lateness_hours) * 3_600_000_000))


def start_hourly_revenue_stream(
    spark: SparkSession, silver_path: str, silver_schema: StructType, output_path: str,
    checkpoint_path: str, lateness_hours: float = 72.0, available_now: bool = True,
    interval: str = "1 minute", max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Hourly trips and revenue by pickup hour; rows landing over ``lateness_hours``
    after the hour's end are counted apart.

    Whether a row is late depends on the row alone, so each batch is summed by
    hour without state or watermark, and no row is dropped whatever the order of
    the files.  Once a row has landed after an hour's deadline, that hour is final:
    the batch then adds it to the final hours, where each hour appears once.  A
    batch writes folders of its own and replaces them when it is run again.
    """
    silver = spark.readStream.schema(silver_schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        silver_path)
    fare = F.col("fare_amount").cast("double")
    hour = F.date_trunc("hour", "pickup_datetime")
    landed = F.unix_micros("landed_at")
    counts = F.col("pickup_datetime").isNotNull() & ~F.isnan(fare)
    rows = silver.select(hour.alias("pickup_hour_start"), fare.alias("fare"), landed.alias("landed"),
                         (landed <= _deadline(hour, lateness_hours)).alias("on_time"), counts.alias("counts"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = f"{output_path}/batch_id={batch_id}"
        # rows that do not count still show how far the stream has come
        batch.groupBy(F.when(F.col("counts"), F.col("pickup_hour_start")).alias("pickup_hour_start")).agg(
            F.count_if(F.col("counts") & F.col("on_time")).alias("trips"),
            F.coalesce(F.sum(F.when(F.col("counts") & F.col("on_time"), F.col("fare"))), F.lit(0.0)).alias("fare_sum"),
            F.count_if(F.col("counts") & ~F.col("on_time")).alias("late_rows"),
            F.max("landed").alias("landed"),
        ).write.mode("overwrite").parquet(own)
        stored = [b for b in folder_numbers(spark, output_path, "batch_id") if b <= batch_id]
        sums = spark.read.option("basePath", output_path).parquet(*[f"{output_path}/batch_id={b}" for b in stored])
        reached = sums.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("landed"))), F.max("landed")).first()
        deadline = _deadline(F.col("pickup_hour_start"), lateness_hours)
        final = sums.where((deadline < F.lit(reached[1])) & (deadline >= F.lit(reached[0] or -2**62)))
        hourly_totals(final).drop("late_rows").where("trips > 0").write.mode("overwrite").parquet(
            f"{output_path}/_final/batch_id={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    return _trigger(writer, available_now, interval).start()


def hourly_totals(sums: DataFrame) -> DataFrame:
    """The sums of several batches, by pickup hour."""
    return sums.where("pickup_hour_start IS NOT NULL").groupBy("pickup_hour_start").agg(
        F.sum("trips").cast("bigint").alias("trips"), F.sum("fare_sum").alias("fare_sum"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )


def read_hourly_revenue(spark: SparkSession, output_path: str) -> DataFrame:
    """Hourly totals over all batches, open hours included: on-time trips and revenue, and late rows."""
    return hourly_totals(spark.read.parquet(output_path))


def read_final_hours(spark: SparkSession, output_path: str) -> DataFrame:
    """On-time trips and revenue of the hours that are final, each emitted once."""
    return spark.read.parquet(f"{output_path}/_final").select("pickup_hour_start", "trips", "fare_sum")
