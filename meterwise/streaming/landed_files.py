"""Streaming ingest of landed CSV files into typed raw trip records.

Each source file holds the lines of one landed CSV file.  A micro-batch
takes whole files, so every file's header is in the same batch as its
records; the batch is parsed with the batch parser and written to its own
folder (``batch_id=<n>``) with overwrite, so a batch replayed after a stop
rewrites the same folder instead of adding a copy, and the checkpoint makes
a restart resume with the files not yet processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterwise.sources.landed_csv import parse_csv_records


def start_csv_ingest_stream(
    spark: SparkSession, source_path: str, schema: StructType, output_path: str,
    checkpoint_path: str, max_bytes_per_trigger: int = 256 * 2**20, available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Parse landed CSV line files as they arrive, each exactly once.

    A batch takes waiting files up to ``max_bytes_per_trigger``, and one at least, so
    many small files do not need a batch each.
    """
    lines = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
        source_path
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parse_csv_records(batch).write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_ingested_records(spark: SparkSession, output_path: str) -> DataFrame:
    """The typed records ingested so far."""
    return spark.read.parquet(output_path).drop("batch_id")
