"""CSV files on storage as a table of physical lines.

``read_csv_lines`` turns a folder of landed CSV files into the line table the
landing operators take: (file_name, line_no, line, landed_at).  Lines are
read by Spark's text source (files split across tasks); each line's number
within its file comes from its split's start offset and its position inside
the split, with per-split offsets taken from a small aggregate, so a large
file is numbered in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.operators.zones import broadcast_if_small


def read_csv_lines(spark: SparkSession, src: str) -> DataFrame:
    """Physical lines of every file under ``src``, numbered from 1 within each file.

    ``landed_at`` is the file's modification time.  Fails when ``src`` does not exist.
    """
    raw = spark.read.option("lineSep", "\n").text(src).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("pos"),
    )
    # Lines per (file, split); the window below runs over these few rows per file.
    splits = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first"))
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        F.col("path").alias("_p"), F.col("block").alias("_b"), "first",
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"),
    )
    numbered = raw.join(
        broadcast_if_small(offsets), (F.col("path") == F.col("_p")) & (F.col("block") == F.col("_b"))
    )
    return numbered.select(
        "file_name",
        (F.col("offset") + F.col("pos") - F.col("first") + 1).cast("bigint").alias("line_no"),
        "line", "landed_at",
    )
