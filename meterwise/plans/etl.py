"""ETL entry points: landed CSV to a published table, partitioned and incremental publishing.

All writes go through Spark's file committers.  Tables that jobs change in place
(replaced months, appended days, merged files) switch to a new list of folders in
one step.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.config import DEFAULT_CONFIG, EXACT_CONFIG, EtlConfig
from meterwise.functions.parsing import to_int
from meterwise.operators.cleaning import cleaned_trips, require_columns, select_cast_columns
from meterwise.operators.outliers import grouped_exact_quantile
from meterwise.plans.processing import add_features, run_transform
from meterwise.schema import EMPTY_PARTITIONED_TRIPS, OUTPUT_COLUMNS
from meterwise.session import materialize, remove_scratch, scratch_location
from meterwise.sources import catalog, landed_csv
from meterwise.sources.file_lists import Part, read_list, remove_unlisted, switch_list, write_part
from meterwise.sources.folders import folder_size, folders_like

log = logging.getLogger(__name__)


@dataclass
class EtlResult:
    """The published table and the files rejected on the way."""

    table: DataFrame
    raw_table: str
    rejected_files: list[str]
    cutoff: float | None


def run_trip_etl(
    spark: SparkSession, lines: DataFrame | str, raw_path: str, database: str, processed_table: str,
    output_path: str, config: EtlConfig = DEFAULT_CONFIG, database_location: str | None = None,
) -> EtlResult:
    """Landed CSV lines to a published, cataloged Parquet table of processed trips.

    Steps: check each file's header (files with missing or reordered standard
    columns are rejected and named), land the records under ``raw_path``,
    register ``<database>.etl_<folder>`` over the accepted records, scan it,
    check the required columns, run the transform (one cutoff per run) and
    append the result to ``<database>.<processed_table>`` at ``output_path``.
    Nothing is published if any step before the write fails.  ``lines`` is
    either a table of landed lines or the folder holding the CSV files.
    """
    if isinstance(lines, str):
        from meterwise.sources.csv_files import read_csv_lines

        lines = read_csv_lines(spark, lines)
    checks = landed_csv.header_check(landed_csv.file_headers(lines)).collect()
    rejected = sorted(r["file_name"] for r in checks if not r["accepted"])
    if rejected:
        log.warning("rejected files with missing or reordered columns: %s", ", ".join(rejected))
    catalog.land_raw_csv(lines, raw_path)
    raw_name, _, _ = catalog.register_raw_table(
        spark, raw_path, database, database_location=database_location
    )
    raw = catalog.scan_catalog_table(spark, database, catalog.raw_table_name(raw_path))
    require_columns(raw)
    raw = landed_csv.typed_columns(raw)
    run = run_transform(raw, config)
    scratch = scratch_location(run.valid)
    table = catalog.publish_catalog_table(
        run.table.withColumn("VendorID", to_int("VendorID")), database, processed_table, output_path, "append",
        database_location=database_location,
    )
    # The validated rows were written for this run only; the published table is its own copy.
    remove_scratch(spark, scratch)
    return EtlResult(table=table, raw_table=raw_name, rejected_files=rejected, cutoff=run.cutoff)


def with_pickup_month(df: DataFrame) -> DataFrame:
    """Add pickup_year and pickup_month (NULL for a NULL pickup)."""
    return df.withColumns({
        "pickup_year": F.year("pickup_datetime"), "pickup_month": F.month("pickup_datetime"),
    })


PARTITION_COLUMNS = ("pickup_year", "pickup_month")


def write_partitioned_trips(processed: DataFrame, path: str) -> DataFrame:
    """Write processed trips partitioned by pickup year and month, replacing the table; return them read back."""
    _write_months(with_pickup_month(processed), path, "overwrite")
    return read_partitioned_trips(processed.sparkSession, path)


def _write_months(rows: DataFrame, folder: str, mode: str = "error") -> None:
    # rows of a month are gathered first, so that its files do not grow with the number of tasks
    rows.hint("rebalance", *PARTITION_COLUMNS).write.mode(mode).option("compression", "snappy").partitionBy(
        *PARTITION_COLUMNS
    ).parquet(folder)


def _month_parts(spark: SparkSession, path: str, version: str = "") -> list[Part]:
    """The month folders of the first write, or of a later version, each holding its (year, month)."""
    pattern = version + "/".join(f"{c}=*" for c in PARTITION_COLUMNS)
    return [Part(f, tuple(v.split("=")[1] for v in f.split("/")[-2:])) for f in folders_like(spark, path, pattern)]


def read_partitioned_trips(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned trips at ``path``, partition columns first, typed as int.

    Once a month was replaced, the table's list says which folder holds each month.
    """
    number, parts = read_list(spark, path)
    reader = spark.read.option("basePath", path)
    if not number:
        frames = [spark.read.parquet(path)]
    else:
        groups = [[p.folder for p in parts if p.folder.startswith("version=") == later] for later in (False, True)]
        frames = [reader.parquet(*[f"{path}/{f}" for f in group]) for group in groups if group]
    if not frames:
        return spark.createDataFrame([], EMPTY_PARTITIONED_TRIPS)
    tables = [df.select(*[F.col(c).cast("int") for c in PARTITION_COLUMNS], *OUTPUT_COLUMNS) for df in frames]
    return tables[0] if len(tables) == 1 else tables[0].union(tables[1])


def replace_month_partition(
    processed: DataFrame, path: str, year: int = 2024, month: int = 2
) -> DataFrame:
    """Replace the (year, month) partition at ``path`` with ``processed``'s rows of that month.

    The month is written into a new folder, and then the table's list switches to
    it in one step: readers see the old month or the new one, never neither.  Other
    months' files are not touched, and the old month's files stay for readers that
    began before.  A month without rows leaves the list.
    """
    spark = processed.sparkSession
    number, parts = read_list(spark, path)
    parts = parts if number else _month_parts(spark, path)
    version = f"version={uuid.uuid4().hex}"
    rows = with_pickup_month(processed).where((F.col("pickup_year") == year) & (F.col("pickup_month") == month))
    _write_months(rows, f"{path}/{version}")
    others = [p for p in parts if p.holds != (str(year), str(month))]
    switch_list(spark, path, number, others + _month_parts(spark, path, f"{version}/"))
    return read_partitioned_trips(spark, path)


def publish_atomically(
    df: DataFrame, database: str, table: str, base_path: str, database_location: str | None = None
) -> DataFrame:
    """Publish ``df`` as a new version folder, then point the catalog table at it.

    The table switches from the previous complete version to the new one in
    one catalog update, after the write has committed: a reader never sees
    part of a write, and a stopped run leaves the previous version in place.
    Running again with the same arguments writes a fresh version and switches.
    """
    spark = df.sparkSession
    catalog.create_database(spark, database, database_location)
    version = f"{base_path.rstrip('/')}/version={uuid.uuid4().hex}"
    df.write.mode("error").option("compression", "snappy").parquet(version)
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    else:
        spark.catalog.createTable(f"{database}.{table}", path=version, source="parquet")
    spark.catalog.refreshTable(name)
    return spark.table(name)


# ---- incremental processing by landing day -------------------------------------

def process_by_landing_day(raw: DataFrame, config: EtlConfig = EXACT_CONFIG) -> DataFrame:
    """The transform run separately for each landing day, all days in one job.

    Dedup, the exact fare cutoff and the cumulative fare are taken within each
    landing day (UTC date of ``landed_at``); the result carries ``landed_date``.
    """
    require_columns(raw)
    valid = select_cast_columns(cleaned_trips(raw, config)).withColumn(
        "landed_date", F.to_date("landed_at")
    )
    valid = materialize(valid, "valid-by-landing-day")
    cut = grouped_exact_quantile(valid, "landed_date", "fare_amount", config.fare_quantile)
    cut = materialize(cut, "landing-day-cutoffs")
    from meterwise.operators.zones import broadcast_if_small

    trimmed = valid.join(broadcast_if_small(cut), "landed_date").where(
        (F.col("fare_amount") <= F.col("cutoff").cast("float")) & ~F.isnan("fare_amount")
    ).drop("cutoff")
    feats = add_features(trimmed, config)
    day = "pickup_day_of_month"
    totals = feats.groupBy("landed_date", day).agg(F.sum(F.col("fare_amount").cast("double")).alias("s"))
    w = Window.partitionBy("landed_date").orderBy(F.col(day).asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = totals.select(
        F.col("landed_date").alias("_ld"), F.col(day).alias("_day"),
        F.sum("s").over(w).alias("cumulative_fare"),
    )
    out = feats.join(
        running,
        (F.col("landed_date") == F.col("_ld")) & F.col(day).eqNullSafe(F.col("_day")),
        "left",
    )
    return out.select("landed_date", *OUTPUT_COLUMNS)


def appended_landing_days(spark: SparkSession, path: str) -> set[str]:
    """Landing days (as YYYY-MM-DD) that the table at ``path`` has taken in."""
    return {day for part in read_list(spark, path)[1] for day in part.holds}


def read_incremental_trips(spark: SparkSession, path: str) -> DataFrame:
    """The trips appended so far, each with its landing day."""
    parts = read_list(spark, path)[1]
    if not parts:
        raise ValueError(f"no landing day has been processed at {path}")
    return spark.read.parquet(*[f"{path}/{p.folder}" for p in parts]).select("landed_date", *OUTPUT_COLUMNS)


def incremental_trip_etl(
    spark: SparkSession, raw: DataFrame, path: str, days_per_commit: int = 31,
    max_commits: int | None = None, config: EtlConfig = EXACT_CONFIG,
) -> DataFrame:
    """Append each landing day's processed batch at ``path`` exactly once, in date order.

    The table's list records which landing days each folder holds, so rows and
    progress are stored in one step.  Pending days are processed
    ``days_per_commit`` at a time; a run stopped in the middle of a commit leaves
    nothing of it, and a restart resumes with the first day not yet committed.
    ``max_commits`` limits one run.
    """
    landed = raw.select(F.to_date("landed_at").alias("d")).distinct().orderBy("d")
    done = appended_landing_days(spark, path)
    pending = [r["d"] for r in landed.collect() if str(r["d"]) not in done]
    chunks = [pending[i:i + days_per_commit] for i in range(0, len(pending), days_per_commit)]
    for chunk in chunks[:max_commits]:
        # the range reaches the file reader; the list of days then picks exactly
        span = (F.col("landed_at") >= F.lit(chunk[0])) & (F.col("landed_at") < F.lit(chunk[-1] + timedelta(days=1)))
        batch = raw.where(span & F.to_date("landed_at").isin(*chunk))
        out = process_by_landing_day(batch, config)
        scratch = scratch_location(out)
        number, parts = read_list(spark, path)
        part = write_part(out.hint("rebalance", "landed_date"), path, tuple(str(d) for d in chunk))
        switch_list(spark, path, number, [*parts, part])
        remove_scratch(spark, scratch)
    return read_incremental_trips(spark, path)


def compact_table(spark: SparkSession, path: str, target_bytes: int = 128 * 2**20) -> bool:
    """Merge the small files of a listed table, such as daily appends leave; return whether there was anything to merge.

    Afterwards the table has at most as many files as its size divided by half of
    ``target_bytes``, rounded up.  Folders whose files are large enough stay as they
    are.  Readers switch from the old files to the new ones in one step.  The old
    files stay until the next run, for readers that began before; a run deletes
    only files written by its own process.
    """
    number, parts = read_list(spark, path)
    sizes = {p: folder_size(spark, f"{path}/{p.folder}") for p in parts}
    files, size = (sum(s[i] for s in sizes.values()) for i in (0, 1))
    if files <= max(1, -(-2 * size // target_bytes)):
        remove_unlisted(spark, path, keep_lists=0)
        return False
    small = [p for p in parts if 2 * sizes[p][1] < sizes[p][0] * target_bytes]
    rows = spark.read.parquet(*[f"{path}/{p.folder}" for p in small])
    merged = max(1, sum(sizes[p][1] for p in small) // target_bytes)
    part = write_part(rows.coalesce(merged), path, tuple(sorted({day for p in small for day in p.holds})))
    switch_list(spark, path, number, [*(p for p in parts if p not in small), part])
    remove_unlisted(spark, path)
    return True
