"""CSV files on disk read back as numbered lines, landed and run through the ETL."""

import os
import uuid

import pyarrow.parquet as pq
from meterwise.sources.csv_files import read_csv_lines
from tests import csv_plain as ref


def _write_files(lines_table, folder, skip_bom=False):
    os.makedirs(folder, exist_ok=True)
    for name, rows in ref.files(lines_table).items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line, _ in rows))
            fh.write("\n")


def test_read_csv_lines_numbers_lines(spark, small_dir, workdir):
    table = pq.read_table(f"{small_dir}/trip_csv_lines.parquet").to_pylist()
    folder = f"{workdir}/landing"
    _write_files(table, folder)
    # small splits force each file across several tasks
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_csv_lines(spark, folder).select("file_name", "line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {(r["file_name"], r["line_no"]): r["line"].lstrip("\ufeff") for r in table}
    got_map = {(r[0], r[1]): r[2].lstrip("\ufeff") for r in got}
    assert got_map == expected
