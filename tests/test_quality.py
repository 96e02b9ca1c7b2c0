"""Quality reports checked against brute-force pandas computations."""

import math
import re

import pandas as pd

from meterwise.plans import jobs

TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$")


def _readable(text) -> bool:
    if text is None or not TS.match(text):
        return False
    try:
        pd.Timestamp(text.replace("T", " "))
        return True
    except ValueError:
        return False


def test_data_quality_report(spark, small_dir):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{small_dir}/trip_records.parquet")
    got = {r["column_name"]: r for r in jobs.data_quality_report(spark, small_dir).collect()}
    assert list(got) == table.column_names
    for col in table.column_names:
        values = table.column(col).to_pylist()
        r = got[col]
        assert r["rows_total"] == len(values)
        assert r["nulls"] == sum(v is None for v in values), col
        nans = sum(1 for v in values if isinstance(v, float) and math.isnan(v))
        assert r["nans"] == nans, col
        if col.startswith("tpep_"):
            unreadable = sum(1 for v in values if v is not None and not _readable(v))
            assert r["unreadable"] == unreadable, col
        elif col in ("passenger_count", "payment_type"):
            out_of_range = sum(1 for v in values if v is not None and not -2**31 <= v < 2**31)
            assert r["unreadable"] == out_of_range, col
        else:
            assert r["unreadable"] == 0, col


def test_duplicate_trip_report(spark, small_dir):
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{small_dir}/trip_records.parquet").to_pylist()
    cols = list(rows[0].keys())

    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    by_trip: dict = {}
    for r in rows:
        by_trip.setdefault(r["trip_id"], []).append(tuple(norm(r[c]) for c in cols))
    expected = {}
    for tid, copies in by_trip.items():
        versions = set(copies)
        if len(versions) > 1:
            differing = [c for i, c in enumerate(cols) if c != "trip_id"
                         and len({v[i] for v in versions}) > 1]
            expected[tid] = (len(copies), len(versions), differing)
    got = {r["trip_id"]: (r["copies"], r["versions"], list(r["differing_columns"]))
           for r in jobs.duplicate_trip_report(spark, small_dir).collect()}
    assert got == expected
    assert expected, "the sample should hold revised copies"
