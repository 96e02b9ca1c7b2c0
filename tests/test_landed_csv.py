"""Landed CSV operators checked against a plain-Python reading of the same lines."""

import re

import pyarrow.parquet as pq
import pytest
from meterwise.plans import jobs
from tests import csv_plain as ref


@pytest.fixture(scope="module")
def lines(medium_dir):
    return pq.read_table(f"{medium_dir}/trip_csv_lines.parquet").to_pylist()


def test_land_raw_csv_round_trip(spark, medium_dir, lines):
    expected = []
    for name, rows in ref.files(lines).items():
        for line_no, line, _ in rows:
            text, _ = ref.clean(line_no, line)
            if line_no > 1 and text != "":
                expected.append((name, line_no, ref.split(text)))
    got = [(r["file_name"], r["line_no"], list(r["fields"]))
           for r in jobs.land_raw_csv(spark, medium_dir).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_csv_header_check(spark, medium_dir, lines):
    expected = {}
    for name, rows in ref.files(lines).items():
        text, bom = ref.clean(1, rows[0][1])
        missing, extra, order_ok, accepted = ref.header_check(ref.split(text))
        expected[name] = (bom, missing, extra, order_ok, accepted)
    got = {r["file_name"]: (r["has_bom"], list(r["missing_columns"]), list(r["extra_columns"]),
                            r["order_ok"], r["accepted"])
           for r in jobs.csv_header_check(spark, medium_dir).collect()}
    assert got == expected
    assert any(not v[4] for v in expected.values()), "the sample should hold a rejected file"


def test_landed_file_inventory(spark, medium_dir, lines):
    expected = {}
    for name, rows in ref.files(lines).items():
        width = len(ref.split(ref.clean(1, rows[0][1])[0]))
        blank = records = short = long_ = repeated = 0
        seen = set()
        for line_no, line, _ in rows:
            text, _ = ref.clean(line_no, line)
            if text == "":
                blank += 1
                continue
            if line_no == 1:
                continue
            records += 1
            n = len(ref.split(text))
            short += n < width
            long_ += n > width
            repeated += text in seen
            seen.add(text)
        expected[name] = (len(rows), blank, records, short, long_, repeated)
    got = {r["file_name"]: (r["lines"], r["blank_lines"], r["records"], r["short_records"],
                            r["long_records"], r["repeated_records"])
           for r in jobs.landed_file_inventory(spark, medium_dir).collect()}
    assert got == expected


def _number(text):
    if text is None:
        return None
    t = text.strip()
    if re.fullmatch(r"[+-]?(NaN|nan)", t):
        return float("nan")
    try:
        return float(t)
    except ValueError:
        return None


def _whole(text):
    if text is None:
        return None
    t = text.strip()
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -2**63 <= v < 2**63 else None
    x = _number(t)
    if x is None or x != x or abs(x) == float("inf"):
        return None
    return int(x)


def test_parse_csv_records(spark, medium_dir, lines):
    import math

    ints = {"trip_id", "VendorID", "passenger_count", "RatecodeID", "payment_type"}
    texts = {"tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag"}
    expected = {}
    for name, rows in ref.files(lines).items():
        header = ref.split(ref.clean(1, rows[0][1])[0])
        for line_no, line, _ in rows[1:]:
            text, _ = ref.clean(line_no, line)
            if text == "":
                continue
            fields = ref.split(text)
            rec = []
            for col in ref.STANDARD:
                v = fields[header.index(col)] if col in header and header.index(col) < len(fields) else None
                if col in ints:
                    rec.append(_whole(v))
                elif col in texts:
                    rec.append(v.strip() or None if v is not None else None)
                else:
                    rec.append(_number(v))
            expected[(name, line_no)] = rec
    got = {(r["file_name"], r["line_no"]): [r[c] for c in ref.STANDARD]
           for r in jobs.parse_csv_records(spark, medium_dir).collect()}
    assert got.keys() == expected.keys()

    def same(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return (math.isnan(a) and math.isnan(b)) or a == b
        return a == b

    for k, v in expected.items():
        assert all(same(a, b) for a, b in zip(got[k], v)), (k, got[k], v)


def test_infer_csv_schema(spark, medium_dir, lines):
    ts = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")
    values: dict = {}
    names: dict = {}
    for name, rows in ref.files(lines).items():
        header = ref.split(ref.clean(1, rows[0][1])[0])
        if not ref.header_check(header)[3]:
            continue
        for i, h in enumerate(header):
            names.setdefault(i + 1, h)
        for line_no, line, _ in rows[1:]:
            text, _ = ref.clean(line_no, line)
            if text == "":
                continue
            for i, v in enumerate(ref.split(text)):
                if v is not None:
                    values.setdefault(i + 1, []).append(v.strip())

    def kind(vals):
        if not vals:
            return "string"
        if all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**31 <= int(v) < 2**31 for v in vals):
            return "int"
        if all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in vals):
            return "bigint"
        if all(_number(v) is not None for v in vals):
            return "double"
        if all(ts.fullmatch(v) for v in vals):
            return "timestamp"
        return "string"

    expected = [(p, names[p], kind(values.get(p, []))) for p in sorted(names)]
    got = sorted((r["position"], r["column_name"], r["data_type"])
                 for r in jobs.infer_csv_schema(spark, medium_dir).collect())
    assert got == expected
