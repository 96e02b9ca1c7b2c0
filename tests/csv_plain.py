"""A plain-Python reading of landed CSV lines, used to check the Spark operators."""

from __future__ import annotations

STANDARD = (
    "trip_id", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "pickup_longitude", "pickup_latitude", "RatecodeID", "store_and_fwd_flag",
    "dropoff_longitude", "dropoff_latitude", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
)


def split(line: str) -> list:
    """Split on commas outside double quotes, then unquote each field."""
    raw, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            raw.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    raw.append("".join(cur))
    out = []
    for t in raw:
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            out.append(t[1:-1].replace('""', '"'))
        elif t == "":
            out.append(None)
        else:
            out.append(t)
    return out


def clean(line_no: int, line: str) -> tuple[str, bool]:
    text = line.rstrip("\r")
    bom = line_no == 1 and line.startswith("\ufeff")
    if bom:
        text = text[1:]
    return text, bom


def files(rows) -> dict:
    """file_name -> sorted [(line_no, line, landed_at)]."""
    out: dict = {}
    for r in rows:
        out.setdefault(r["file_name"], []).append((r["line_no"], r["line"], r["landed_at"]))
    for v in out.values():
        v.sort()
    return out


def header_check(header: list) -> tuple[list, list, bool, bool]:
    missing = [c for c in STANDARD if c not in header]
    extra = [c for c in header if c not in STANDARD]
    present = [c for c in header if c in STANDARD]
    ordered = [c for c in STANDARD if c in header]
    order_ok = present == ordered
    return missing, extra, order_ok, (not missing and order_ok)
