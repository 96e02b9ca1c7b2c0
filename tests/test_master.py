"""The master table and the month-close report against plain Python versions, on rows made up for the test."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from meterwise.plans import master
from meterwise.plans.master import MASTER_COLUMNS
from meterwise.schema import STANDARD_CSV_COLUMNS

UTC = dt.timezone.utc
TRIPS = ("trip_id long, VendorID long, tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count long,"
         " trip_distance double, pickup_longitude double, pickup_latitude double, RatecodeID long,"
         " store_and_fwd_flag string, dropoff_longitude double, dropoff_latitude double, payment_type long,"
         " fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,"
         " improvement_surcharge double, total_amount double, PULocationID long, DOLocationID long, landed_at timestamp")
CORRECTIONS = ("correction_id long, trip_id long, op string, fare_amount double, tip_amount double,"
               " payment_type long, corrected_at timestamp, source string, note string")


def _feeds(seed):
    draw = random.Random(seed)
    day = lambda first, last: dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=draw.randrange(first, last))
    some = lambda *values: draw.choice(values)
    pickups = ("2024-01-31 23:59:59", "2024-02-01 00:00:00", "2024-01-05 10:00:00", "2024-02-28T07:00:00.5", "junk",
               None, "2019-07-01 08:00:00")

    def row():
        return (draw.randrange(12), some(1, 2, None), some(*pickups), some(*pickups), some(0, 1, 2, None),
                some(1.5, math.nan, -1.0, 3.0), None, None, 1, some("N", None, "Y"), None, None, some(1, 2),
                some(5.0, 5.0, 7.25, -3.0, None, math.nan), 0.0, 0.5, some(0.0, 1.0, None), 0.0, 0.3, 9.0)

    trips = [(*row(), some(1, 2, None), 3, day(0, 70)) for _ in range(40)]
    trips += trips[:5]
    lines, csv = [], []
    for name in ("a.csv", "b.csv"):
        landed = day(0, 70)
        lines.append((name, 1, ",".join(STANDARD_CSV_COLUMNS), landed))
        for number in range(2, 10):
            record = row()
            csv.append((*record, None, None, landed))
            lines.append((name, number, ",".join("" if v is None else str(v) for v in record), landed))
        lines.append((name, 10, "abc" + "," * 19, landed))
    corrections = [(i, draw.randrange(15), some("U", " u", "U", "U", "D" if draw.random() < 0.3 else "U"),
                    some(None, 4.0, 11.0), some(None, 2.0), some(None, 3), day(0, 90), "audit", None)
                   for i in range(25)]
    return trips, csv, lines, corrections + corrections[:3]


def _order(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float) and math.isnan(value):
        return (2, 0)
    return (1, value)


def _plain_master(trips, csv, corrections, until=None):
    before = lambda t: until is None or t < until
    records = defaultdict(list)
    for feed, rows in (("crawled", trips), ("csv", csv)):
        for r in rows:
            if before(r[-1]):
                records[r[0]].append((r[0], feed, *r[1:]))
    found = {}
    for trip_id, rows in records.items():
        row = dict(zip(MASTER_COLUMNS, max(rows, key=lambda r: (r[-1], [_order(v) for v in r])), strict=True))
        own = sorted((c[6], c[0], c) for c in set(corrections) if c[1] == trip_id and before(c[6]))
        if any(c[2].strip().upper() == "D" for *_, c in own):
            continue
        for *_, c in own:
            for field, value in (("fare_amount", c[3]), ("tip_amount", c[4]), ("payment_type", c[5])):
                row[field] = row[field] if value is None else value
        found[trip_id] = row
    return found


def _plain_counted(found):
    rows = {}
    for trip_id, r in found.items():
        fare, distance, riders = r["fare_amount"], r["trip_distance"], r["passenger_count"]
        fits = lambda v, least: v is not None and not v < least
        if fits(fare, 0) and fits(distance, 0) and fits(riders, 1) and not math.isnan(fare) \
                and r["tpep_pickup_datetime"] not in ("junk", None):
            rows[trip_id] = (r["tpep_pickup_datetime"][:7], float(np.float32(fare)))
    return rows


@pytest.fixture(scope="module", params=[1, 2, 3])
def feeds(spark, request):
    trips, csv, lines, corrections = _feeds(request.param)
    frames = (spark.createDataFrame(trips, TRIPS),
              spark.createDataFrame(lines, "file_name string, line_no long, line string, landed_at timestamp"),
              spark.createDataFrame(corrections, CORRECTIONS))
    return trips, csv, corrections, frames


def _comparable(rows):
    return sorted(str(tuple(v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v for v in r)) for r in rows)


def test_master_in_any_batches(spark, feeds, workdir, monkeypatch):
    trips, csv, corrections, (trip_rows, lines, correction_rows) = feeds
    want = _comparable(tuple(r.values()) for r in _plain_master(trips, csv, corrections).values())
    records = master.feed_records(trip_rows, lines)
    monkeypatch.setattr(master, "BATCHES_PER_MERGE", 3)
    first = records.where("xxhash64(fare_amount, landed_at) % 2 = 0")
    early = correction_rows.where("correction_id < 9")
    for some, corrected in ((first, correction_rows.limit(0)), (records.limit(0), early), (records, correction_rows),
                            (first, early)):
        master.merge_into_master(spark, f"{workdir}/m", some, corrected)
    assert _comparable(master.read_master(spark, f"{workdir}/m").collect()) == want


def test_month_close(feeds):
    trips, csv, corrections, (trip_rows, lines, correction_rows) = feeds
    now = _plain_counted(_plain_master(trips, csv, corrections))
    want = []
    for month, close in (("2019-07", dt.datetime(2019, 8, 6, tzinfo=UTC)), ("2024-01", dt.datetime(2024, 2, 6, tzinfo=UTC)),
                         ("2024-02", dt.datetime(2024, 3, 6, tzinfo=UTC))):
        then = _plain_counted(_plain_master(trips, csv, corrections, close))
        a, b = ({i: f for i, (m, f) in rows.items() if m == month} for rows in (then, now))
        if a or b:
            want.append((month, len(a), sum(a.values()), len(b), sum(b.values()), len(b.keys() - a), len(a.keys() - b),
                         sum(a[i] != b[i] for i in a.keys() & b)))
    records = master.feed_records(trip_rows, lines).where("trip_id IS NOT NULL")
    got = master.month_close_restatement(records, correction_rows).orderBy("pickup_month").collect()
    assert [(str(r[0])[:7], *r[1:]) for r in got] == want
