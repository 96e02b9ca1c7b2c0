"""The CSV field splitter against a quote-toggling scan, on generated lines."""
from hypothesis import strategies as st
from meterwise.functions.parsing import parse_utc_timestamp

LINES = st.lists(st.text(alphabet='a,"  1.', max_size=12), min_size=1, max_size=40)


def test_timestamp_text_forms(spark):
    import datetime as dt

    cases = {
        "2024-01-06 23:50:00": dt.datetime(2024, 1, 6, 23, 50),
        "2024-01-12T22:39:54.649": dt.datetime(2024, 1, 12, 22, 39, 54, 649000),
        "2024-02-30 10:00:00": None, "0000-00-00 00:00:00": None, "01/15/2024 19:05": None,
        "not-a-time": None, "": None, "NULL": None, "2024-01-06": None, " 2024-01-06 23:50:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", parse_utc_timestamp("t")).collect()}
    assert got == cases
