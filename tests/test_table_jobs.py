"""Compaction, reconciliation and the demand forecast."""

import os

import pytest
from meterwise.plans import etl
from meterwise.sources.tables import read_table
from tests.test_publishing import _same


def test_stopped_compaction_changes_nothing(spark, small_dir, workdir, monkeypatch):
    raw, path = read_table(spark, small_dir, "trip_records"), f"{workdir}/t"
    rows = etl.incremental_trip_etl(spark, raw, path, days_per_commit=30, max_commits=2)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(etl, "switch_list", stop)
        with pytest.raises(KeyboardInterrupt):
            etl.compact_table(spark, path)
    assert _same(etl.read_incremental_trips(spark, path), rows)
    assert etl.compact_table(spark, path) and _same(etl.read_incremental_trips(spark, path), rows)
