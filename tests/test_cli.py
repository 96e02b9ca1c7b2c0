"""The command line runs a query runner and lists the runners."""

from meterwise.__main__ import _runners, main


def test_list_and_query(spark, small_dir, workdir, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "daily_trip_summary:" in listed and "process_trips_exact:" in listed
    assert "fare_cutoff_exact" in _runners()
    assert main(["query", "fare_histogram", "--tables", small_dir, "--out", f"{workdir}/hist"]) == 0
    out = spark.read.parquet(f"{workdir}/hist")
    assert out.columns == ["bucket_low", "trips"] and out.count() > 0
