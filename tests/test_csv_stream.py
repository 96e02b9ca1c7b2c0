"""Streaming ingest of landed CSV files: small files share a batch, and each is loaded once."""

from meterwise.schema import STANDARD_CSV_COLUMNS
from meterwise.streaming.landed_files import read_ingested_records, start_csv_ingest_stream

SCHEMA = "file_name string, line_no long, line string, landed_at timestamp"


def test_small_files_share_a_batch(spark, workdir):
    for start in (0, 4):
        for i in range(start, start + 4):
            # files made up for the test
            lines = [(f"f{i}", 1, ",".join(STANDARD_CSV_COLUMNS), None), (f"f{i}", 2, f"{i},1", None)]
            spark.createDataFrame(lines, SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        query = start_csv_ingest_stream(spark, f"{workdir}/in", spark.read.parquet(f"{workdir}/in").schema,
                                        f"{workdir}/out", f"{workdir}/checkpoint")
        query.awaitTermination()
        assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    assert sorted(r.trip_id for r in read_ingested_records(spark, f"{workdir}/out").collect()) == list(range(8))
