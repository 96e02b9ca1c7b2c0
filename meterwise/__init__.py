"""meterwise: a Spark-native batch and streaming ETL for taxi trip records.

Raw trip rows are deduplicated, cast leniently, validated, trimmed of fare
outliers, enriched with time, distance, tip, airport and payment features and
a cumulative-fare figure, then published as a cataloged Parquet table.  Every
step is a DataFrame transform or a Column expression built from Spark's own
functions, so Catalyst and whole-stage code generation run the work.
"""

from meterwise.config import EtlConfig, DEFAULT_CONFIG

__all__ = ["EtlConfig", "DEFAULT_CONFIG"]
