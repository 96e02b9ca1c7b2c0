"""Session helpers: time zone, the shared scratch folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

TIME_ZONE = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Run the session in UTC: trip times are UTC wall-clock readings."""
    if spark.conf.get("spark.sql.session.timeZone") != TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is the cluster's checkpoint directory (``spark.checkpoint.dir``), which
    every executor can reach.  A local session without one gets a fresh
    folder; a cluster session without one is a configuration error, since a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; intermediate tables "
            "must outlive any single executor"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir().rstrip("/")


# Folders this process created; only these may be removed.
_CREATED: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the scratch root."""
    path = f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _CREATED.add(path)
    return path


def mark_created(path: str) -> None:
    """Note a folder that this process wrote, so that it may remove it again."""
    _CREATED.add(path)


def remove_scratch(spark: SparkSession, paths) -> None:
    """Delete scratch folders created by this process; any other path is left alone."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        if path not in _CREATED:
            continue
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)
        _CREATED.discard(path)


def _uri_key(path: str) -> tuple[str, str]:
    parsed = urlparse(path)
    return parsed.netloc, parsed.path.rstrip("/")


def scratch_location(df: DataFrame) -> list[str]:
    """Scratch folders a frame reads from (those this process created)."""
    files = [_uri_key(f) for f in df.inputFiles()]
    found = []
    for created in _CREATED:
        host, folder = _uri_key(created)
        if any(h == host and f.startswith(folder + "/") for h, f in files):
            found.append(created)
    return found


def materialize(df: DataFrame, name: str, observe: list | None = None) -> DataFrame | tuple:
    """Write ``df`` as Parquet under the scratch root and read it back.

    This cuts the lineage at a reliable, columnar copy: later jobs that read
    the frame several times (a quantile pass, then the trim) re-read compact
    files instead of recomputing upstream shuffles, and a lost executor costs
    a re-read, not a recompute.

    With ``observe`` (aggregate Columns), those aggregates are computed while
    the rows are written, at no extra pass, and ``(frame, metrics)`` is returned.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if observe:
        from pyspark.sql import Observation

        seen = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
        df.observe(seen, *observe).write.mode("error").parquet(path)
        return spark.read.parquet(path), seen.get
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
