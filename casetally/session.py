"""Spark session settings and the shared folder for stored tables.

Stored tables, stream checkpoints and lineage cuts live under the shared folder
that the cluster names in ``spark.checkpoint.dir``. Only a local session may fall
back to a fresh private folder when the setting is missing.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}

# Settings every job relies on: UTC day boundaries, adaptive execution with
# runtime broadcast choice, partition coalescing and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "casetally") -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset, a local session gets a
    fresh private folder; a cluster session must have it set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return str(path).rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):  # local-cluster has executors of its own
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app_id] = tempfile.mkdtemp(prefix="casetally-")
    return _LOCAL_FALLBACK[app_id]
