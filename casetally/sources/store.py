"""Stored tables that are replaced as a whole.

A ``SnapshotTable`` keeps each write in its own folder,
``<path>/snapshot-<start time>-<random>``. Spark's file committer writes the
folder's ``_SUCCESS`` marker only once every task has committed, and readers
take the newest folder that has it. So a run stopped part way never exposes a
mix of old and new rows: the previous snapshot stays current until the new
one is complete, and a rerun simply writes a fresh snapshot. Older snapshots
are left in place for readers still using them; pruning them is left to the
storage's retention policy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX = "snapshot-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file through the cluster file system (overwriting)."""
    fs, hpath, jvm = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_folders(df: DataFrame, path: str, column: str, values: Iterable[str]) -> None:
    """Writes one folder for each of the ``values`` of ``column``, laid out as ``partitionBy`` does it.

    Rows are not sorted, as ``partitionBy`` would sort them. This suits tables stacked from one part
    for each value: every write then reads its own part alone. ``values`` must hold all that occur.
    """
    for value in dict.fromkeys(values):
        df.where(F.col(column) == value).drop(column).write.parquet(f"{path}/{column}={value}")
    write_text(df.sparkSession, f"{path}/_SUCCESS", "")


class SnapshotTable:
    """A Parquet table under ``path`` whose every write replaces it as a whole."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def snapshots(self) -> list[str]:
        """Committed snapshot folders, oldest first."""
        return [n for n in list_dirs(self.spark, self.path)
                if n.startswith(PREFIX) and exists(self.spark, f"{self.path}/{n}/_SUCCESS")]

    def current(self) -> str | None:
        """Path of the newest committed snapshot, or None."""
        snaps = self.snapshots()
        return f"{self.path}/{snaps[-1]}" if snaps else None

    def new_path(self) -> str:
        """Where the next snapshot goes; it counts once the folder holds ``_SUCCESS``."""
        return f"{self.path}/{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Writes ``df`` as a new snapshot and returns its path once committed."""
        target = self.new_path()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """The current snapshot, optionally with columns in a given order."""
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no committed snapshot under {self.path}")
        df = self.spark.read.parquet(cur)
        return df.select(*columns) if columns else df

    def exists(self) -> bool:
        return self.current() is not None
