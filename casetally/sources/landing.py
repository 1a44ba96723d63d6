"""The landing folder: the raw inputs of one run, as the feeds deliver them.

Layout: ``counts_confirmed``, ``counts_deaths`` and ``counts_recovered`` (wide
counters), ``state_tests`` (testing feed records), ``state_names`` (code
lookup) and ``state_places`` (state map positions), each ``<name>.parquet``. Optional are
``counter_files`` (CSV files of the counters), ``feed_responses`` (answers of the testing
feed) and ``saved_selections`` (members chosen in the dashboards).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.sources.counters import CounterTable, read_counters
from casetally.sources.feed import read_feed_parquet
from casetally.sources.lookups import read_state_names, read_state_places

# Wide counter table per metric.
COUNTER_TABLES = {
    "conf": "counts_confirmed",
    "death": "counts_deaths",
    "recovered": "counts_recovered",
}


class Landing:
    """Readers for the tables of one landing folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def counters(self) -> list[CounterTable]:
        return [read_counters(self.spark, self.path(t), m) for m, t in COUNTER_TABLES.items()]

    def raw_counters(self) -> dict[str, DataFrame]:
        """The wide tables as stored, columns untouched, by metric."""
        return {m: self.spark.read.parquet(self.path(t)) for m, t in COUNTER_TABLES.items()}

    def feed(self) -> DataFrame:
        return read_feed_parquet(self.spark, self.path("state_tests"))

    def state_names(self) -> DataFrame:
        return read_state_names(self.spark, self.path("state_names"))

    def state_places(self) -> DataFrame:
        return read_state_places(self.spark, self.path("state_places"))

    def table(self, name: str) -> DataFrame:
        """A landed table as it is."""
        return self.spark.read.parquet(self.path(name))

    def selections(self, dashboard: str) -> DataFrame:
        """Saved selections of one dashboard: selection_id and member, one row per member."""
        return self.table("saved_selections").where(F.col("dashboard") == dashboard).select("selection_id", "member")
