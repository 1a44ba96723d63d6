"""Upkeep of a stored days_since when wide rows or days are added, revised or removed.

The store holds the country totals with their offsets, and a mark for every country, metric and month: the number
of wide rows behind it and a sum of their hashes. An update computes the marks anew, which needs one hash for each wide
row and month. Only months that changed somewhere are read again, and only countries that changed are summed and
numbered again; all others are copied. Totals and marks become current together, so a run that
stops part way changes nothing, and the next one starts from the last complete state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.operators.reshape import union_all
from casetally.operators.series import periods_since_threshold
from casetally.plans.derived import country_day_totals
from casetally.plans.incremental import array_null_mask, null_safe_hash
from casetally.schemas import DAYS_SINCE
from casetally.sources.counters import CounterTable
from casetally.sources.store import SnapshotTable, write_text

MARKED = ["country", "var_name", "month"]


def marks(tables: Sequence[CounterTable]) -> DataFrame:
    """Rows and a sum of hashes for each country, metric and month of the wide tables."""
    parts = []
    for t in tables:
        packed, days = t.packed()
        spans = []
        for month in sorted({d.replace(day=1) for d in days}):
            held = [i for i, d in enumerate(days) if d.replace(day=1) == month]
            values = F.slice("vals", held[0] + 1, len(held))
            names = F.lit(",".join(str(days[i].day) for i in held))
            spans.append(F.struct(F.lit(month).alias("month"), null_safe_hash(names, values, array_null_mask(values)).alias("hash")))
        if spans:
            parts.append(packed.select("country", F.lit(t.var_name).alias("var_name"), F.inline(F.array(*spans))))
    if not parts:
        return tables[0].frame.sparkSession.createDataFrame([], "country string, var_name string, month date, n long, mark decimal(38,0)")
    return union_all(parts).groupBy(*MARKED).agg(F.count("*").alias("n"), F.sum(F.col("hash").cast("decimal(20,0)")).cast("decimal(38,0)").alias("mark"))


def _matching(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows with (left_semi) or without (left_anti) an equal key; null equals null."""
    other = keys.select(*[F.col(c).alias(f"_{c}") for c in keys.columns]).distinct()
    return df.join(other, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys.columns], how)


class DaysSinceStore:
    """days_since stored under ``path``; every update is one complete snapshot of totals and marks."""

    def __init__(self, spark: SparkSession, path: str, threshold: float = 100):
        self.spark, self.threshold = spark, threshold
        self.table = SnapshotTable(spark, path)

    def _part(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.table.current()}/{name}")

    def read(self) -> DataFrame:
        """The stored rows; none before the first update."""
        return self._part("totals").select(*DAYS_SINCE.names) if self.table.exists() else self.spark.createDataFrame([], DAYS_SINCE)

    def update(self, tables: Sequence[CounterTable]) -> bool:
        """Brings the store up to date with the wide tables; returns whether anything had changed."""
        target = self.table.new_path()
        marks(tables).write.parquet(f"{target}/marks")
        now = self.spark.read.parquet(f"{target}/marks")
        changed = now
        if self.table.exists():
            before = self._part("marks")
            changed = now.subtract(before).union(before.subtract(now))
        changed = changed.select(*MARKED).distinct().cache()
        try:
            months: dict[str, set[dt.date]] = {}  # at most one entry for each metric and calendar month
            for row in changed.select("var_name", "month").distinct().collect():
                months.setdefault(row["var_name"], set()).add(row["month"])
            if not months and self.table.exists():
                return False
            totals = self._renewed(tables, changed, months)
            touched = changed.select("country")
            offset = periods_since_threshold(["country", "var_name"], "date", "var", self.threshold, where=F.col("var_name") == "conf")
            numbered = _matching(totals, touched, "left_semi").withColumn("days_since_100", offset)
            _matching(self.read(), touched, "left_anti").unionByName(numbered).write.parquet(f"{target}/totals")
            write_text(self.spark, f"{target}/_SUCCESS", "")
        finally:
            changed.unpersist()
        return True

    def _renewed(self, tables: Sequence[CounterTable], changed: DataFrame, months: dict[str, set[dt.date]]) -> DataFrame:
        """Stored totals, with those of changed countries and months summed again from their columns."""
        fresh = []
        for t in tables:
            columns = tuple((c, d) for c, d in t.date_columns if d.replace(day=1) in months.get(t.var_name, ()))
            if columns:
                countries = changed.where(F.col("var_name") == t.var_name).select("country")
                fresh.append(replace(t, frame=_matching(t.frame, countries, "left_semi"), date_columns=columns))
        month = F.trunc("date", "month")
        kept = _matching(self.read().drop("days_since_100").withColumn("month", month), changed, "left_anti")
        if not fresh:
            return kept.drop("month")
        return kept.unionByName(_matching(country_day_totals(fresh).withColumn("month", month), changed, "left_semi")).drop("month")
