"""Distinct locations with new cases in any span of months, from stored monthly summaries.

A summary is a mergeable sketch of the locations that one country affected in one month. Sketches
of several months join without counting a location twice, so any span is answered without the wide tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.operators.reshape import date_array_sql
from casetally.sources.counters import CounterTable

PRECISION = 14  # 2**14 registers: a standard error of 0.8 %, in at most 16 kB for each country and month


def affected_summaries(table: CounterTable) -> DataFrame:
    """One row per country and calendar month of the table, with a sketch of its affected locations (null if none).

    A location is a distinct region text, null included. It is affected in a month if a count of one of its rows rises
    above that row's count of the day before.
    """
    packed, days = table.packed()
    months = F.expr(date_array_sql([d.replace(day=1) for d in days]))
    all_months = F.expr(date_array_sql(sorted({d.replace(day=1) for d in days})))
    rises = F.transform("vals", lambda value, i: F.when(value > F.get("vals", i - 1), F.get(months, i)))
    location = F.when(F.col("region").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "region"))
    risen = packed.select("country", location.alias("location"), F.array_distinct(F.array_compact(rises)).alias("risen"))
    each = risen.select("country", "location", "risen", F.explode(all_months).alias("month"))
    affected = F.when(F.array_contains("risen", F.col("month")), F.col("location"))
    return each.groupBy("country", "month").agg(F.when(F.count(affected) > 0, F.hll_sketch_agg(affected, F.lit(PRECISION))).alias("sketch"))


def affected_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated affected locations of each country in every span of its months."""
    starts = summaries.select(F.col("country").alias("_of"), F.col("month").alias("from_month"))
    pairs = summaries.join(starts, F.col("country").eqNullSafe(F.col("_of")) & (F.col("from_month") <= F.col("month")))
    so_far = Window.partitionBy("country", "from_month").orderBy("month")
    joined = F.hll_union_agg("sketch").over(so_far)
    known = F.count("sketch").over(so_far) > 0
    return pairs.select("country", "from_month", F.col("month").alias("to_month"), F.when(known, F.hll_sketch_estimate(joined)).otherwise(0).cast("double").alias("locations"))
