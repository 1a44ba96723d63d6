"""Cumulative counts with downward corrections spread over the days before them.

A correction lowers a cumulative count at once, though the cases it takes back were counted earlier. The nearest series
that never falls and ends at the latest count puts them there, so that no day has negative new cases.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from casetally.operators.geo import locate
from casetally.operators.reshape import date_array_sql, union_all
from casetally.plans.derived import centroids_of
from casetally.sources.counters import CounterTable


def never_falling(counts: np.ndarray) -> np.ndarray:
    """The never-falling series nearest to ``counts`` (least squares) that ends at the last of them.

    Neighbours that fall are joined to their mean until none falls; what lies above the last count comes down to it.
    """
    if len(counts) < 2 or np.all(counts[1:] >= counts[:-1]):
        return counts.astype(float)
    sums, sizes = [], []
    for value in counts[:-1].tolist():
        total, size = value, 1
        while sums and sums[-1] * size > total * sizes[-1]:  # the mean before is larger
            total, size = total + sums.pop(), size + sizes.pop()
        sums.append(total)
        sizes.append(size)
    means = np.minimum(np.array(sums) / sizes, counts[-1])
    return np.append(np.repeat(means, sizes), counts[-1])


@F.pandas_udf(ArrayType(DoubleType()))
def corrected(vals: pd.Series) -> pd.Series:
    """Corrected counts of each row; a missing count takes the one before, if there is one."""
    out = []
    for row in vals:
        known = np.array([v is not None and v == v for v in row], bool)
        counts = never_falling(np.array([int(v) for v, k in zip(row, known, strict=True) if k], np.int64))
        last = np.cumsum(known) - 1
        out.append([counts[i] if i >= 0 else None for i in last.tolist()])
    return pd.Series(out)


def corrected_trend_by_area(tables: Sequence[CounterTable], lookup: DataFrame) -> DataFrame:
    """Reported and corrected counts of each area, metric and day, and the corrected new ones, which are never negative.

    Every wide row is corrected by itself, and the rows of an area are then added up.
    """
    centroids, parts = centroids_of(tables), []
    for t in tables:
        packed, days = t.packed()
        rows = locate(packed, lookup, centroids).select("country", "final_state", "vals", corrected("vals").alias("fixed"))
        change = lambda value, i: F.coalesce(value - F.get("fixed", i - 1), F.lit(0.0))
        each = rows.select("country", "final_state", F.posexplode(F.arrays_zip("vals", "fixed", F.transform("fixed", change).alias("new"))).alias("i", "day"))
        sums = each.groupBy("country", "final_state", "i").agg(
            F.sum("day.vals").cast("bigint").alias("reported"), F.round(F.sum("day.fixed"), 6).alias("corrected"), F.round(F.sum("day.new"), 6).alias("new_cases"))
        parts.append(sums.select("country", "final_state", F.lit(t.var_name).alias("var_name"), F.get(F.expr(date_array_sql(days)), F.col("i")).alias("date"),
                                 "reported", "corrected", "new_cases"))
    return union_all(parts)
