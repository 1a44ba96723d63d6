"""Reshaping: wide to long, renames, constant tags, null fills, measure stacking."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                   name_col: str = "measure_name", value_col: str = "measure_value",
                   order_col: str | None = "measure_order") -> DataFrame:
    """Measures as name/value pairs: one row per input row and measure, values as double.

    ``order_col`` numbers the measures from 1 in the order given, for display.
    Columns not listed in ``keys`` or ``measures`` (e.g. a hidden position used
    for sorting) may still be passed in ``keys``.
    """
    cast = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])
    long = cast.unpivot(list(keys), list(measures), name_col, value_col)
    if order_col:
        order = F.array_position(F.array(*[F.lit(m) for m in measures]), F.col(name_col)).cast("int")
        long = long.withColumn(order_col, order)
    return long


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stacks frames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, list(frames))


def explode_packed(df: DataFrame, keep: Sequence[str | Column], days: Sequence[dt.date],
                   dates: Iterable[dt.date] | None = None, values: str = "vals") -> DataFrame:
    """Long rows out of a packed series: ``keep`` columns plus date, var and both changes.

    ``values`` is an array of the row's values on ``days`` (in day order). The
    change on a day is its value minus the previous element's (``new_cases_t0``),
    and the change one element earlier (``new_cases_t1``); either is 0 where
    undefined. ``dates`` keeps only some days; the array must then hold the two
    days before each of them.
    """
    zero = F.lit(0).cast("bigint")
    days = list(days)
    # Plain columns over the exploded positions compile; functions over whole arrays would be interpreted for each value.
    long = df.select(*keep, F.col(values).alias("_values"), F.posexplode(values).alias("_at", "var"))
    at = F.col("_at")
    if days and all((b - a).days == 1 for a, b in zip(days, days[1:])):
        date = F.date_add(F.lit(days[0]), at)  # consecutive days need no lookup
    else:
        date = F.get(F.expr(date_array_sql(days)), at)
    before, earlier = F.get("_values", at - 1), F.get("_values", at - 2)
    if dates is not None:
        wanted = set(dates)
        long = long.where(at.isin([i for i, d in enumerate(days) if d in wanted]))
    return long.select(*long.columns[:-3], date.alias("date"), "var", F.coalesce(F.col("var") - before, zero).alias("new_cases_t0"),
                       F.coalesce(before - earlier, zero).alias("new_cases_t1"))


def date_array_sql(days: Sequence[dt.date]) -> str:
    """SQL for a literal array of dates (one expression however many days)."""
    if not days:
        return "CAST(array() AS array<date>)"
    return "array(" + ", ".join(f"DATE'{d.isoformat()}'" for d in days) + ")"
