"""Report operators: member filters, latest-day snapshots, cross-filter selections,
sums and ratios at a grain, drill totals, positions and top-N leaderboards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.scalar import safe_ratio


def filter_member(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))


def filter_members(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` is one of ``values`` (pushed to the scan as an IN filter)."""
    return df.where(F.col(column).isin(list(values)))


def filter_since(df: DataFrame, date_col: str, start: dt.date | str) -> DataFrame:
    """Rows on or after ``start``."""
    return df.where(F.col(date_col) >= F.lit(start).cast("date"))


def filter_range(df: DataFrame, column: str, lo, hi, closed: str = "both") -> DataFrame:
    """Rows with ``lo`` <= value <= ``hi`` (``closed``: both, right, left or neither); nulls drop out."""
    c = F.col(column)
    low = c >= F.lit(lo) if closed in ("both", "left") else c > F.lit(lo)
    high = c <= F.lit(hi) if closed in ("both", "right") else c < F.lit(hi)
    return df.where(low & high)


def latest_value(df: DataFrame, column: str) -> Column:
    """The table-wide maximum of ``column`` as a scalar subquery column."""
    return df.agg(F.max(column)).scalar()


def latest_snapshot(df: DataFrame, date_col: str = "date", latest=None) -> DataFrame:
    """Rows on the table-wide latest date.

    ``latest`` may be given when it is already known (e.g. from table metadata);
    otherwise it is an uncorrelated scalar subquery over ``df``.
    """
    if latest is None:
        return df.where(F.col(date_col) == latest_value(df, date_col))
    return df.where(F.col(date_col) == F.lit(latest))


def filter_by_selection(df: DataFrame, selection: Iterable | None, on: str | Sequence[str]) -> DataFrame:
    """Cross-filter: rows whose key (or key tuple) is in ``selection``; nulls match nulls.

    An empty or missing selection keeps every row. A single key becomes an IN
    filter that reaches the scan; key tuples become a left-semi join with the
    selection, which is a parameter list held by the caller and so small by
    construction; Spark broadcasts it when its size allows.
    """
    if selection is None:
        return df
    chosen = list(selection)
    if not chosen:
        return df
    if isinstance(on, str):
        values = [v for v in chosen if v is not None]
        cond = F.col(on).isin(values) if values else F.lit(False)
        if any(v is None for v in chosen):
            cond = cond | F.col(on).isNull()
        return df.where(cond)
    keys = list(on)
    spark = df.sparkSession
    schema = ", ".join(f"`_sel_{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    sel = spark.createDataFrame([tuple(t) for t in set(map(tuple, chosen))], schema)
    cond = [df[k].eqNullSafe(sel[f"_sel_{k}"]) for k in keys]
    return df.join(sel, cond, "left_semi")


def sum_or_null(column: str) -> Column:
    """SQL sum: null when no value is summed."""
    return F.sum(column).cast("bigint")


def ratio_of_sums(num: str, den: str) -> Column:
    """``sum(num) / sum(den)``: a ratio of sums, never a mean of ratios; null on zero or null."""
    return safe_ratio(F.sum(num), F.sum(den))


def single_value(column: str) -> Column:
    """The group's value if every row holds the same non-null one, null if none holds any, else ``*``."""
    c = F.col(column)
    return (
        F.when(F.count(c) == 0, F.lit(None).cast("string"))
        .when((F.min(c) == F.max(c)) & (F.count(c) == F.count(F.lit(1))), F.min(c))
        .otherwise(F.lit("*"))
    )


def drill_totals(df: DataFrame, levels: Sequence[str], measures: Sequence[str], by: Sequence[str] = (),
                 level_names: Sequence[str] | None = None) -> DataFrame:
    """Totals at every level of a hierarchy in one aggregation (grouping sets).

    ``by`` columns (e.g. the metric) group every level and are never rolled up.
    ``level_names`` names the levels from the grand total down to the finest;
    ``grouping()`` tells a rolled-up null from a real null key, so a null member
    of the finest level stays a group of its own.
    """
    levels = list(levels)
    names = list(level_names) if level_names else ["all"] + levels
    sets = [list(by) + levels[:i] for i in range(len(levels) + 1)]
    level = F.lit(names[-1])
    for i in range(len(levels) - 1, -1, -1):
        level = F.when(F.grouping(levels[i]) == 1, F.lit(names[i])).otherwise(level)
    return df.groupingSets(sets, *by, *levels).agg(
        level.alias("level"), *[sum_or_null(m).alias(m) for m in measures]
    )


def measure_order(measure: str, dim: str, dim_nulls_first: bool = True) -> list[Column]:
    """Order by a measure descending (nulls last), ties by the member ascending."""
    tie = F.asc_nulls_first(dim) if dim_nulls_first else F.asc_nulls_last(dim)
    return [F.desc_nulls_last(measure), tie]


def top_n(df: DataFrame, dim: str, measure: str, n: int, out: str = "position") -> DataFrame:
    """The first ``n`` members by a measure, with their 1-based positions.

    Plans as a take-ordered (a bounded top-k per task, merged on one task), so
    only ``n`` rows per task travel; positions are numbered on those ``n`` rows.
    """
    order = measure_order(measure, dim)
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], dim: str, measure: str, n: int,
                    out: str = "position") -> DataFrame:
    """The first ``n`` members of every key group, numbered from 1.

    A ranking window with a row filter, which Spark limits per group before the
    shuffle (a window group limit), so each group sends at most ``n`` rows.
    """
    w = Window.partitionBy(*keys).orderBy(*measure_order(measure, dim))
    ranked = df.withColumn(out, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(out) <= n)
