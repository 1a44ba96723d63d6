"""Window operators over per-key series: changes, threshold offsets, positions, daily fill.

Every window here is partitioned by series keys whose groups are bounded by
the number of report days, so no window collects an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: Sequence[str], order: Sequence[str] | str):
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order)


def periods_since_threshold(keys: Sequence[str], order: str, value: str, threshold: float = 100,
                            where: Column | None = None) -> Column:
    """Signed offset aligning series where they reach ``threshold``.

    The 0-based position in the series minus the number of the series' rows
    below the threshold: a series that never reaches it ends at -1, and a dip
    back below moves zero past the first crossing. Null outside ``where``.
    """
    ordered = _window(keys, order)
    whole = Window.partitionBy(*keys)
    below = F.sum(F.when(F.col(value) < F.lit(threshold), 1).otherwise(0)).over(whole)
    offset = (F.row_number().over(ordered) - 1 - below).cast("bigint")
    if where is None:
        return offset
    return F.when(where, offset)


def fill_missing_days(df: DataFrame, keys: Sequence[str], date_col: str, values: Sequence[str],
                      fill=0, flag: str | None = "filled") -> DataFrame:
    """Makes each series daily from its first to its last day; added days get ``fill``.

    The calendar per key comes from ``sequence(min, max)`` over the key's
    aggregated span, then a left join on (keys, date) puts the series back.
    Keys are matched null-safe. ``flag`` marks the added rows.
    """
    span = df.groupBy(*keys).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    days = span.select(*[F.col(k).alias(f"_d_{k}") for k in keys],
                       F.explode(F.sequence("_lo", "_hi")).alias("_d_date"))
    present = df.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col(date_col).alias("_p_date"),
                        *[F.col(v).alias(f"_p_{v}") for v in values], F.lit(True).alias("_present"))
    cond = [F.col(f"_d_{k}").eqNullSafe(F.col(f"_p_{k}")) for k in keys] + [F.col("_d_date") == F.col("_p_date")]
    joined = days.join(present, cond, "left")
    missing = F.col("_present").isNull()
    out = [F.col(f"_d_{k}").alias(k) for k in keys] + [F.col("_d_date").alias(date_col)]
    for v in values:
        out.append(F.when(missing, F.lit(fill).cast(df.schema[v].dataType)).otherwise(F.col(f"_p_{v}")).alias(v))
    if flag:
        out.append(missing.alias(flag))
    return joined.select(*out)
