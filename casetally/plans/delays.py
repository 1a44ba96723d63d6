"""Reports on delays: how complete test counts are after some days, and how long deaths trail confirmed cases."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from casetally.functions.scalar import safe_ratio
from casetally.operators.reshape import explode_packed, union_all
from casetally.sources.counters import CounterTable


def reporting_completeness_by_delay(records: DataFrame, days: int = 7) -> DataFrame:
    """Share of each state's daily tests that was known zero to ``days`` - 1 days after the day, by the feed's own revisions.

    ``records`` are parsed feed records with all their versions. Days less than ``days`` days before the last check are left
    out, as they may still be revised. New tests are counted from the final total of the calendar day before.
    """
    delay = F.date_diff(F.to_date("dateChecked"), "date")
    valid = records.where("date is not null and dateChecked is not null and total is not null").withColumn("delay", delay).where("delay >= 0")
    last = valid.agg(F.max(F.to_date("dateChecked"))).scalar()
    latest = lambda most: F.max(F.when(F.col("delay") <= most, F.struct("dateChecked", "total"))) if most is not None else F.max(F.struct("dateChecked", "total"))
    versions = valid.groupBy("state", "date").agg(latest(None)["total"].alias("final"), F.array(*[latest(d)["total"] for d in range(days)]).alias("known"))
    before = Window.partitionBy("state").orderBy("date")
    based = versions.withColumn("base", F.when(F.lag("date").over(before) == F.date_sub("date", 1), F.lag("final").over(before)))
    each = based.where(F.date_diff(last, "date") >= days).select("state", "base", "final", F.posexplode("known").alias("delay_days", "total"))
    sums = each.where("base is not null and total is not null").groupBy("state", "delay_days").agg(
        F.count("*").alias("days"), F.sum(F.col("total") - F.col("base")).alias("known_tests"), F.sum(F.col("final") - F.col("base")).alias("final_tests"))
    return sums.withColumn("completeness", safe_ratio("known_tests", "final_tests"))


def best_lag(cases: np.ndarray, deaths: np.ndarray, most: int) -> tuple[int | None, float | None]:
    """The lag at which deaths follow cases most closely, and their correlation; the smallest of equally good lags."""
    found = {}
    for lag in range(min(most, len(cases) - 1) + 1):
        a, b = cases[: len(cases) - lag], deaths[lag:]
        both = ~np.isnan(a) & ~np.isnan(b)
        a, b = a[both], b[both]
        if len(a) > 1 and np.ptp(a) > 0 and np.ptp(b) > 0:
            a, b = a - a.mean(), b - b.mean()
            found[lag] = float(a @ b / np.sqrt((a @ a) * (b @ b)))
    if not found:
        return None, None
    highest = max(found.values())
    return min(lag for lag, r in found.items() if r >= highest - 1e-9), highest


def death_lag_by_country(tables: Sequence[CounterTable], most: int = 42, week: int = 7) -> DataFrame:
    """By how many days deaths trail confirmed cases in each country, from weekly sums of new counts."""

    @F.pandas_udf(StructType([StructField("lag_days", IntegerType()), StructField("correlation", DoubleType())]))
    def lagged(series: pd.Series) -> pd.DataFrame:
        out = []
        for points in series:
            weekly = {}
            for metric in ("conf", "death"):
                counts = {p["date"]: p["new"] for p in points if p["var_name"] == metric}
                dates = sorted(counts)
                sums = np.cumsum([0, *(counts[d] for d in dates)])
                weekly[metric] = {d: int(sums[i] - sums[i - week]) for i, d in enumerate(dates, 1) if i >= week}
            days = sorted({*weekly["conf"], *weekly["death"]})
            span = [days[0] + pd.Timedelta(days=i).to_pytimedelta() for i in range((days[-1] - days[0]).days + 1)] if days else []
            out.append(best_lag(*[np.array([weekly[m].get(d, np.nan) for d in span], float) for m in ("conf", "death")], most))
        return pd.DataFrame(out, columns=["lag_days", "correlation"]).astype({"lag_days": "Int32"})

    sums = []
    for t in tables:
        if t.var_name in ("conf", "death"):
            packed, days = t.packed()
            long = explode_packed(packed, ["country"], days)
            sums.append(long.groupBy("country", "date").agg(F.sum("new_cases_t0").alias("new")).withColumn("var_name", F.lit(t.var_name)))
    series = union_all(sums).groupBy("country").agg(F.collect_list(F.struct("var_name", "date", "new")).alias("points"))
    countries = union_all(t.frame.select("country") for t in tables).distinct()
    found = series.select(F.col("country").alias("_of"), lagged("points").alias("best"))
    return countries.join(found, F.col("country").eqNullSafe(F.col("_of")), "left").select("country", "best.lag_days", "best.correlation")
