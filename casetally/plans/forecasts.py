"""Forecast reports: the confirmed trend and every area's confirmed series, 14 days ahead."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.operators.analysis import filter_member
from casetally.operators.forecast import auto_forecasts, daily_series, fit_auto, holt_forecast, holt_past_errors, holt_state
from casetally.plans.cases import confirmed_trend
from casetally.schemas import HOME

HORIZON = 14
AREA_KEYS = ["country", "final_state"]


def _actual_rows(series: DataFrame, keys) -> DataFrame:
    """The daily series back as rows: one per day from its first to its last."""
    points = series.select(*keys, "first_date", F.posexplode("ys").alias("i", "value"))
    return points.select(*keys, F.date_add("first_date", F.col("i")).alias("date"), "value")


def confirmed_forecast_fixed(clean: DataFrame, country: str = HOME, alpha: float = 0.5, beta: float = 0.25,
                             horizon: int = HORIZON) -> DataFrame:
    """Confirmed trend of ``country`` with a fixed Holt forecast and 99% bands in one table."""
    series = daily_series(confirmed_trend(clean, country), [], "date", "var")
    actual = _actual_rows(series, []).select("date", F.lit("Actual").alias("kind"), "value",
                                             F.lit(None).cast("double").alias("lower"),
                                             F.lit(None).cast("double").alias("upper"))
    est = holt_forecast(series, [], alpha, beta, horizon).select(
        "date", F.lit("Estimate").alias("kind"), F.col("estimate").alias("value"), "lower", "upper")
    return actual.unionByName(est)


def area_confirmed_series(clean: DataFrame) -> DataFrame:
    """Every area's daily confirmed series (sum of var per day, 0 where nothing is summed)."""
    conf = filter_member(clean, "var_name", "conf")
    daily = conf.groupBy(*AREA_KEYS, "date").agg(F.coalesce(F.sum("var"), F.lit(0)).alias("y"))
    return daily_series(daily, AREA_KEYS, "date", "y")


def holt_forecast_by_area(clean: DataFrame, alpha: float = 0.5, beta: float = 0.25,
                          horizon: int = HORIZON) -> DataFrame:
    """Fixed Holt forecast of every area's confirmed series, fitted in parallel."""
    return holt_forecast(area_confirmed_series(clean), AREA_KEYS, alpha, beta, horizon)


def confirmed_forecast_auto(clean: DataFrame, country: str = HOME, horizon: int = HORIZON) -> DataFrame:
    """Confirmed trend with an automatically chosen exponential-smoothing forecast and 99% bands."""
    series = daily_series(confirmed_trend(clean, country), [], "date", "var")
    actual = _actual_rows(series, []).select("date", F.lit("Actual").alias("kind"), "value",
                                             F.lit(None).cast("double").alias("lower"),
                                             F.lit(None).cast("double").alias("upper"),
                                             F.lit(None).cast("string").alias("model"))
    est = auto_forecasts(series, horizon).select(F.inline("ahead")).select(
        "date", F.lit("Estimate").alias("kind"), F.col("estimate").alias("value"), "lower", "upper", "model")
    return actual.unionByName(est)


def area_forecast_auto(clean: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Automatic forecasts of every area's confirmed series, model chosen per series."""
    return auto_forecasts(area_confirmed_series(clean), horizon).select(*AREA_KEYS, F.inline("ahead"))


def forecast_auto_accuracy(clean: DataFrame, alpha: float = 0.5, beta: float = 0.25, horizon: int = HORIZON) -> DataFrame:
    """Mean absolute error of the fixed and the automatic forecast over each area's last days.

    Both see only the days before the last ``horizon`` ones. Shorter series have nulls.
    """

    @F.pandas_udf("mae double, model string")
    def automatic(series: pd.Series) -> pd.DataFrame:
        out = []
        for ys in series:
            if len(ys) > horizon:
                fit = fit_auto(ys[:-horizon], horizon)
                out.append((float(np.mean(np.abs(fit.estimates - ys[-horizon:]))), fit.model))
            else:
                out.append((None, None))
        return pd.DataFrame(out, columns=["mae", "model"])

    series = area_confirmed_series(clean)
    long = F.size("ys") > horizon
    before = F.slice("ys", 1, F.greatest(F.size("ys") - horizon, F.lit(1)))
    fitted = series.select(*AREA_KEYS, "last_date", "ys", long.alias("long"), holt_state(before, alpha, beta).alias("s"), automatic("ys").alias("auto"))
    missed = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.lit(0.0), lambda sum, h: sum + F.abs(
        F.col("s.level") + h * F.col("s.trend") - F.get("ys", F.size("ys") - horizon + h - 1)))
    return fitted.select(*AREA_KEYS, F.when(F.col("long"), F.date_sub("last_date", horizon - 1)).alias("held_out_from"),
                         F.when(F.col("long"), F.round(missed / horizon, 6)).alias("holt_mae"), F.round("auto.mae", 6).alias("auto_mae"),
                         F.col("auto.model").alias("auto_model"))


def daily_new_forecast_by_area(clean: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """New confirmed cases of every area with their forecast; the last day, often incomplete, is forecast too.

    Actual rows end the day before the last one, and estimates begin on it. season_days is the season found in the series.
    """
    conf = filter_member(clean, "var_name", "conf")
    series = daily_series(conf.groupBy(*AREA_KEYS, "date").agg(F.sum("new_cases_t0").alias("y")), AREA_KEYS, "date", "y")
    none = F.lit(None).cast("double")
    row = lambda date, kind, value, lower, upper: F.struct(date.alias("date"), F.lit(kind).alias("kind"), value.alias("value"), lower.alias("lower"), upper.alias("upper"))
    past = F.transform(F.slice("ys", 1, F.size("ys") - 1), lambda y, i: row(F.date_add("first_date", i), "Actual", y, none, none))
    ahead = F.transform("ahead", lambda a: row(a["date"], "Estimate", a["estimate"], a["lower"], a["upper"]))
    rows = auto_forecasts(series, horizon, ignore_last=1).select(*AREA_KEYS, F.get("ahead", F.lit(0))["season_days"].alias("season_days"), F.inline(F.concat(past, ahead)))
    return rows.select(*AREA_KEYS, "date", "kind", "value", "lower", "upper", "season_days")


def holt_measured_bands_by_area(clean: DataFrame, alpha: float = 0.5, beta: float = 0.25, horizon: int = HORIZON, level: float = 0.99) -> DataFrame:
    """Fixed Holt forecast of every area, with bands as wide as its own past errors at each number of days ahead."""

    @F.pandas_udf("array<struct<estimate: double, width: double, errors: int>>")
    def measured(ys: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(ys), index=ys.index, dtype=object)
        for _, same in ys.groupby(ys.map(len)):  # series of one length are smoothed together
            estimates, widths, counts = holt_past_errors(np.stack(same.to_list()), alpha, beta, horizon, level)
            for i, e, w in zip(same.index, estimates.tolist(), widths.tolist(), strict=True):
                out.at[i] = [{"estimate": a, "width": b if n else None, "errors": n} for a, b, n in zip(e, w, counts, strict=True)]
        return out

    days = area_confirmed_series(clean).select(*AREA_KEYS, "last_date", F.posexplode(measured("ys")).alias("i", "f"))
    rounded = lambda c: F.round(c, 6)
    return days.select(*AREA_KEYS, F.date_add("last_date", F.col("i") + 1).alias("date"), rounded(F.col("f.estimate")).alias("estimate"),
                       rounded(F.col("f.estimate") - F.col("f.width")).alias("lower"), rounded(F.col("f.estimate") + F.col("f.width")).alias("upper"), "f.errors")
