"""Per-series forecasts: fixed-parameter Holt smoothing natively, automatic models in pandas.

A series is one key's daily values, at most one point per calendar day, so
gathering a series into one array is bounded by the calendar, not by the data
volume; millions of series fit in parallel across tasks.

Holt (additive trend): level starts at the first value, trend at 0; for each
later value ``y``: ``e = y - level - trend``, ``level += trend + alpha*e``,
``trend += beta*e``. The estimate ``h`` steps ahead is ``level + h*trend``;
its band is ``z * sqrt(mean(e^2) * (1 + sum_{j=1..h-1} (alpha + beta*j)^2))``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two-sided 99% normal quantile.
Z99 = 2.5758293


def daily_series(df: DataFrame, keys: Sequence[str], date_col: str, value: str) -> DataFrame:
    """One row per key with ``ys``: values of every day from the key's first to last day, 0 where missing."""
    point = F.struct(F.col(date_col).alias("day"), F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("y"))
    pts = df.groupBy(*keys).agg(
        F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"),
        F.array_sort(F.collect_list(point)).alias("_pts"))

    def since_previous(p: Column, i: Column) -> Column:
        """Zeros for the days skipped before a point, then its value."""
        skipped = F.coalesce(F.date_diff(p["day"], F.get("_pts", i - 1)["day"]) - 1, F.lit(0))
        return F.concat(F.array_repeat(F.lit(0.0), skipped), F.array(p["y"]))

    return pts.select(*keys, "first_date", "last_date", F.flatten(F.transform("_pts", since_previous)).alias("ys"))


def holt_state(ys: Column, alpha: float, beta: float) -> Column:
    """Struct of final level, trend, sum of squared errors and number of updates."""
    init = F.struct(F.element_at(ys, 1).alias("level"), F.lit(0.0).alias("trend"),
                    F.lit(0.0).alias("sse"), F.lit(0).cast("bigint").alias("n"))

    def step(acc, y):
        e = y - acc["level"] - acc["trend"]
        return F.struct(
            (acc["level"] + acc["trend"] + F.lit(alpha) * e).alias("level"),
            (acc["trend"] + F.lit(beta) * e).alias("trend"),
            (acc["sse"] + e * e).alias("sse"),
            (acc["n"] + 1).alias("n"),
        )

    rest = F.slice(ys, 2, F.greatest(F.size(ys) - 1, F.lit(0)))
    return F.aggregate(rest, init, step)


def holt_forecast(series: DataFrame, keys: Sequence[str], alpha: float = 0.5, beta: float = 0.25,
                  horizon: int = 14, z: float = Z99) -> DataFrame:
    """Estimates ``1..horizon`` days after each series' last day with ``z`` bands (null for one point)."""
    fitted = series.select(*keys, "last_date", holt_state(F.col("ys"), alpha, beta).alias("s"))
    steps = fitted.select(*keys, "last_date", "s", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    var_factor = F.aggregate(F.sequence(F.lit(1), F.col("h")), F.lit(1.0),
                             lambda acc, j: acc + F.when(j < F.col("h"), F.pow(F.lit(alpha) + F.lit(beta) * j, 2))
                             .otherwise(F.lit(0.0)))
    estimate = F.col("s.level") + F.col("h") * F.col("s.trend")
    half = F.when(F.col("s.n") > 0, F.lit(z) * F.sqrt(F.col("s.sse") / F.col("s.n") * var_factor))
    return steps.select(*keys, F.date_add("last_date", F.col("h")).alias("date"), estimate.alias("estimate"),
                        (estimate - half).alias("lower"), (estimate + half).alias("upper"))


# Measured bands ------------------------------------------------------------------------


def holt_past_errors(ys: np.ndarray, alpha: float, beta: float, horizon: int, level: float) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Holt estimates of many series of one length (one a row), and how far earlier forecasts missed.

    For each number of days ahead, forecasts start at every day from the second on and see only the days up to it.
    Returns the estimates, the smallest error that at least a share ``level`` of these errors do not exceed, and
    the number of errors.
    """
    n = ys.shape[1]
    now, trend = ys[:, 0].copy(), np.zeros(len(ys))
    levels, trends = np.empty_like(ys), np.empty_like(ys)
    for t in range(n):
        if t:
            error = ys[:, t] - now - trend
            now = now + trend + alpha * error
            trend = trend + beta * error
        levels[:, t], trends[:, t] = now, trend
    ahead = np.arange(1, horizon + 1)
    widths, counts = np.full((len(ys), horizon), np.nan), [max(0, n - 1 - h) for h in ahead.tolist()]
    for h, count in enumerate(counts, 1):
        if count:
            missed = np.abs(levels[:, 1 : n - h] + h * trends[:, 1 : n - h] - ys[:, 1 + h :])
            widths[:, h - 1] = np.sort(missed, axis=1)[:, math.ceil(round(level * count, 9)) - 1]
    return now[:, None] + trend[:, None] * ahead, widths, counts


# Automatic exponential smoothing -------------------------------------------------------

LONGEST_SEASON = 14


class Fit(NamedTuple):
    """A chosen model: its name, the days of its season if it has one, estimates and half-widths."""

    model: str
    season: int | None
    estimates: np.ndarray
    half: np.ndarray


def season_length(y: np.ndarray, longest: int = LONGEST_SEASON) -> int | None:
    """The number of days after which a series repeats, by autocorrelation; None if it does not.

    A centred moving mean takes out the trend and leaves every repeating pattern. A season stands out from noise
    and from the lags beside it. Whole multiples of a season fit as well, so the shortest of the good lags counts.
    """
    width = min(15, len(y) // 3) // 2 * 2 + 1
    if len(y) < 2 * width + 4:
        return None
    x = y[width // 2 : len(y) - width // 2] - np.convolve(y, np.full(width, 1 / width), "valid")
    if np.std(x) <= 1e-9 * (np.max(np.abs(y)) or 1.0):
        return None
    lags = min(longest + 1, len(x) // 2)
    alike = [0.0] * (lags + 1)
    for k in range(1, lags + 1):
        a, b = x[k:] - x[k:].mean(), x[:-k] - x[:-k].mean()
        alike[k] = float(a @ b / (math.sqrt((a @ a) * (b @ b)) or 1.0))
    clear = [k for k in range(2, lags) if alike[k] > max(alike[k - 1], alike[k + 1], 3.5 / math.sqrt(len(x)))]
    least = min((1 - alike[k] for k in clear), default=0.0)
    return next((k for k in clear if 1 - alike[k] <= 1.5 * least + 1e-9), None)


def _smoothed(y: np.ndarray, season: int, trend: bool, first: int, h: np.ndarray):
    """Smoothing with a level and, if wanted, a (damped) trend and a season, for a whole grid of parameters at once.

    Starts from a least-squares line with a mean for each day of the season, through the ``first`` days. Returns the
    errors, estimates and relative variances of the parameters with the smallest squared errors.
    """
    a, b, g, damp = (x.ravel() for x in np.meshgrid(
        [0.0, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9], [0.0, 0.02, 0.05, 0.1, 0.2] if trend else [0.0],
        [0.0, 0.1, 0.3, 0.6] if season > 1 else [0.0], [1.0, 0.9] if trend else [1.0], indexing="ij"))
    b, g = a * b, g * (1 - a)
    days = np.arange(first)
    line = np.column_stack([days[:, None] % season == np.arange(season), days if trend else np.zeros(first)]).astype(float)
    found = np.linalg.lstsq(line, y[:first], rcond=None)[0]
    slope = found[-1] if trend else 0.0
    level = np.full(len(a), found[:-1].mean() - slope)
    seasons = np.repeat((found[:-1] - found[:-1].mean())[:, None], len(a), axis=1)
    slope = np.full(len(a), slope)
    errors = np.empty((len(y), len(a)))
    for t, value in enumerate(y):
        level, slope = level + damp * slope, damp * slope
        e = errors[t] = value - level - seasons[t % season]
        level, slope = level + a * e, slope + b * e
        seasons[t % season] += g * e
    k = int(np.argmin(np.sum(errors * errors, axis=0)))
    steps = np.cumsum(damp[k] ** h)
    weights = a[k] + b[k] * steps + g[k] * (h % season == 0) * (season > 1)
    variance = 1 + np.concatenate([[0.0], np.cumsum(weights**2)[:-1]])
    return errors[:, k], level[k] + slope[k] * steps + seasons[(len(y) + h - 1) % season, k], variance


def fit_auto(y: np.ndarray, horizon: int = 14, z: float = Z99) -> Fit:
    """The best smoothing with a level, and with or without a trend and the series' own season, by AIC."""
    y, h = np.asarray(y, dtype=float), np.arange(1, horizon + 1)
    if not len(y):
        return Fit("level", None, np.full(horizon, np.nan), np.full(horizon, np.nan))
    season, best = season_length(y), None
    least = 1e-20 * (np.mean(y * y) or 1.0)  # smaller errors are rounding, in any unit
    for length in {1, season or 1}:
        for trend in (False, True) if len(y) > 2 else (False,):
            errors, estimates, variance = _smoothed(y, length, trend, min(len(y), max(7, 3 * length)), h)
            missed = float(np.mean(errors**2))
            score = len(y) * math.log(max(missed, least)) + 2 * (2 + 2 * trend + (length if length > 1 else 0))
            if best is None or score < best[0]:
                name = {(False, False): "level", (True, False): "trend", (False, True): "season", (True, True): "trend and season"}[trend, length > 1]
                best = score, Fit(name, length if length > 1 else None, estimates, z * np.sqrt((missed if missed > least else 0.0) * variance))
    return best[1]


def auto_forecasts(series: DataFrame, horizon: int = 14, ignore_last: int = 0) -> DataFrame:
    """Adds ``ahead`` to series in daily arrays (see ``daily_series``): the days that ``fit_auto`` estimates, in order.

    The last ``ignore_last`` days are not looked at, and the estimates begin with the first of them. They are null where
    no day is left. Every entry names the chosen model and the days of its season. Each series is one row, so nothing is shuffled.
    """

    @F.pandas_udf("array<struct<estimate: double, lower: double, upper: double, model: string, season_days: int>>")
    def fitted(ys: pd.Series) -> pd.Series:
        out = []
        for y in ys:
            fit = fit_auto(y[: len(y) - ignore_last], horizon)
            known = not np.isnan(fit.estimates[0])
            out.append([{"estimate": e, "lower": e - w, "upper": e + w, "model": fit.model, "season_days": fit.season} if known else {}
                        for e, w in zip(fit.estimates.tolist(), fit.half.tolist(), strict=True)])
        return pd.Series(out)

    day = lambda f, i: F.struct(F.date_add("last_date", i + 1 - ignore_last).alias("date"), *[f[c].alias(c) for c in ("estimate", "lower", "upper", "model", "season_days")])
    return series.withColumn("ahead", fitted("ys")).withColumn("ahead", F.transform("ahead", day))
