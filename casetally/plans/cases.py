"""Case reports over clean_data: headline totals, trends, growth, leaderboards and maps.

Every report takes ``clean`` (rows with the clean_data schema) and returns a
DataFrame. Reports of the latest day take ``latest`` when the caller already
knows it (from table metadata) and otherwise find it with a scalar subquery
over all of ``clean``, before any filter: so a series that is stale on that
day adds nothing. ``selection`` is a set of ``final_state`` values (empty means
all; None in it matches a null area), applied after the country filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.scalar import compare_to_baseline, log_measure, safe_ratio
from casetally.operators.analysis import (
    drill_totals as drill,
    filter_by_selection,
    filter_member,
    filter_members,
    filter_range,
    filter_since,
    latest_snapshot,
    ratio_of_sums,
    single_value,
    sum_or_null,
    top_n,
    top_n_per_group,
)
from casetally.operators.series import periods_since_threshold
from casetally.operators.reshape import union_all
from casetally.schemas import HOME
from casetally.sources.counters import CounterTable

# Countries the aligned growth chart compares by default.
ALIGNED_COUNTRIES = ("Australia", "China", "France", "Germany", "Iran", "Italy", "Japan", "Korea, South", "US")

GROWTH_START = dt.date(2020, 2, 19)
DAILY_CHANGE_START = dt.date(2020, 2, 10)
LEADERBOARD_SIZE = 19


def scoped(clean: DataFrame, country: str = HOME, selection: Iterable | None = None,
           metric: str | None = None) -> DataFrame:
    """Rows of one country, area selection and (optionally) metric."""
    rows = filter_member(clean, "country", country)
    if metric is not None:
        rows = filter_member(rows, "var_name", metric)
    return filter_by_selection(rows, selection, "final_state")


def latest_total(clean: DataFrame, metric: str, out: str, country: str = HOME,
                 selection: Iterable | None = None, latest=None) -> DataFrame:
    """Sum of var on the latest day for one metric, country and selection; null when nothing is summed."""
    day = latest_snapshot(clean, "date", latest)
    rows = scoped(day, country, selection, metric)
    return rows.agg(sum_or_null("var").alias(out))


def total_confirmed(clean, country=HOME, selection=None, latest=None) -> DataFrame:
    return latest_total(clean, "conf", "total_confirmed", country, selection, latest)


def total_recovered(clean, country=HOME, selection=None, latest=None) -> DataFrame:
    return latest_total(clean, "recovered", "total_recovered", country, selection, latest)


def total_deaths(clean, country=HOME, selection=None, latest=None) -> DataFrame:
    """Deaths on the latest day, with the area named when only one is involved (else ``*``)."""
    day = latest_snapshot(clean, "date", latest)
    rows = scoped(day, country, selection, "death")
    return rows.agg(sum_or_null("var").alias("total_deaths"), single_value("final_state").alias("final_state"))


def area_map(clean: DataFrame, country: str = HOME, latest=None) -> DataFrame:
    """Map layer: confirmed sums per area and centroid on the latest confirmed day.

    The latest day is taken over all confirmed rows, before the country filter.
    No area selection applies.
    """
    conf = filter_member(clean, "var_name", "conf")
    day = filter_member(latest_snapshot(conf, "date", latest), "country", country)
    keys = ["country", "final_state", "var_name", "state_lat", "state_long"]
    return day.groupBy(*keys).agg(*[sum_or_null(c).alias(c) for c in ("var", "new_cases_t0", "new_cases_t1")])


def metric_trend(clean: DataFrame, metric: str, measure: str = "var", country: str = HOME,
                 selection: Iterable | None = None) -> DataFrame:
    """Daily sum of ``measure`` for one metric, country and selection; every date appears."""
    rows = scoped(clean, country, selection, metric)
    return rows.groupBy("date").agg(sum_or_null(measure).alias(measure))


def confirmed_trend(clean, country=HOME, selection=None) -> DataFrame:
    return metric_trend(clean, "conf", "var", country, selection)


def death_trend(clean, country=HOME, selection=None) -> DataFrame:
    return metric_trend(clean, "death", "var", country, selection)


def recovered_trend(clean, country=HOME, selection=None) -> DataFrame:
    return metric_trend(clean, "recovered", "var", country, selection)


def daily_new_confirmed(clean, country=HOME, selection=None) -> DataFrame:
    return metric_trend(clean, "conf", "new_cases_t0", country, selection)


def growth_rate_trend(clean: DataFrame, country: str = HOME, selection: Iterable | None = None,
                      start: dt.date = GROWTH_START) -> DataFrame:
    """Daily growth rate of confirmed cases, today's new cases over yesterday's, against 1.0."""
    rows = filter_since(scoped(clean, country, selection, "conf"), "date", start)
    daily = rows.groupBy("date").agg(ratio_of_sums("new_cases_t0", "new_cases_t1").alias("growth_rate"))
    baseline, above = compare_to_baseline("growth_rate", 1.0)
    return daily.select("date", "growth_rate", baseline.alias("baseline"), above.alias("above_baseline"))


def area_leaderboard(clean: DataFrame, measure: str, out: str, country: str = HOME,
                     selection: Iterable | None = None, n: int = LEADERBOARD_SIZE, latest=None) -> DataFrame:
    """The ``n`` areas with the largest sum of ``measure`` on the latest day, confirmed rows."""
    day = latest_snapshot(clean, "date", latest)
    rows = scoped(day, country, selection, "conf")
    per_area = rows.groupBy("final_state").agg(sum_or_null(measure).alias(out))
    return top_n(per_area, "final_state", out, n).select("position", "final_state", out)


def top_new_areas(clean, country=HOME, selection=None, n=LEADERBOARD_SIZE, latest=None) -> DataFrame:
    return area_leaderboard(clean, "new_cases_t0", "new_cases", country, selection, n, latest)


def top_total_areas(clean, country=HOME, selection=None, n=LEADERBOARD_SIZE, latest=None) -> DataFrame:
    return area_leaderboard(clean, "var", "var", country, selection, n, latest)


def daily_change_all_metrics(clean: DataFrame, country: str = HOME, start: dt.date = DAILY_CHANGE_START) -> DataFrame:
    """Daily new counts with confirmed, deaths and recovered added together, from ``start`` on.

    Adding different metrics together is how the dashboard has always shown this chart.
    """
    rows = filter_since(filter_member(clean, "country", country), "date", start)
    return rows.groupBy("date").agg(sum_or_null("new_cases_t0").alias("new_cases_t0"))


def trend_all_metrics(clean: DataFrame, country: str = HOME) -> DataFrame:
    """Daily cumulative counts with all three metrics added together."""
    rows = filter_member(clean, "country", country)
    return rows.groupBy("date").agg(sum_or_null("var").alias("var"))


def total_all_rows(clean: DataFrame, country: str = HOME) -> DataFrame:
    """Sum of every cumulative value of a country over all dates and metrics, as the dashboard sheet shows it."""
    return filter_member(clean, "country", country).agg(sum_or_null("var").alias("var"))


def aligned_growth(days: DataFrame, countries: Sequence[str] = ALIGNED_COUNTRIES, lo: int = -4, hi: int = 40) -> DataFrame:
    """Confirmed totals of chosen countries aligned on the day each reaches 100, with base-10 logs."""
    rows = filter_range(filter_members(filter_member(days, "var_name", "conf"), "country", countries),
                        "days_since_100", lo, hi)
    sums = rows.groupBy("country", "days_since_100").agg(sum_or_null("var").alias("var"))
    return sums.withColumn("log_var", log_measure("var"))


def aligned_growth_all_countries(days: DataFrame, lo: int = -4, hi: int = 40) -> DataFrame:
    """Every country aligned on its day 100, with the number of countries at each offset."""
    rows = filter_range(filter_member(days, "var_name", "conf"), "days_since_100", lo, hi)
    sums = rows.groupBy("country", "days_since_100").agg(sum_or_null("var").alias("var"))
    # One row per (country, offset), so the rows of an offset count its countries.
    countries = F.count(F.lit(1)).over(Window.partitionBy("days_since_100"))
    return sums.select("country", "days_since_100", "var", log_measure("var").alias("log_var"),
                       countries.alias("countries"))


def country_choices(tables: Sequence[CounterTable]) -> DataFrame:
    """Every distinct country, exact text, with its number of long rows."""
    return record_counts(tables).groupBy("country").agg(F.sum("records").alias("rows"))


def record_counts(tables: Sequence[CounterTable]) -> DataFrame:
    """Long rows per country and metric, null values and repeats included.

    Every wide row stands for one long row a day, so only the wide rows are counted.
    """
    return union_all([
        t.frame.groupBy("country").agg((F.count(F.lit(1)) * len(t.dates)).alias("records"))
        .select("country", F.lit(t.var_name).alias("var_name"), "records") for t in tables if t.dates])


def drill_totals(clean: DataFrame, latest=None) -> DataFrame:
    """Latest-day totals per metric at the area, country and world levels in one result."""
    day = latest_snapshot(clean, "date", latest)
    out = drill(day, ["country", "final_state"], ["var", "new_cases_t0"], by=["var_name"],
                level_names=["all", "country", "area"])
    return out.select("var_name", "level", "country", "final_state", "var", "new_cases_t0")


def selection_trend(clean: DataFrame, selection: Iterable | None = None) -> DataFrame:
    """Confirmed trend per country under a cross-filter of (country, final_state) pairs."""
    rows = filter_by_selection(filter_member(clean, "var_name", "conf"), selection, ["country", "final_state"])
    return rows.groupBy("country", "date").agg(sum_or_null("var").alias("var"))


def area_latest_all_metrics(clean: DataFrame, latest=None) -> DataFrame:
    """Per area on the latest day: the three metrics side by side, plus new confirmed and new deaths."""
    day = latest_snapshot(clean, "date", latest)

    def metric_sum(metric: str, measure: str):
        return F.sum(F.when(F.col("var_name") == metric, F.col(measure))).cast("bigint")

    return day.groupBy("country", "final_state").agg(
        metric_sum("conf", "var").alias("confirmed"),
        metric_sum("death", "var").alias("deaths"),
        metric_sum("recovered", "var").alias("recovered"),
        metric_sum("conf", "new_cases_t0").alias("new_confirmed"),
        metric_sum("death", "new_cases_t0").alias("new_deaths"),
    )


def country_latest_totals(clean: DataFrame, latest=None) -> DataFrame:
    """Per country on the latest day: totals and new counts of all three metrics."""
    day = latest_snapshot(clean, "date", latest)

    def metric_sum(metric: str, measure: str):
        return F.sum(F.when(F.col("var_name") == metric, F.col(measure))).cast("bigint")

    return day.groupBy("country").agg(
        metric_sum("conf", "var").alias("confirmed"),
        metric_sum("death", "var").alias("deaths"),
        metric_sum("recovered", "var").alias("recovered"),
        metric_sum("conf", "new_cases_t0").alias("new_confirmed"),
        metric_sum("death", "new_cases_t0").alias("new_deaths"),
        metric_sum("recovered", "new_cases_t0").alias("new_recovered"),
    )


def global_trend_by_metric(clean: DataFrame) -> DataFrame:
    """World daily totals and new counts per metric."""
    return clean.groupBy("date", "var_name").agg(sum_or_null("var").alias("var"),
                                                  sum_or_null("new_cases_t0").alias("new_cases_t0"))


def _growth(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = rows.groupBy(*keys).agg(sum_or_null("new_cases_t0").alias("new_cases_t0"),
                                   sum_or_null("new_cases_t1").alias("new_cases_t1"))
    return sums.withColumn("growth_rate", safe_ratio("new_cases_t0", "new_cases_t1"))


def growth_rate_by_area(clean: DataFrame) -> DataFrame:
    """Daily growth rate of confirmed cases for every area."""
    return _growth(filter_member(clean, "var_name", "conf"), ["country", "final_state", "date"])


def growth_rate_by_country(clean: DataFrame) -> DataFrame:
    """Daily growth rate of confirmed cases for every country."""
    return _growth(filter_member(clean, "var_name", "conf"), ["country", "date"])


def days_since_by_area(clean: DataFrame, threshold: float = 100) -> DataFrame:
    """Confirmed totals of every area with the positional offset from its day 100."""
    conf = filter_member(clean, "var_name", "conf")
    totals = conf.groupBy("country", "final_state", "date").agg(
        F.coalesce(F.sum("var"), F.lit(0)).cast("bigint").alias("var"))
    offset = periods_since_threshold(["country", "final_state"], "date", "var", threshold)
    return totals.select("country", "final_state", "date", "var", offset.alias("days_since_100"))


def top_new_areas_per_country(clean: DataFrame, n: int = LEADERBOARD_SIZE, latest=None) -> DataFrame:
    """For every country, its ``n`` areas with the most new confirmed cases on the latest day."""
    day = filter_member(latest_snapshot(clean, "date", latest), "var_name", "conf")
    per_area = day.groupBy("country", "final_state").agg(sum_or_null("new_cases_t0").alias("new_cases"))
    return top_n_per_group(per_area, ["country"], "final_state", "new_cases", n).select(
        "country", "position", "final_state", "new_cases")


def new_case_leaders_by_day(clean: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """For every country and day, its ``n`` areas with the most new confirmed cases."""
    conf = filter_member(clean, "var_name", "conf")
    per_area = conf.groupBy("country", "date", "final_state").agg(sum_or_null("new_cases_t0").alias("new_cases"))
    ranked = top_n_per_group(per_area, ["country", "date"], "final_state", "new_cases", n)
    return ranked.select("country", "date", "position", "final_state", "new_cases")


def top_countries_by_new_cases(clean: DataFrame, n: int = LEADERBOARD_SIZE, latest=None) -> DataFrame:
    """World leaderboard of the ``n`` countries with the most new confirmed cases on the latest day."""
    day = filter_member(latest_snapshot(clean, "date", latest), "var_name", "conf")
    per_country = day.groupBy("country").agg(sum_or_null("new_cases_t0").alias("new_cases"),
                                             sum_or_null("var").alias("var"))
    order = [F.desc_nulls_last("new_cases"), F.asc_nulls_last("country")]
    limited = per_country.orderBy(*order).limit(n)
    return limited.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                          "country", "new_cases", "var")


def area_daily_summary(clean: DataFrame) -> DataFrame:
    """Per area, metric and day: sums of var and both changes, and the number of rows."""
    return clean.groupBy("country", "final_state", "var_name", "date").agg(
        sum_or_null("var").alias("var"), sum_or_null("new_cases_t0").alias("new_cases_t0"),
        sum_or_null("new_cases_t1").alias("new_cases_t1"), F.count(F.lit(1)).alias("locations"))


def series_threshold_counts(days: DataFrame, threshold: float = 100) -> DataFrame:
    """Per country, confirmed days below and at or above the threshold, and the offset span."""
    conf = filter_member(days, "var_name", "conf")
    counts = conf.groupBy("country").agg(
        F.count_if(F.col("var") < threshold).alias("below"),
        F.count_if(~(F.col("var") < threshold) | F.col("var").isNull()).alias("at_or_above"))
    return counts.select("country", "below", "at_or_above", (-F.col("below")).alias("first_offset"),
                         (F.col("at_or_above") - 1).alias("last_offset"))


def first_day_over_threshold(days: DataFrame, threshold: float = 100) -> DataFrame:
    """Per country: first day at or above the threshold, the day its offset is 0, and days above."""
    conf = filter_member(days, "var_name", "conf")
    over = F.col("var") >= threshold
    return conf.groupBy("country").agg(
        F.min(F.when(over, F.col("date"))).alias("first_date"),
        F.min(F.when(F.col("days_since_100") == 0, F.col("date"))).alias("zero_date"),
        F.count_if(over).alias("days_at_or_above"))


def weekly_average_by_area(clean: DataFrame) -> DataFrame:
    """Per area, metric and day: new cases, their mean over seven days and its growth over the week before.

    The mean is null unless the area has a row on each of the seven days; corrections below zero count.
    """
    daily = clean.groupBy("country", "final_state", "var_name", "date").agg(sum_or_null("new_cases_t0").alias("new_cases"))
    by_day = Window.partitionBy("country", "final_state", "var_name").orderBy(F.unix_date("date"))
    week = by_day.rangeBetween(-6, 0)
    averaged = daily.withColumn("average_7d", F.when(F.count(F.lit(1)).over(week) == 7, F.sum("new_cases").over(week) / 7))
    before = F.max("average_7d").over(by_day.rangeBetween(-7, -7))
    return averaged.withColumn("week_growth", safe_ratio(F.col("average_7d"), before))
