"""Both dashboards as a whole: every report under every saved selection, from one shared input.

The shared input is summed per area and day first (states and days for the testing dashboard). For trends, areas that lie in
the same selections are then added up once, and only these sums are dealt out to the selections. So many overlapping selections
repeat a few sums, never every area's days. Only leaderboards and headlines join single areas, on the latest day.
A selection is a set of members; null is a member too. Without selections, the reports
cover all members once, under selection 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.scalar import compare_to_baseline, safe_ratio
from casetally.operators.analysis import ratio_of_sums, single_value, sum_or_null, top_n_per_group
from casetally.operators.reshape import union_all
from casetally.plans import cases, testing
from casetally.schemas import HOME

CASE_COLUMNS = ("selection_id bigint, report string, date date, position int, country string, final_state string, var_name string, "
                "state_lat double, state_long double, total_confirmed bigint, total_deaths bigint, total_recovered bigint, var bigint, "
                "new_cases bigint, new_cases_t0 bigint, new_cases_t1 bigint, growth_rate double, baseline double, above_baseline boolean")
TEST_COLUMNS = ("selection_id bigint, report string, date date, position int, state string, full_state string, positivity double, "
                "new_tests bigint, positive bigint, total bigint, positivity_class int, lat double, long double")


def _stacked(reports: dict[str, DataFrame], columns: str) -> DataFrame:
    """All reports in one table, each named, with nulls for the columns that it lacks."""
    wanted = [c.split() for c in columns.split(", ")]
    named = ((df.withColumn("report", F.lit(name)), df.columns + ["report"]) for name, df in reports.items())
    return union_all(df.select(*[(F.col(c) if c in has else F.lit(None)).cast(t).alias(c) for c, t in wanted]) for df, has in named)


def _selected(rows: DataFrame, selections: DataFrame | None, on: str) -> tuple[DataFrame, DataFrame]:
    """The rows of each selection, and the ids of all selections, those without rows too."""
    if selections is None:
        return rows.withColumn("selection_id", F.lit(0)), rows.sparkSession.range(1).select(F.col("id").alias("selection_id"))
    members = selections.select("selection_id", F.col("member").alias("_member")).distinct()
    return rows.join(members, F.col(on).eqNullSafe(F.col("_member"))).drop("_member"), members.select("selection_id").distinct()


def _selected_sums(rows: DataFrame, selections: DataFrame | None, on: str, keys: list[str], measures: list[str]) -> DataFrame:
    """Sums of the measures for each selection and the keys.

    Members with the same set of selections form a group, named by a digest of the set. Each group is summed once.
    """
    sums = [sum_or_null(m).alias(m) for m in measures]
    if selections is None:
        return rows.groupBy(*keys).agg(*sums).withColumn("selection_id", F.lit(0))
    sets = selections.groupBy("member").agg(F.sort_array(F.collect_set("selection_id")).alias("ids")).withColumn("_group", F.md5(F.array_join("ids", ",")))
    groups = sets.select("_group", F.explode("ids").alias("selection_id")).distinct()
    members = sets.select(F.col("member").alias("_member"), "_group")
    summed = rows.join(members, F.col(on).eqNullSafe(F.col("_member"))).groupBy("_group", *keys).agg(*sums)
    return summed.join(groups, "_group").groupBy("selection_id", *keys).agg(*sums)


def area_days(clean: DataFrame, country: str = HOME) -> DataFrame:
    """The shared input of the case reports: one country's sums per area, position, metric and day."""
    keys = ["country", "final_state", "var_name", "state_lat", "state_long", "date"]
    return clean.where(F.col("country") == country).groupBy(*keys).agg(*[sum_or_null(c).alias(c) for c in ("var", "new_cases_t0", "new_cases_t1")])


def case_dashboard(days: DataFrame, latest: dt.date | None, latest_confirmed: dt.date | None, selections: DataFrame | None = None) -> DataFrame:
    """Every case report under each selection of areas, over ``area_days`` rows.

    The latest dates are those of the whole table and of its confirmed rows, whatever the country. The map
    ignores selections and comes once, with a null selection_id.
    """
    on_latest, ids = _selected(days.where(F.col("date") == F.lit(latest).cast("date")), selections, "final_state")
    by_day = _selected_sums(days, selections, "final_state", ["var_name", "date"], ["var", "new_cases_t0", "new_cases_t1"])
    metric = lambda rows, name: rows.where(F.col("var_name") == name)

    def total(name: str, out: str, *more: Column) -> DataFrame:
        return ids.join(metric(on_latest, name).groupBy("selection_id").agg(sum_or_null("var").alias(out), *more), "selection_id", "left")

    def trend(name: str, measure: str = "var") -> DataFrame:
        return metric(by_day, name).select("selection_id", "date", measure)

    def leaders(measure: str, out: str) -> DataFrame:
        sums = metric(on_latest, "conf").groupBy("selection_id", "final_state").agg(sum_or_null(measure).alias(out))
        return top_n_per_group(sums, ["selection_id"], "final_state", out, cases.LEADERBOARD_SIZE)

    growth = metric(by_day, "conf").where(F.col("date") >= F.lit(cases.GROWTH_START)).select(
        "selection_id", "date", safe_ratio("new_cases_t0", "new_cases_t1").alias("growth_rate"))
    baseline, above = compare_to_baseline("growth_rate", 1.0)
    return _stacked({
        "total_confirmed": total("conf", "total_confirmed"),
        "total_deaths": total("death", "total_deaths", single_value("final_state").alias("final_state")),
        "total_recovered": total("recovered", "total_recovered"),
        "confirmed_trend": trend("conf"),
        "death_trend": trend("death"),
        "recovered_trend": trend("recovered"),
        "daily_new_confirmed": trend("conf", "new_cases_t0"),
        "growth_rate_trend": growth.select("*", baseline.alias("baseline"), above.alias("above_baseline")),
        "top_new_areas": leaders("new_cases_t0", "new_cases"),
        "top_total_areas": leaders("var", "var"),
        "area_map": metric(days, "conf").where(F.col("date") == F.lit(latest_confirmed).cast("date")).drop("date"),
    }, CASE_COLUMNS)


def case_headlines(dashboard: DataFrame, latest: dt.date | None) -> DataFrame:
    """The headline figures of a case dashboard without selections, in one row."""
    totals = ["total_confirmed", "total_deaths", "total_recovered"]
    return dashboard.where(F.col("report").isin(totals)).agg(*[F.max(c).alias(c) for c in totals]).select(
        F.lit(latest).cast("date").alias("latest_date"), *totals)


def testing_dashboard(tests: DataFrame, places: DataFrame, selections: DataFrame | None = None) -> DataFrame:
    """Every testing report under each selection of states, over states_daily_tests rows.

    The latest date is that of all of ``tests``. A null member matches no state. The map ignores
    selections and comes once, with a null selection_id.
    """
    known = tests.where("state is not null") if selections is not None else tests
    on_latest, ids = _selected(known.where(F.col("date") == tests.agg(F.max("date")).scalar()), selections, "state")
    by_day = _selected_sums(known, selections, "state", ["date"], ["positive", "total", "daily_new_tst_rcrd"])
    new_tests, positivity = sum_or_null("daily_new_tst_rcrd").alias("new_tests"), ratio_of_sums("positive", "total").alias("positivity")
    total = lambda column: ids.join(on_latest.groupBy("selection_id").agg(sum_or_null(column).alias(column)), "selection_id", "left")
    states = on_latest.groupBy("selection_id", "state").agg(new_tests, positivity)
    return _stacked({
        "positivity_trend": by_day.select("selection_id", "date", safe_ratio("positive", "total").alias("positivity"), F.col("daily_new_tst_rcrd").alias("new_tests")),
        "top_testing_states": top_n_per_group(states, ["selection_id"], "state", "new_tests", testing.TOP_STATES),
        "total_positive": total("positive"),
        "total_tested": total("total"),
        "positivity_map": testing.positivity_map(tests, places),
    }, TEST_COLUMNS)


def testing_headlines(dashboard: DataFrame, latest: Column) -> DataFrame:
    """The headline figures of a testing dashboard without selections, in one row."""
    totals = dashboard.where(F.col("report").isin("total_positive", "total_tested")).agg(
        F.max("positive").alias("total_positive"), F.max("total").alias("total_tested"))
    return totals.select(latest.alias("latest_date"), "total_positive", "total_tested", safe_ratio("total_positive", "total_tested").alias("positivity"))
