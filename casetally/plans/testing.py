"""Testing reports over states_daily_tests: positivity, leaderboards, headline totals and maps.

Every report takes ``tests`` (rows with the states_daily_tests schema).
``selection`` is a set of state codes (empty means all). Latest-day reports
take the latest date over all of ``tests``, before the selection, so a state
with no record on that day drops out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.scalar import format_measure, safe_ratio, stepped_bin
from casetally.operators.analysis import (
    filter_by_selection,
    latest_snapshot,
    ratio_of_sums,
    sum_or_null,
    top_n,
)
from casetally.operators.geo import attach_coordinates
from casetally.operators.reshape import stack_measures
from casetally.operators.series import fill_missing_days as fill_days

TOP_STATES = 15

# Positivity classes of the map: five equal steps from 0.00515 to 0.25.
POSITIVITY_LOW, POSITIVITY_HIGH, POSITIVITY_STEP, POSITIVITY_CLASSES = 0.00515, 0.25, 0.048970, 5


def positivity_trend(tests: DataFrame, selection: Iterable | None = None) -> DataFrame:
    """Daily positivity (cumulative positives over cumulative tests) and new tests of chosen states."""
    rows = filter_by_selection(tests, selection, "state")
    return rows.groupBy("date").agg(ratio_of_sums("positive", "total").alias("positivity"),
                                    sum_or_null("daily_new_tst_rcrd").alias("new_tests"))


def top_testing_states(tests: DataFrame, selection: Iterable | None = None, n: int = TOP_STATES) -> DataFrame:
    """The ``n`` states with the most new tests on the latest day, with their positivity."""
    day = filter_by_selection(latest_snapshot(tests, "date"), selection, "state")
    per_state = day.groupBy("state").agg(sum_or_null("daily_new_tst_rcrd").alias("new_tests"),
                                         ratio_of_sums("positive", "total").alias("positivity"))
    return top_n(per_state, "state", "new_tests", n).select("position", "state", "new_tests", "positivity")


def total_positive(tests: DataFrame, selection: Iterable | None = None) -> DataFrame:
    day = filter_by_selection(latest_snapshot(tests, "date"), selection, "state")
    return day.agg(sum_or_null("positive").alias("positive"))


def total_tested(tests: DataFrame, selection: Iterable | None = None) -> DataFrame:
    day = filter_by_selection(latest_snapshot(tests, "date"), selection, "state")
    return day.agg(sum_or_null("total").alias("total"))


def positivity_map(tests: DataFrame, places: DataFrame) -> DataFrame:
    """Positivity per state on the latest day in five classes, placed by the state positions table."""
    day = latest_snapshot(tests, "date")
    per_state = day.groupBy("state", "full_state").agg(
        sum_or_null("positive").alias("positive"), ratio_of_sums("positive", "total").alias("positivity"))
    classed = per_state.withColumn("positivity_class", stepped_bin(
        "positivity", POSITIVITY_LOW, POSITIVITY_HIGH, POSITIVITY_CLASSES, width=POSITIVITY_STEP))
    placed = attach_coordinates(classed, places, on="state")
    return placed.select("state", "full_state", "positive", "positivity", "positivity_class", "lat", "long")


def leaderboard_measures(board: DataFrame) -> DataFrame:
    """The testing leaderboard as measure name/value pairs, position kept for order."""
    stacked = stack_measures(board, ["position", "state"], ["new_tests", "positivity"])
    return stacked.select("position", "state", "measure_name", "measure_order", "measure_value")


def map_labels(layer: DataFrame) -> DataFrame:
    """Display labels of the positivity map: grouped counts, one-decimal percents, five-decimal coordinates."""
    return layer.select(
        "state", "full_state",
        format_measure("positive", "count").alias("positive_label"),
        format_measure("positivity", "percent1").alias("positivity_label"),
        format_measure("lat", "coord").alias("lat_label"),
        format_measure("long", "coord").alias("long_label"),
    )


def positivity_trend_by_state(tests: DataFrame) -> DataFrame:
    """Per state and day: positivity, new tests and new positives."""
    return tests.select("state", "full_state", "date", safe_ratio("positive", "total").alias("positivity"),
                        F.col("daily_new_tst_rcrd").alias("new_tests"),
                        F.col("daily_new_positive").alias("new_positive"))


def tests_latest_by_state(tests: DataFrame) -> DataFrame:
    """Each state's own latest record, and how many days it lags the table-wide latest day."""
    latest = tests.agg(F.max("date")).scalar()
    best = tests.groupBy("state").agg(F.max_by(F.struct("date", "full_state", "positive", "total"), "date").alias("r"))
    return best.select(
        "state", F.col("r.full_state").alias("full_state"), F.col("r.date").alias("date"),
        F.col("r.positive").alias("positive"), F.col("r.total").alias("total"),
        safe_ratio("r.positive", "r.total").alias("positivity"),
        F.date_diff(latest, F.col("r.date")).cast("int").alias("days_behind"))


def cases_vs_tests_by_state(tests: DataFrame, clean: DataFrame, home: str = "US") -> DataFrame:
    """Home confirmed cases beside tests per state and day, matched by full state name."""
    cases = (clean.where((F.col("var_name") == "conf") & (F.col("country") == home))
             .groupBy("final_state", "date").agg(sum_or_null("var").alias("confirmed")))
    rows = tests.where(F.col("full_state").isNotNull()).select("state", "full_state", "date", "total", "positive")
    joined = rows.join(cases, (rows["full_state"] == cases["final_state"]) & (rows["date"] == cases["date"]), "left")
    return joined.select(rows["state"], rows["full_state"], rows["date"], "total", "positive", "confirmed",
                         safe_ratio("confirmed", "total").alias("cases_per_test"))


def fill_missing_days(tests: DataFrame) -> DataFrame:
    """Each state's series made daily from its first to last day; skipped days get zeros."""
    out = fill_days(tests, ["state"], "date", ["total", "positive"], fill=0, flag="filled")
    return out.select("state", "date", "total", "positive", "filled")


