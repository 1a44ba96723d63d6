"""Declared schemas of the inputs and of the three derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Metric names, one per wide counter table.
METRICS = ("conf", "death", "recovered")

# The home country: its regions resolve to states.
HOME = "US"

CLEAN_DATA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("final_state", T.StringType()),
    T.StructField("var_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("var", T.LongType()),
    T.StructField("new_cases_t0", T.LongType()),
    T.StructField("new_cases_t1", T.LongType()),
    T.StructField("city", T.IntegerType()),
    T.StructField("state_lat", T.DoubleType()),
    T.StructField("state_long", T.DoubleType()),
])

DAYS_SINCE = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("var_name", T.StringType()),
    T.StructField("var", T.LongType()),
    T.StructField("days_since_100", T.LongType()),
])

# The testing feed as it lands: one record per state and report day.
FEED = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("date", T.LongType()),
    T.StructField("positive", T.LongType()),
    T.StructField("negative", T.LongType()),
    T.StructField("pending", T.LongType()),
    T.StructField("hospitalized", T.LongType()),
    T.StructField("death", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("dateChecked", T.StringType()),
])

# Feed records after parsing: the current-records table keyed by state and date.
CURRENT_TESTS = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("positive", T.LongType()),
    T.StructField("negative", T.LongType()),
    T.StructField("pending", T.LongType()),
    T.StructField("hospitalized", T.LongType()),
    T.StructField("death", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("dateChecked", T.TimestampType()),
])

STATES_DAILY_TESTS = T.StructType(list(CURRENT_TESTS.fields) + [
    T.StructField("daily_new_tst_rcrd", T.LongType()),
    T.StructField("daily_new_tst_rcrd_t1", T.LongType()),
    T.StructField("daily_new_positive", T.LongType()),
    T.StructField("daily_new_positive_t1", T.LongType()),
    T.StructField("full_state", T.StringType()),
    T.StructField("days_since_100", T.LongType()),
])

STATE_NAMES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

STATE_PLACES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
])

DERIVED = {
    "clean_data": CLEAN_DATA,
    "days_since": DAYS_SINCE,
    "states_daily_tests": STATES_DAILY_TESTS,
}
