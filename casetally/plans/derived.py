"""The three derived tables: clean_data, days_since and states_daily_tests.

clean_data
    One long row per wide row and date column over the three wide counter
    tables, located (reporting area and centroid) and with its last two daily
    changes. Locations are resolved and centroids joined on the wide rows,
    which are hundreds of times fewer than the long rows; the daily changes come
    from neighbouring date columns of the same wide row, so building the long
    table needs no window and no shuffle of long rows.

days_since
    clean_data summed to country, date and metric, with confirmed days numbered
    relative to the day the country reaches 100.

states_daily_tests
    The testing feed reduced to one current record per state and day, with
    daily new tests and positives, the state's name and its offset from 100
    positives. One shuffle on state serves every window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.operators.geo import area_centroids, decode_lookup, locate
from casetally.operators.reshape import date_array_sql, explode_packed, union_all
from casetally.operators.series import periods_since_threshold
from casetally.functions.scalar import strip_text
from casetally.schemas import CLEAN_DATA, HOME
from casetally.sources.counters import ID_NAMES, CounterTable
from casetally.sources.feed import current_records, parse_feed

CLEAN_COLUMNS = [f.name for f in CLEAN_DATA.fields]


def counter_ids(tables: Sequence[CounterTable]) -> DataFrame:
    """Id columns of every wide row of every table, with the number of long rows it yields."""
    return union_all(
        t.frame.select(*ID_NAMES, F.lit(len(t.date_columns)).cast("bigint").alias("n_dates"))
        for t in tables
    )


def centroids_of(tables: Sequence[CounterTable], home: str = HOME) -> DataFrame:
    """Area centroids over the long rows of all tables (each wide row weighted by its date count)."""
    weights = {len(t.date_columns) for t in tables}
    ids = counter_ids(tables)
    if len(weights) == 1:
        if weights == {0}:
            ids = ids.where(F.lit(False))
        return area_centroids(ids, home)
    return area_centroids(ids, home, weight="n_dates")


def latest_date(tables: Sequence[CounterTable]) -> dt.date | None:
    """The latest date of the long table: the last header day of any non-empty table.

    Header days are known from the schema; only emptiness needs a (one-row) look
    at the data.
    """
    days = [t.last_date for t in tables if t.last_date is not None and not t.frame.isEmpty()]
    return max(days) if days else None


def clean_data(tables: Sequence[CounterTable], lookup: DataFrame, home: str = HOME,
               dates: Iterable[dt.date] | Mapping[str, Iterable[dt.date]] | None = None, centroids: DataFrame | None = None) -> DataFrame:
    """The long, located table of all metrics with daily changes (schema ``CLEAN_DATA``).

    ``dates`` limits the output to some days (or, as a mapping, to some days per
    metric), reading only the date columns they and their two preceding days
    need; centroids still come from every row, unless they are given (``centroids_of``).
    """
    tables = list(tables)
    centroids = centroids_of(tables, home) if centroids is None else centroids
    parts = []
    for t in tables:
        if isinstance(dates, Mapping):
            wanted = set(dates.get(t.var_name, ()))
            if not wanted:
                continue
        else:
            wanted = None if dates is None else set(dates)
        packed, days = t.packed(wanted)
        long = explode_packed(
            locate(packed, lookup, centroids, home),
            [F.col("country"), F.col("final_state"), F.lit(t.var_name).alias("var_name"), F.col("region"),
             F.col("lat"), F.col("long"), F.col("city"), F.col("state_lat"), F.col("state_long")],
            days,
            wanted,
        )
        parts.append(long.select(*CLEAN_COLUMNS))
    if not parts:
        return tables[0].frame.sparkSession.createDataFrame([], CLEAN_DATA)
    return union_all(parts)


def days_since(clean: DataFrame, threshold: float = 100) -> DataFrame:
    """Country totals per date and metric; confirmed rows get their offset from ``threshold``.

    var is the sum over every row of the country (city and state rows alike), 0
    when all are null. The sum aggregates partially before its shuffle, and the
    offset window runs over the aggregated rows, one per country and day.
    """
    totals = clean.groupBy("country", "date", "var_name").agg(
        F.coalesce(F.sum("var"), F.lit(0)).cast("bigint").alias("var")
    )
    offset = periods_since_threshold(["country", "var_name"], "date", "var", threshold,
                                     where=F.col("var_name") == F.lit("conf"))
    return totals.select("country", "date", "var_name", "var", offset.alias("days_since_100"))


def states_daily_tests(feed: DataFrame, lookup: DataFrame, threshold: float = 100) -> DataFrame:
    """One row per state and day of the testing feed with daily changes, name and offset.

    Keeps the latest-checked record of each (state, date); daily changes are per
    record (days the feed skipped are not filled) and stay null where undefined;
    positive is zero-filled after the changes are taken.
    """
    return daily_tests(current_records(parse_feed(feed)), lookup, threshold)


def daily_tests(current: DataFrame, lookup: DataFrame, threshold: float = 100) -> DataFrame:
    """states_daily_tests out of current records, one per state and day."""
    ordered = Window.partitionBy("state").orderBy("date")
    changes = current.select(
        "*",
        (F.col("total") - F.lag("total", 1).over(ordered)).alias("daily_new_tst_rcrd"),
        (F.lag("total", 1).over(ordered) - F.lag("total", 2).over(ordered)).alias("daily_new_tst_rcrd_t1"),
        (F.col("positive") - F.lag("positive", 1).over(ordered)).alias("daily_new_positive"),
        (F.lag("positive", 1).over(ordered) - F.lag("positive", 2).over(ordered)).alias("daily_new_positive_t1"),
    ).withColumn("positive", F.coalesce(F.col("positive"), F.lit(0).cast("bigint")))
    named = decode_lookup(changes, strip_text("state"), lookup, "full_state")
    offset = periods_since_threshold(["state"], "date", "positive", threshold)
    return named.select(
        "state", "date", "positive", "negative", "pending", "hospitalized", "death", "total", "dateChecked",
        "daily_new_tst_rcrd", "daily_new_tst_rcrd_t1", "daily_new_positive", "daily_new_positive_t1",
        "full_state", offset.alias("days_since_100"),
    )


def latest_report_date(tables: Sequence[CounterTable], tests: DataFrame) -> DataFrame:
    """Latest date, rows on it and series missing on it, for clean_data and states_daily_tests.

    For clean_data the day comes from the headers; the rows on it and the
    series without a value on it come from the wide rows' latest column, so no
    long rows are built. A series is (region, country, var_name), null region a value.
    """
    latest = latest_date(tables)
    series = []
    for t in tables:
        col = dict((d, c) for c, d in t.date_columns).get(latest)
        has = F.col(f"`{col}`").isNotNull() if col else F.lit(False)
        series.append(t.frame.select("region", "country", F.lit(t.var_name).alias("var_name"),
                                     F.lit(col is not None).alias("_on"), has.alias("_has")))
    per_series = union_all(series).groupBy("region", "country", "var_name").agg(
        F.sum(F.col("_on").cast("bigint")).alias("_rows"), F.max("_has").alias("_has"))
    clean_row = per_series.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_on_latest"),
        F.count_if(~F.col("_has")).alias("series_missing"),
    ).select(F.lit("clean_data").alias("source"), F.lit(latest).cast("date").alias("latest_date"),
             "rows_on_latest", "series_missing")
    last = tests.agg(F.max("date")).scalar()
    per_state = tests.groupBy("state").agg(F.count_if(F.col("date") == last).alias("_n"))
    tests_row = per_state.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_on_latest"),
        F.count_if(F.col("_n") == 0).alias("series_missing"),
    ).select(F.lit("states_daily_tests").alias("source"), last.alias("latest_date"),
             "rows_on_latest", "series_missing")
    return clean_row.unionByName(tests_row)


def country_day_totals(tables: Sequence[CounterTable]) -> DataFrame:
    """clean_data's var summed per country, date and metric, computed on the wide rows.

    Equal to ``clean.groupBy("country", "date", "var_name").agg(sum("var"))``
    with all-null groups as 0, but no location is resolved. The sums combine
    partially before their shuffle, so a country holding many rows still sends
    one partial row per task and day.
    """
    parts = []
    for t in tables:
        packed, days = t.packed()
        values = packed.select("country", F.posexplode("vals").alias("_i", "var"))
        sums = values.groupBy("country", "_i").agg(F.coalesce(F.sum("var"), F.lit(0)).cast("bigint").alias("var"))
        parts.append(sums.select("country", F.get(F.expr(date_array_sql(days)), F.col("_i")).alias("date"),
                                 F.lit(t.var_name).alias("var_name"), "var"))
    return union_all(parts)


def days_since_from_counters(tables: Sequence[CounterTable], threshold: float = 100) -> DataFrame:
    """days_since computed from the wide tables directly (see ``country_day_totals``)."""
    totals = country_day_totals(tables)
    offset = periods_since_threshold(["country", "var_name"], "date", "var", threshold,
                                     where=F.col("var_name") == F.lit("conf"))
    return totals.select("country", "date", "var_name", "var", offset.alias("days_since_100"))
