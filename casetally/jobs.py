"""Runnable jobs: each takes a Spark session and a landing folder and returns a DataFrame.

These wire the readers, derived tables and reports together with their
default parameters (home country ``US``, no area or state selection). Jobs
that store tables write under the shared folder the session names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.plans import cases, corrections, dashboards, delays, deliveries, derived, export, forecasts, periods, places, quality, refresh, testing
from casetally.schemas import CLEAN_DATA, DAYS_SINCE, STATES_DAILY_TESTS
from casetally.session import shared_dir
from casetally.sources.feed import feed_from_payloads, parse_feed
from casetally.sources.landing import COUNTER_TABLES, Landing
from casetally.streaming import jobs as stream_jobs


class Inputs:
    """Lazily built inputs of one landing folder, shared by the jobs of one call."""

    def __init__(self, spark: SparkSession, root: str):
        self.landing = Landing(spark, root)
        self._tables = None

    @property
    def tables(self):
        if self._tables is None:
            self._tables = self.landing.counters()
        return self._tables

    def clean(self) -> DataFrame:
        return derived.clean_data(self.tables, self.landing.state_names())

    def clean_latest(self, metric: str | None = None):
        """clean_data rows of the latest day only, and that day.

        Reads just the latest date column and the two before it, so a
        latest-day report scans a few columns of the wide tables, not all.
        """
        tables = [t for t in self.tables if metric is None or t.var_name == metric]
        latest = derived.latest_date(tables)
        if latest is None:
            return self.clean().limit(0), None
        return derived.clean_data(self.tables, self.landing.state_names(), dates=[latest]), latest

    def days(self) -> DataFrame:
        """days_since, summed on the wide rows rather than on expanded long rows."""
        return derived.days_since_from_counters(self.tables)

    def tests(self) -> DataFrame:
        return derived.states_daily_tests(self.landing.feed(), self.landing.state_names())


# Derived tables -------------------------------------------------------------------


def clean_data_rows(spark: SparkSession, root: str) -> DataFrame:
    """clean_data computed from the landing folder, not stored."""
    return Inputs(spark, root).clean()


def days_since_rows(spark: SparkSession, root: str) -> DataFrame:
    """days_since computed from the landing folder, not stored."""
    return Inputs(spark, root).days()


def states_daily_tests_rows(spark: SparkSession, root: str) -> DataFrame:
    """states_daily_tests computed from the landing folder, not stored."""
    return Inputs(spark, root).tests()


# Case reports ---------------------------------------------------------------------


def total_confirmed(spark: SparkSession, root: str) -> DataFrame:
    clean, latest = Inputs(spark, root).clean_latest()
    return cases.total_confirmed(clean, latest=latest)


def total_deaths(spark: SparkSession, root: str) -> DataFrame:
    clean, latest = Inputs(spark, root).clean_latest()
    return cases.total_deaths(clean, latest=latest)


def total_recovered(spark: SparkSession, root: str) -> DataFrame:
    clean, latest = Inputs(spark, root).clean_latest()
    return cases.total_recovered(clean, latest=latest)


def area_map(spark: SparkSession, root: str) -> DataFrame:
    clean, latest = Inputs(spark, root).clean_latest(metric="conf")
    return cases.area_map(clean, latest=latest)


def confirmed_trend(spark: SparkSession, root: str) -> DataFrame:
    return cases.confirmed_trend(Inputs(spark, root).clean())


def death_trend(spark: SparkSession, root: str) -> DataFrame:
    return cases.death_trend(Inputs(spark, root).clean())


def recovered_trend(spark: SparkSession, root: str) -> DataFrame:
    return cases.recovered_trend(Inputs(spark, root).clean())


def daily_new_confirmed(spark: SparkSession, root: str) -> DataFrame:
    return cases.daily_new_confirmed(Inputs(spark, root).clean())


def growth_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    return cases.growth_rate_trend(Inputs(spark, root).clean())


def top_new_areas(spark: SparkSession, root: str) -> DataFrame:
    clean, latest = Inputs(spark, root).clean_latest()
    return cases.top_new_areas(clean, latest=latest)


def top_total_areas(spark: SparkSession, root: str) -> DataFrame:
    clean, latest = Inputs(spark, root).clean_latest()
    return cases.top_total_areas(clean, latest=latest)


def daily_change_all_metrics(spark: SparkSession, root: str) -> DataFrame:
    return cases.daily_change_all_metrics(Inputs(spark, root).clean())


def trend_all_metrics(spark: SparkSession, root: str) -> DataFrame:
    return cases.trend_all_metrics(Inputs(spark, root).clean())


def total_all_rows(spark: SparkSession, root: str) -> DataFrame:
    return cases.total_all_rows(Inputs(spark, root).clean())


def aligned_growth(spark: SparkSession, root: str) -> DataFrame:
    return cases.aligned_growth(Inputs(spark, root).days())


def aligned_growth_all_countries(spark: SparkSession, root: str) -> DataFrame:
    return cases.aligned_growth_all_countries(Inputs(spark, root).days())


def _case_dashboard(spark: SparkSession, root: str, name: str, selections: DataFrame | None) -> tuple[DataFrame, dt.date | None]:
    """All case reports, stored under ``name``, and the latest day. The shared input is stored first, so it is built once."""
    inputs = Inputs(spark, root)
    latest, latest_confirmed = derived.latest_date(inputs.tables), derived.latest_date([t for t in inputs.tables if t.var_name == "conf"])
    days = refresh.store(spark, _store_root(spark), "area_days", dashboards.area_days(inputs.clean()))
    reports = dashboards.case_dashboard(days, latest, latest_confirmed, selections)
    return refresh.store(spark, _store_root(spark), name, reports), latest


def case_reports(spark: SparkSession, root: str) -> DataFrame:
    """Computes and stores every case report for the home country; returns the headline figures."""
    return dashboards.case_headlines(*_case_dashboard(spark, root, "case_dashboard", None))


def area_selection_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every case report under each saved selection of areas."""
    return _case_dashboard(spark, root, "area_selection_reports", Inputs(spark, root).landing.selections("cases"))[0]


def weekly_average_by_area(spark: SparkSession, root: str) -> DataFrame:
    """New cases of every area with their seven-day mean and its growth."""
    return cases.weekly_average_by_area(Inputs(spark, root).clean())


def country_choices(spark: SparkSession, root: str) -> DataFrame:
    return cases.country_choices(Inputs(spark, root).tables)


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    return cases.record_counts(Inputs(spark, root).tables)


def drill_totals(spark: SparkSession, root: str) -> DataFrame:
    clean, latest = Inputs(spark, root).clean_latest()
    return cases.drill_totals(clean, latest=latest)


def selection_trend(spark: SparkSession, root: str) -> DataFrame:
    return cases.selection_trend(Inputs(spark, root).clean())


def area_latest_all_metrics(spark: SparkSession, root: str) -> DataFrame:
    clean, latest = Inputs(spark, root).clean_latest()
    return cases.area_latest_all_metrics(clean, latest=latest)


def country_latest_totals(spark: SparkSession, root: str) -> DataFrame:
    clean, latest = Inputs(spark, root).clean_latest()
    return cases.country_latest_totals(clean, latest=latest)


def global_trend_by_metric(spark: SparkSession, root: str) -> DataFrame:
    return cases.global_trend_by_metric(Inputs(spark, root).clean())


def growth_rate_by_area(spark: SparkSession, root: str) -> DataFrame:
    return cases.growth_rate_by_area(Inputs(spark, root).clean())


def growth_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    return cases.growth_rate_by_country(Inputs(spark, root).clean())


def days_since_by_area(spark: SparkSession, root: str) -> DataFrame:
    return cases.days_since_by_area(Inputs(spark, root).clean())


def top_new_areas_per_country(spark: SparkSession, root: str) -> DataFrame:
    clean, latest = Inputs(spark, root).clean_latest()
    return cases.top_new_areas_per_country(clean, latest=latest)


def new_case_leaders_by_day(spark: SparkSession, root: str) -> DataFrame:
    return cases.new_case_leaders_by_day(Inputs(spark, root).clean())


def top_countries_by_new_cases(spark: SparkSession, root: str) -> DataFrame:
    clean, latest = Inputs(spark, root).clean_latest()
    return cases.top_countries_by_new_cases(clean, latest=latest)


def area_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return cases.area_daily_summary(Inputs(spark, root).clean())


def series_threshold_counts(spark: SparkSession, root: str) -> DataFrame:
    return cases.series_threshold_counts(Inputs(spark, root).days())


def first_day_over_threshold(spark: SparkSession, root: str) -> DataFrame:
    return cases.first_day_over_threshold(Inputs(spark, root).days())


def area_centroids(spark: SparkSession, root: str) -> DataFrame:
    return derived.centroids_of(Inputs(spark, root).tables)


# Testing reports ------------------------------------------------------------------


def positivity_trend(spark: SparkSession, root: str) -> DataFrame:
    return testing.positivity_trend(Inputs(spark, root).tests())


def top_testing_states(spark: SparkSession, root: str) -> DataFrame:
    return testing.top_testing_states(Inputs(spark, root).tests())


def total_positive(spark: SparkSession, root: str) -> DataFrame:
    return testing.total_positive(Inputs(spark, root).tests())


def total_tested(spark: SparkSession, root: str) -> DataFrame:
    return testing.total_tested(Inputs(spark, root).tests())


def positivity_map(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return testing.positivity_map(inputs.tests(), inputs.landing.state_places())


def _testing_dashboard(spark: SparkSession, root: str, name: str, selections: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """All testing reports, stored under ``name``, and the stored table that they share."""
    landing = Inputs(spark, root).landing
    tests = states_daily_tests(spark, root)
    return refresh.store(spark, _store_root(spark), name, dashboards.testing_dashboard(tests, landing.state_places(), selections)), tests


def testing_reports(spark: SparkSession, root: str) -> DataFrame:
    """Computes and stores every testing report; returns the headline figures."""
    reports, tests = _testing_dashboard(spark, root, "testing_dashboard", None)
    return dashboards.testing_headlines(reports, tests.agg(F.max("date")).scalar())


def state_selection_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every testing report under each saved selection of states."""
    return _testing_dashboard(spark, root, "state_selection_reports", Inputs(spark, root).landing.selections("tests"))[0]


def leaderboard_measures(spark: SparkSession, root: str) -> DataFrame:
    return testing.leaderboard_measures(testing.top_testing_states(Inputs(spark, root).tests()))


def map_labels(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return testing.map_labels(testing.positivity_map(inputs.tests(), inputs.landing.state_places()))


def positivity_trend_by_state(spark: SparkSession, root: str) -> DataFrame:
    return testing.positivity_trend_by_state(Inputs(spark, root).tests())


def tests_latest_by_state(spark: SparkSession, root: str) -> DataFrame:
    return testing.tests_latest_by_state(Inputs(spark, root).tests())


def cases_vs_tests_by_state(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return testing.cases_vs_tests_by_state(inputs.tests(), inputs.clean())


def fill_missing_days(spark: SparkSession, root: str) -> DataFrame:
    return testing.fill_missing_days(Inputs(spark, root).tests())


# Quality reports ------------------------------------------------------------------


def duplicate_series_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_series_keys(Inputs(spark, root).landing.raw_counters())


def stale_series(spark: SparkSession, root: str) -> DataFrame:
    return quality.stale_series(Inputs(spark, root).tables)


def negative_corrections(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_corrections(Inputs(spark, root).clean())


def unknown_state_codes(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return quality.unknown_state_codes(inputs.tables, inputs.landing.feed(), inputs.landing.state_names())


def tests_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.tests_date_gaps(Inputs(spark, root).landing.feed())


def feed_revisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.feed_revisions(Inputs(spark, root).landing.feed())


def counters_header_check(spark: SparkSession, root: str) -> DataFrame:
    landing = Inputs(spark, root).landing
    raw = landing.raw_counters()
    return quality.counters_header_check({m: (COUNTER_TABLES[m], raw[m]) for m in raw})


def locations_per_country_approx(spark: SparkSession, root: str) -> DataFrame:
    conf = [t for t in Inputs(spark, root).tables if t.var_name == "conf"][0]
    return quality.locations_per_country_approx(conf.frame)


# Stored runs ----------------------------------------------------------------------


def _store_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/casetally/tables"


def clean_data(spark: SparkSession, root: str) -> DataFrame:
    """Builds clean_data and stores it as a new snapshot; returns the stored rows."""
    inputs = Inputs(spark, root)
    return refresh.store_clean_data(spark, _store_root(spark), inputs.tables, inputs.landing.state_names())


def days_since(spark: SparkSession, root: str) -> DataFrame:
    """Builds days_since and stores it as a new snapshot; returns the stored rows."""
    return refresh.store(spark, _store_root(spark), "days_since", Inputs(spark, root).days())


def states_daily_tests(spark: SparkSession, root: str) -> DataFrame:
    """Builds states_daily_tests and stores it as a new snapshot; returns the stored rows."""
    return refresh.store(spark, _store_root(spark), "states_daily_tests", Inputs(spark, root).tests())


def clean_data_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Builds clean_data from the landed CSV files and stores it; returns the stored rows."""
    landing = Inputs(spark, root).landing
    rows = deliveries.clean_data_from_files(landing.table("counter_files"), landing.state_names())
    return refresh.store(spark, _store_root(spark), "clean_data_from_files", rows).select(*CLEAN_DATA.names)


def states_daily_tests_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Builds states_daily_tests from the feed's successful answers and stores it; returns the stored rows."""
    landing = Inputs(spark, root).landing
    feed = feed_from_payloads(landing.table("feed_responses").where("status = 200"))
    return refresh.store(spark, _store_root(spark), "states_daily_tests_from_responses", derived.states_daily_tests(feed, landing.state_names()))


def active_cases_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Active cases and fatality rate of each country on the last day that all its metrics reach."""
    return deliveries.active_cases_by_country(Inputs(spark, root).landing.table("counter_files"))


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """How the landed CSV files differ from the wide tables that they are to replace, for each location."""
    inputs = Inputs(spark, root)
    return deliveries.delivery_reconciliation(inputs.landing.table("counter_files"), inputs.tables)


def renamed_locations(spark: SparkSession, root: str) -> DataFrame:
    """The known region behind each region name that the landed CSV files spell in a new way."""
    inputs = Inputs(spark, root)
    return deliveries.renamed_locations(inputs.landing.table("counter_files"), inputs.tables)


def reporting_completeness_by_delay(spark: SparkSession, root: str) -> DataFrame:
    """How complete each state's daily test counts are zero to six days after the day."""
    answers = Inputs(spark, root).landing.table("feed_responses").where("status = 200")
    return delays.reporting_completeness_by_delay(parse_feed(feed_from_payloads(answers)))


def death_lag_by_country(spark: SparkSession, root: str) -> DataFrame:
    """By how many days deaths trail confirmed cases in each country."""
    return delays.death_lag_by_country(Inputs(spark, root).tables)


def corrected_trend_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each area with downward corrections spread over the earlier days."""
    inputs = Inputs(spark, root)
    return corrections.corrected_trend_by_area(inputs.tables, inputs.landing.state_names())


def affected_locations_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Stores a summary of each country and month, and answers every span of months from the summaries alone."""
    confirmed = next(t for t in Inputs(spark, root).tables if t.var_name == "conf")
    return periods.affected_by_period(refresh.store(spark, _store_root(spark), "affected_summaries", periods.affected_summaries(confirmed)))


def new_cases_nearby(spark: SparkSession, root: str) -> DataFrame:
    """New confirmed cases of the last seven days within 100 km of every location."""
    return places.new_cases_nearby(next(t for t in Inputs(spark, root).tables if t.var_name == "conf"))


def nearest_state_for_unknown_codes(spark: SparkSession, root: str) -> DataFrame:
    """The nearest location's state for home locations whose own cannot be decoded."""
    inputs = Inputs(spark, root)
    return places.nearest_state_for_unknown_codes(inputs.tables, inputs.landing.state_names())


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole run: rebuild and store the three derived tables; one row per table with its count."""
    inputs = Inputs(spark, root)
    return refresh.daily_refresh(spark, inputs.tables, inputs.landing.feed(), inputs.landing.state_names(),
                                 _store_root(spark))


def tests_feed_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upserts the landed feed into the stored current-records table of that feed and returns it."""
    base, _ = _stream_dirs(spark, "feed_merge", root)
    return refresh.merge_feed(spark, Inputs(spark, root).landing.feed(), base)


def export_derived_csv(spark: SparkSession, root: str) -> DataFrame:
    """Stores the derived tables, writes them as CSV folders and checks the read-back."""
    inputs = Inputs(spark, root)
    store_root = _store_root(spark)
    clean = refresh.store_clean_data(spark, store_root, inputs.tables, inputs.landing.state_names())
    days = refresh.store(spark, store_root, "days_since", derived.days_since(clean))
    tests = refresh.store(spark, store_root, "states_daily_tests", inputs.tests())
    return export.export_and_verify(spark, {
        "clean_data": (clean, CLEAN_DATA),
        "days_since": (days, DAYS_SINCE),
        "states_daily_tests": (tests, STATES_DAILY_TESTS),
    }, f"{shared_dir(spark)}/casetally/csv")


# Forecasts ------------------------------------------------------------------------


def confirmed_forecast_fixed(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.confirmed_forecast_fixed(Inputs(spark, root).clean())


def holt_forecast_by_area(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.holt_forecast_by_area(Inputs(spark, root).clean())


def confirmed_forecast_auto(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.confirmed_forecast_auto(Inputs(spark, root).clean())


def area_forecast_auto(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.area_forecast_auto(Inputs(spark, root).clean())


def forecast_auto_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far the fixed and the automatic forecast miss each area's last 14 days."""
    return forecasts.forecast_auto_accuracy(Inputs(spark, root).clean())


def daily_new_forecast_by_area(spark: SparkSession, root: str) -> DataFrame:
    """New confirmed cases of each area and their automatic forecast from the last, often incomplete day on."""
    return forecasts.daily_new_forecast_by_area(Inputs(spark, root).clean())


def holt_measured_bands_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Fixed Holt forecast of each area, with bands measured from its own past errors."""
    return forecasts.holt_measured_bands_by_area(Inputs(spark, root).clean())


# Latest dates ---------------------------------------------------------------------


def latest_report_date(spark: SparkSession, root: str) -> DataFrame:
    """The latest date of clean_data and of states_daily_tests, with its coverage."""
    inputs = Inputs(spark, root)
    return derived.latest_report_date(inputs.tables, inputs.tests())


# Streams --------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    """Sink and checkpoint folders of a stream, one pair per landing folder."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    base = f"{shared_dir(spark)}/casetally/streams/{name}-{tag}"
    return base, f"{base}/_checkpoint"


def counters_stream_long(spark: SparkSession, root: str) -> DataFrame:
    """Streams the landed wide tables into a long table of location, metric, date and count."""
    base, checkpoint = _stream_dirs(spark, "counters_long", root)
    sources = {m: stream_jobs.landing_place(spark, f"{root}/{t}.parquet") for m, t in COUNTER_TABLES.items()}
    return stream_jobs.counters_stream_long(spark, sources, f"{base}/data", checkpoint)


def tests_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Keeps a stored current-records table of the feed up to date as records land."""
    base, checkpoint = _stream_dirs(spark, "tests_merge", root)
    return stream_jobs.tests_stream_merge(spark, *stream_jobs.landing_place(spark, f"{root}/state_tests.parquet"), base, checkpoint)


def tests_stream_state_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running latest testing totals per state from the feed read as a stream."""
    base, checkpoint = _stream_dirs(spark, "tests_totals", root)
    return stream_jobs.tests_stream_state_totals(spark, *stream_jobs.landing_place(spark, f"{root}/state_tests.parquet"),
                                                 f"{root.rstrip('/')}/state_names.parquet", base, checkpoint)


def landed_files_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    """Country totals per metric and day, kept current as CSV files of the counters land."""
    base, checkpoint = _stream_dirs(spark, "file_totals", root)
    return stream_jobs.landed_files_stream_totals(spark, *stream_jobs.landing_place(spark, f"{root}/counter_files.parquet"), base, checkpoint)


def states_daily_tests_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keeps states_daily_tests current as answers of the feed land, late revisions included."""
    base, checkpoint = _stream_dirs(spark, "daily_tests", root)
    place = stream_jobs.landing_place(spark, f"{root}/feed_responses.parquet")
    return stream_jobs.states_daily_tests_stream(spark, *place, Inputs(spark, root).landing.state_names(), base, checkpoint)
