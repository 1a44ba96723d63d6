import datetime as dt

import pytest
from pyspark.sql import functions as F

from casetally.plans import cases, derived, testing
from tests.inputs import DAYS, default_state_names, feed, wide_tables


@pytest.fixture(scope="module")
def clean(spark):
    return derived.clean_data(wide_tables(spark), default_state_names(spark)).cache()


def series(clean, region, country, metric="conf"):
    rows = clean.where(F.col("region").eqNullSafe(F.lit(region)) & (F.col("country") == country)
                       & (F.col("var_name") == metric)).orderBy("date").collect()
    return rows


def test_long_rows_and_changes(clean):
    assert clean.count() == 80
    expected = {
        ("Beijing", "China"): ([0, 5, 0, 20], [0, 0, 5, 0], "China", (35.0, 114.0), 0),
        ("Georgia", "US"): ([0, 0, 2, 3], [0, 0, 0, 2], "Georgia", (33.0, -84.0), 0),
        ("Hubei", "China"): ([0, 30, 80, 60], [0, 0, 30, 80], "China", (35.0, 114.0), 0),
        ("King County, WA", "US"): ([0, 1, 28, -5], [0, 0, 1, 28], "Washington", (47.0, -121.0), 1),
        ("London, ON", "Canada"): ([0, 1, 0, 0], [0, 0, 1, 0], "Canada", (43.0, -81.0), 1),
        ("Washington", "US"): ([0, 40, 30, 20], [0, 0, 40, 30], "Washington", (47.0, -121.0), 0),
        ("Washington, D.C.", "US"): ([0, 0, 1, 1], [0, 0, 0, 1], "Washington, D.C.", (39.0, -77.0), 1),
        (None, "Georgia"): ([0, 0, 0, 1], [0, 0, 0, 0], "Georgia", (42.0, 43.0), 0),
        (None, "Italy"): ([0, 3, 0, 0], [0, 0, 3, 0], "Italy", (43.0, 12.0), 0),
        (None, "Korea, South"): ([0, 1, -2, 52], [0, 0, 1, -2], "Korea, South", (36.0, 128.0), 0),
    }
    for (region, country), (t0, t1, area, centroid, city) in expected.items():
        rows = series(clean, region, country)
        assert [r.date for r in rows] == DAYS
        assert [r.new_cases_t0 for r in rows] == t0, (region, country)
        assert [r.new_cases_t1 for r in rows] == t1, (region, country)
        assert {r.final_state for r in rows} == {area}
        assert {(r.state_lat, r.state_long) for r in rows} == {centroid}
        assert {r.city for r in rows} == {city}


def test_null_cell_kept(clean):
    assert [r.var for r in series(clean, None, "Italy")] == [0, 3, None, 20]


def test_days_since_offsets(clean):
    days = derived.days_since(clean)
    conf = {}
    for r in days.where("var_name = 'conf'").orderBy("country", "date").collect():
        conf.setdefault(r.country, []).append((r.var, r.days_since_100))
    assert conf["China"] == [(95, -1), (130, 0), (210, 1), (290, 2)]
    assert conf["US"] == [(1, -2), (42, -1), (103, 0), (122, 1)]
    assert conf["Korea, South"] == [(99, -2), (100, -1), (98, 0), (150, 1)]
    assert conf["Italy"] == [(0, -4), (3, -3), (0, -2), (20, -1)]
    assert conf["Canada"][-1] == (1, -1)
    assert conf["Georgia"] == [(0, -4), (0, -3), (0, -2), (1, -1)]
    assert days.where("var_name = 'death'").where(F.col("days_since_100").isNotNull()).count() == 0


def test_case_reports(clean):
    assert cases.total_confirmed(clean).first()[0] == 122
    assert cases.total_confirmed(clean, selection=["Washington"]).first()[0] == 115
    assert [r.new_cases_t0 for r in cases.daily_new_confirmed(clean).orderBy("date").collect()] == [0, 41, 61, 19]
    growth = cases.growth_rate_trend(clean, start=dt.date(2020, 1, 1)).orderBy("date").collect()
    assert [r.growth_rate is None for r in growth[:2]] == [True, True]
    assert growth[2].growth_rate == pytest.approx(1.487805, abs=1e-6)
    assert growth[3].growth_rate == pytest.approx(0.311475, abs=1e-6)
    assert growth[2].above_baseline is True and growth[3].above_baseline is False
    top_new = [(r.position, r.final_state, r.new_cases) for r in cases.top_new_areas(clean).orderBy("position").collect()]
    assert top_new == [(1, "Washington", 15), (2, "Georgia", 3), (3, "Washington, D.C.", 1)]
    top_total = [(r.final_state, r.var) for r in cases.top_total_areas(clean).orderBy("position").collect()]
    assert top_total == [("Washington", 115), ("Georgia", 5), ("Washington, D.C.", 2)]


def test_total_deaths_names_single_area(clean):
    row = cases.total_deaths(clean, selection=["Georgia"]).first()
    assert (row.total_deaths, row.final_state) == (5, "Georgia")
    assert cases.total_deaths(clean).first().final_state == "*"
    none = cases.total_deaths(clean, selection=["Nowhere"]).first()
    assert none.total_deaths is None and none.final_state is None


def test_latest_slice_equals_filter(spark, clean):
    tables = wide_tables(spark)
    latest = derived.latest_date(tables)
    sliced = derived.clean_data(tables, default_state_names(spark), dates=[latest])
    assert sorted(sliced.collect()) == sorted(clean.where(F.col("date") == latest).collect())


def test_states_daily_tests(spark):
    tests = derived.states_daily_tests(feed(spark), default_state_names(spark))
    rows = {(r.state, r.date): r for r in tests.collect()}
    d = lambda day: dt.date(2020, 3, day)
    ny = [rows[("NY", d(i))] for i in (1, 2, 3, 5)]
    assert [r.daily_new_tst_rcrd for r in ny] == [None, 80, 220, 300]
    assert [r.daily_new_tst_rcrd_t1 for r in ny] == [None, None, 80, 220]
    assert [r.daily_new_positive for r in ny] == [None, None, None, 80]
    assert [r.daily_new_positive_t1 for r in ny] == [None, None, None, None]
    assert [r.positive for r in ny] == [20, 0, 120, 200]
    assert [r.days_since_100 for r in ny] == [-2, -1, 0, 1]
    assert {r.full_state for r in ny} == {"New York"}
    assert rows[("GU", d(5))].full_state is None and rows[("GU", d(5))].days_since_100 == -1
    assert [rows[("WA", d(i))].days_since_100 for i in (1, 2)] == [0, 1]
    assert rows[("WA", d(2))].daily_new_positive == 30
    assert testing.total_positive(tests).first()[0] == 200
    assert testing.total_tested(tests).first()[0] == 700
    trend = testing.positivity_trend(tests).orderBy("date").collect()
    assert [round(r.positivity, 6) for r in trend] == [0.2, 0.156627, 0.3, 0.285714]
    assert [r.new_tests for r in trend] == [None, 230, 220, 300]


def test_latest_revision_wins(spark):
    # made-up resends: the same day three times, checked at different hours
    rows = [("NY", 20200301, 10, 100, "2020-03-01T10:00:00Z"), ("NY", 20200301, 12, 120, "2020-03-01T20:00:00Z"),
            ("NY", 20200301, 11, 110, None), ("NY", 20200301, 12, 120, "2020-03-01T20:00:00Z"),
            ("NY", 20209999, 1, 1, None)]
    from casetally.schemas import FEED

    df = spark.createDataFrame([(s, d, p, None, None, None, None, t, c) for s, d, p, t, c in rows], FEED)
    out = derived.states_daily_tests(df, default_state_names(spark)).collect()
    assert len(out) == 1 and (out[0].positive, out[0].total) == (12, 120)


def test_pair_selection_matches_nulls_and_ignores_repeats(clean):
    picked = cases.selection_trend(clean, [("Italy", "Italy"), ("US", "Georgia"), ("US", "Georgia")])
    rows = {(r.country, r.date): r.var for r in picked.collect()}
    assert rows[("US", DAYS[-1])] == 5 and rows[("Italy", DAYS[0])] == 0
    assert {c for c, _ in rows} == {"Italy", "US"}
    assert cases.selection_trend(clean, []).count() == cases.selection_trend(clean).count()


def test_null_area_selection(spark):
    schema = "region string, country string, lat double, long double, `1/22/20` bigint"
    # made-up home row with no region: its area is null and a None in the selection picks it
    df = spark.createDataFrame([(None, "US", 1.0, 1.0, 7), ("Georgia", "US", 2.0, 2.0, 3)], schema)
    from casetally.sources.counters import as_counter_table

    clean = derived.clean_data([as_counter_table(df, "conf")], default_state_names(spark))
    assert cases.total_confirmed(clean, selection=[None]).first()[0] == 7
    assert cases.total_confirmed(clean, selection=[None, "Georgia"]).first()[0] == 10


def test_drill_levels(clean):
    rows = cases.drill_totals(clean).where("var_name = 'conf'").collect()
    by = {(r.level, r.country, r.final_state): r.var for r in rows}
    assert by[("all", None, None)] == 122 + 290 + 1 + 150 + 1 + 20
    assert by[("country", "US", None)] == 122
    assert by[("area", "US", "Washington")] == 115
