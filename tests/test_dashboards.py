import datetime as dt

from pyspark.sql import functions as F

from casetally.plans import cases, dashboards, derived, testing
from tests.inputs import DAYS, default_state_names, feed, wide_tables

# Made-up selections: one area, a repeated one with a null member, and one that no row matches.
SELECTIONS = [(1, "Washington"), (2, "Georgia"), (2, "Georgia"), (2, None), (2, "Washington"), (3, "washington ")]


def rows_of(found, report, selection, columns):
    return sorted((tuple(r[c] for c in columns) for r in found if r.report == report and r.selection_id == selection), key=str)


def test_case_reports_under_each_selection(spark):
    clean = derived.clean_data(wide_tables(spark, ("conf", "death", "recovered")), default_state_names(spark)).cache()
    chosen = spark.createDataFrame(SELECTIONS, "selection_id bigint, member string")
    days = dashboards.area_days(clean).cache()
    found = dashboards.case_dashboard(days, DAYS[-1], DAYS[-1], chosen).collect()
    for selection in {s for s, _ in SELECTIONS}:
        members = [m for s, m in SELECTIONS if s == selection]
        for name in ("total_confirmed", "total_deaths", "total_recovered", "confirmed_trend", "death_trend", "recovered_trend",
                     "daily_new_confirmed", "growth_rate_trend", "top_new_areas", "top_total_areas"):
            alone = getattr(cases, name)(clean, selection=members)
            assert rows_of(found, name, selection, alone.columns) == sorted(map(tuple, alone.collect()), key=str), (name, selection)
    layer = cases.area_map(clean)
    assert rows_of(found, "area_map", None, layer.columns) == sorted(map(tuple, layer.collect()), key=str)
    assert rows_of(found, "total_confirmed", 1, ["total_confirmed"]) == [(115,)]
    assert rows_of(found, "total_deaths", 3, ["total_deaths", "final_state"]) == [(None, None)]
    everything = dashboards.case_dashboard(days, DAYS[-1], DAYS[-1])
    assert tuple(dashboards.case_headlines(everything, DAYS[-1]).first()) == (DAYS[-1], 122, 122, 122)


def test_testing_reports_under_each_selection(spark):
    tests = derived.states_daily_tests(feed(spark), default_state_names(spark)).cache()
    places = spark.createDataFrame([("NY", 43.0, -75.0)], "code string, lat double, long double")
    chosen = spark.createDataFrame([(1, "NY"), (2, "WA"), (2, None), (3, "ny")], "selection_id bigint, member string")
    found = dashboards.testing_dashboard(tests, places, chosen).collect()
    for selection, members in ((1, ["NY"]), (2, ["WA"]), (3, ["ny"])):
        for name in ("positivity_trend", "top_testing_states", "total_positive", "total_tested"):
            alone = getattr(testing, name)(tests, members)
            assert rows_of(found, name, selection, alone.columns) == sorted(map(tuple, alone.collect()), key=str), (name, selection)
    assert rows_of(found, "total_positive", 1, ["positive"]) == [(200,)]
    assert len(rows_of(found, "positivity_map", None, ["state"])) == 2
    head = dashboards.testing_headlines(dashboards.testing_dashboard(tests, places), tests.agg(F.max("date")).scalar()).first()
    assert tuple(head)[:3] == (dt.date(2020, 3, 5), 200, 700)


def test_many_overlapping_selections_share_their_sums(spark):
    """Made-up areas in 300 selections that overlap: the trends equal plain sums."""
    start, areas = dt.date(2020, 3, 1), [f"a{i}" for i in range(12)]
    rows = [("US", a, m, 1.0, 2.0, start + dt.timedelta(days=d), i * 7 + d, i + d, d) for i, a in enumerate(areas) for m in ("conf", "death", "recovered") for d in range(3)]
    days = spark.createDataFrame(rows, "country string, final_state string, var_name string, state_lat double, state_long double, date date, var bigint, new_cases_t0 bigint, new_cases_t1 bigint")
    held = {s: {a for i, a in enumerate(areas) if (s >> (i // 6)) & 1} for s in range(1, 301)}  # areas lie in the same selections by sixes
    chosen = spark.createDataFrame([(s, a) for s, members in held.items() for a in members], "selection_id bigint, member string")
    last = start + dt.timedelta(days=2)
    found = dashboards.case_dashboard(days, last, last, chosen).where("report = 'confirmed_trend'").collect()
    wanted = {(s, start + dt.timedelta(days=d)): sum(i * 7 + d for i, a in enumerate(areas) if a in members) for s, members in held.items() if members for d in range(3)}
    assert {(r.selection_id, r.date): r["var"] for r in found} == wanted and len(found) == len(wanted)


def test_weekly_average_needs_seven_days(spark):
    start = dt.date(2020, 3, 1)
    days = [i for i in range(16) if i != 14]  # the fifteenth day is missing
    rows = [("X", None, "conf", start + dt.timedelta(days=i), i) for i in days]
    clean = spark.createDataFrame(rows, "country string, final_state string, var_name string, date date, new_cases_t0 bigint")
    found = {(r.date - start).days: (r.average_7d, r.week_growth) for r in cases.weekly_average_by_area(clean).collect()}
    assert found[5] == (None, None) and found[6] == (3.0, None)
    assert found[13] == (10.0, 10 / 3) and found[15] == (None, None)
