import datetime as dt

import numpy as np
import pytest

from casetally.operators.forecast import Z99, daily_series, fit_auto, holt_forecast, season_length
from casetally.plans.forecasts import daily_new_forecast_by_area, forecast_auto_accuracy, holt_measured_bands_by_area


def holt_brute(y, alpha, beta, horizon):
    level, trend, errs = y[0], 0.0, []
    for v in y[1:]:
        e = v - level - trend
        level += trend + alpha * e
        trend += beta * e
        errs.append(e)
    out = []
    for h in range(1, horizon + 1):
        est = level + h * trend
        if errs:
            var = np.mean(np.square(errs)) * (1 + sum((alpha + beta * j) ** 2 for j in range(1, h)))
            half = Z99 * np.sqrt(var)
        else:
            half = None
        out.append((est, half))
    return out


def series_df(spark, rows):
    return spark.createDataFrame(rows, "key string, date date, y double")


def test_holt_known_numbers(spark):
    start = dt.date(2020, 3, 1)
    df = series_df(spark, [("a", start + dt.timedelta(days=i), v) for i, v in enumerate([10.0, 20.0, 40.0, 50.0])])
    out = holt_forecast(daily_series(df, ["key"], "date", "y"), ["key"], 0.5, 0.25, 2).orderBy("date").collect()
    assert out[0].estimate == pytest.approx(54.84375)
    assert out[1].estimate == pytest.approx(66.25)
    assert out[0].upper - out[0].estimate == pytest.approx(41.4945, abs=1e-3)
    assert out[1].upper - out[1].estimate == pytest.approx(51.8681, abs=1e-3)
    assert out[0].date == dt.date(2020, 3, 5)


def test_holt_matches_brute_force_with_gaps_and_single_points(spark):
    rng = np.random.default_rng(7)
    start = dt.date(2020, 1, 1)
    rows, truth = [], {}
    for k in range(6):
        n = int(rng.integers(1, 30))
        days = sorted(set(int(d) for d in rng.integers(0, 40, n)))
        vals = {d: float(rng.integers(0, 1000)) for d in days}
        for d, v in vals.items():
            rows.append((f"s{k}", start + dt.timedelta(days=d), v))
        full = [vals.get(d, 0.0) for d in range(days[0], days[-1] + 1)]
        truth[f"s{k}"] = holt_brute(full, 0.5, 0.25, 14)
    out = holt_forecast(daily_series(series_df(spark, rows), ["key"], "date", "y"), ["key"], 0.5, 0.25, 14)
    got = {}
    for r in out.orderBy("key", "date").collect():
        got.setdefault(r.key, []).append((r.estimate, None if r.upper is None else r.upper - r.estimate))
    for key, expected in truth.items():
        for (e1, h1), (e2, h2) in zip(got[key], expected):
            assert e1 == pytest.approx(e2)
            assert (h1 is None) == (h2 is None)
            if h1 is not None:
                assert h1 == pytest.approx(h2)


def test_the_model_fits_the_series():
    rng = np.random.default_rng(4)
    days = np.arange(70)
    noise = [fit_auto(100 + rng.normal(0, 5, 70))[0] for _ in range(20)]
    assert noise.count("level") >= 16
    weekly = 200 + 40 * np.sin(2 * np.pi * days / 7) + rng.normal(0, 2, 70)
    assert fit_auto(weekly)[0] == "season"
    assert fit_auto(3.0 * days + rng.normal(0, 0.5, 70))[0] == "trend"


@pytest.mark.parametrize("unit", [1e-6, 1e-3, 1e6])
def test_a_change_of_unit_changes_only_the_unit(unit):
    y = np.array([float(i * 3 + (i % 7) * 5) for i in range(60)])
    name, season, est, half = fit_auto(y, 14)
    again = fit_auto(y * unit, 14)
    assert again[:2] == (name, season) and np.allclose(again[2], est * unit) and np.allclose(again[3], half * unit) and np.all(half >= 0)


def test_accuracy_compares_with_days_that_the_forecasts_never_saw(spark):
    start = dt.date(2020, 3, 1)
    rows = [("X", area, "conf", start + dt.timedelta(days=i), 10 * i + 5 * (i >= 26)) for area, n in (("long", 40), ("short", 14)) for i in range(n)]
    clean = spark.createDataFrame(rows, "country string, final_state string, var_name string, date date, var bigint")
    found = {r.final_state: r for r in forecast_auto_accuracy(clean).collect()}
    estimates = [e for e, _ in holt_brute([10.0 * i for i in range(26)], 0.5, 0.25, 14)]
    assert found["long"].held_out_from == start + dt.timedelta(days=26)
    assert found["long"].holt_mae == pytest.approx(np.mean([abs(e - 10 * i - 5) for i, e in enumerate(estimates, 26)]), abs=1e-5)
    assert found["long"].auto_model == "trend" and found["long"].auto_mae == pytest.approx(5, abs=0.5)
    assert found["short"][2:] == (None, None, None, None)


def test_daily_series_fills_zero(spark):
    df = series_df(spark, [("a", dt.date(2020, 1, 1), 5.0), ("a", dt.date(2020, 1, 3), 7.0)])
    row = daily_series(df, ["key"], "date", "y").first()
    assert list(row.ys) == [5.0, 0.0, 7.0]
    assert row.first_date == dt.date(2020, 1, 1) and row.last_date == dt.date(2020, 1, 3)


@pytest.mark.parametrize("days", [2, 5, 7, 12, 14])
def test_a_line_with_a_pattern_goes_on(days):
    rng = np.random.default_rng(days)
    for repeats in (10, 17):
        pattern, t = np.append(rng.integers(0, 9, days - 1), 12), np.arange(days * repeats + 15)
        y = 2.5 * t + 40 + pattern[t % days]
        fit = fit_auto(y[:-14])
        assert fit.season == days
        assert np.allclose(fit.estimates, y[-14:], atol=0.05 * np.ptp(pattern))


def test_noise_has_no_season():
    rng = np.random.default_rng(2)
    assert sum(season_length(rng.normal(0, 5, n)) is not None for n in (20, 70, 300) for _ in range(50)) <= 3
    assert season_length(np.arange(90) ** 2.0) is None and season_length(np.zeros(90)) is None and season_length(np.ones(3)) is None


def test_growing_weekly_series_are_forecast_like_a_line_with_weekday_means():
    rng, ours, line = np.random.default_rng(5), [], []
    t = np.arange(154)
    design = np.column_stack([np.eye(7)[t % 7], t])
    for _ in range(20):
        y = 4 * t + np.tile(rng.normal(0, 20, 7), 22) + rng.normal(0, 2, 154)
        ours.append(np.abs(fit_auto(y[:140]).estimates - y[140:]).mean())
        line.append(np.abs(design[140:] @ np.linalg.lstsq(design[:140], y[:140], rcond=None)[0] - y[140:]).mean())
    assert np.mean(ours) < 1.2 * np.mean(line)


def clean_rows(spark, series, value):
    start = dt.date(2020, 3, 1)
    rows = [("X", area, "conf", start + dt.timedelta(days=i), v) for area, ys in series.items() for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, f"country string, final_state string, var_name string, date date, {value} bigint")


def test_the_last_day_is_forecast_and_changes_nothing(spark):
    weekly = [10 * i + (i % 7) ** 2 for i in range(90)]
    found = {}
    for r in daily_new_forecast_by_area(clean_rows(spark, {"a": weekly, "b": [*weekly[:-1], 9999], None: [5], "two": [4, 8]}, "new_cases_t0")).collect():
        found.setdefault(r.final_state, []).append(tuple(r)[2:])
    a, b = sorted(found["a"]), sorted(found["b"])
    assert a == b and len(a) == 89 + 14 and {r[5] for r in a} == {7}
    estimates = [r for r in a if r[1] == "Estimate"]
    assert [r[0] for r in estimates] == [dt.date(2020, 3, 1) + dt.timedelta(days=i) for i in range(89, 103)]
    assert [r[2] for r in estimates] == pytest.approx([10 * i + (i % 7) ** 2 for i in range(89, 103)], abs=1)
    assert all(r[3] <= r[2] <= r[4] for r in estimates)
    assert [r[1:] for r in found[None]] == [("Estimate", None, None, None, None)] * 14
    assert sorted(found["two"])[0][1:] == ("Actual", 4.0, None, None, None) and len(found["two"]) == 15


def test_measured_bands_equal_forecasts_made_one_by_one(spark):
    rng = np.random.default_rng(3)
    series = {"long": np.cumsum(rng.integers(0, 50, 130)).tolist(), "twin": np.cumsum(rng.integers(0, 9, 130)).tolist(), "short": [3, 9, 4], None: [7]}
    found = {(r.final_state, (r.date - dt.date(2020, 3, 1)).days): tuple(r)[3:] for r in holt_measured_bands_by_area(clean_rows(spark, series, "var")).collect()}
    assert len(found) == 4 * 14
    for area, ys in series.items():
        for h in range(1, 15):
            estimate = holt_brute(ys, 0.5, 0.25, h)[-1][0]
            errors = sorted(abs(holt_brute(ys[: t + 1], 0.5, 0.25, h)[-1][0] - ys[t + h]) for t in range(1, len(ys) - h))
            width = next((e for i, e in enumerate(errors, 1) if 100 * i >= 99 * len(errors)), None)
            got = found[area, len(ys) - 1 + h]
            assert got[0] == pytest.approx(estimate, abs=1e-5) and got[3] == len(errors)
            assert got[1:3] == ((None, None) if width is None else pytest.approx((estimate - width, estimate + width), abs=1e-5))
