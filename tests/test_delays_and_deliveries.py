"""Reports on delays, deliveries and spellings against plain counting; all rows are made up for the test."""

import datetime as dt
import random

import numpy as np
import pytest

from casetally.operators.spelling import closest_names
from casetally.plans.delays import best_lag, death_lag_by_country, reporting_completeness_by_delay
from casetally.sources.counters import as_counter_table

START = dt.date(2020, 3, 1)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_closest_names_equal_all_comparisons(spark):
    r = random.Random(6)
    word = lambda n: "".join(r.choice("abcé 日") for _ in range(n))
    known = [(r.choice("XY"), word(r.randint(0, 14))) for _ in range(60)] + [("X", "Kent County, WA"), ("X", "KENT County, WA "), ("Y", None)]
    change = lambda s: "".join(r.choice([c, c, c, c, c, "", c + "z", "q"]) for c in s)
    asked = [(c, change(n or "")) for c, n in known] + [("X", "\tkent county, wa"), ("Z", "alone"), ("X", ""), ("Y", "w" * 30)]
    asked = [*{a for a in asked if a not in known}]
    schema = "country string, region string"
    found = closest_names(spark.createDataFrame(asked, schema), spark.createDataFrame(known, schema), "country", "region", steps=(1, 3)).collect()
    plain = lambda s: s.strip().lower()
    wanted = []
    for country, name in asked:
        best = min(((distance(plain(name), plain(k)), k.encode(), k) for c, k in known if c == country and k is not None), default=(None, None, None))
        wanted.append((country, name, best[2], best[0]))
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_names_of_one_large_group_are_compared_in_several_tasks(spark):
    known = spark.range(400).selectExpr("'X' AS country", "concat('place', id * id * 7919) AS region")
    asked = spark.createDataFrame([("X", "nothing like the others at all")], "country string, region string")
    plan = closest_names(asked, known, "country", "region")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(country" in plan and "_share" in plan
    assert closest_names(asked, known, "country", "region").count() == 1


IDS = "region string, country string, lat double, long double, "


def test_completeness_equals_counting_one_by_one(spark):
    r = random.Random(8)
    rows = []
    for _ in range(700):
        day = r.randint(0, 24)
        checked = r.choice([None, *[dt.datetime(2020, 3, 1, 12) + dt.timedelta(days=day + r.randint(-1, 9), hours=r.randint(-12, 11)) for _ in range(9)]])
        rows.append((r.choice("AB"), START + dt.timedelta(days=day), r.choice([None, *[r.randint(0, 3000) for _ in range(9)]]), checked))
    found = reporting_completeness_by_delay(spark.createDataFrame(rows, "state string, date date, total long, dateChecked timestamp")).collect()
    valid = [(s, d, t, c) for s, d, t, c in rows if c and t is not None and c.date() >= d]
    last = max(c.date() for *_, c in valid)

    def total(state, day, most=999):
        return max(((c, t) for s, d, t, c in valid if (s, d) == (state, day) and (c.date() - d).days <= most), default=(None, None))[1]

    wanted = {}
    for state in "AB":
        for most in range(7):
            days = [d for d in {d for s, d, *_ in valid if s == state} if (last - d).days >= 7]
            sums = [(total(state, d, most), total(state, d), total(state, d - dt.timedelta(days=1))) for d in days]
            sums = [x for x in sums if None not in x]
            if sums:
                known, final = (sum(x[i] - x[2] for x in sums) for i in (0, 1))
                wanted[state, most] = (len(sums), known, final, known / final if final else None)
    assert {(x.state, x.delay_days): tuple(x)[2:] for x in found} == wanted


def test_deaths_trail_cases(spark):
    r = np.random.default_rng(1)
    new = np.round(200 * np.exp(-((np.arange(120) - 50) / 15.0) ** 2) + r.integers(0, 20, 120)).astype(int)
    cases, deaths = np.cumsum(new).tolist(), np.cumsum(np.concatenate([np.zeros(12, int), 3 * new[:-12]])).tolist()
    names = ", ".join(f"`{START + dt.timedelta(days=i):%Y-%m-%d}` long" for i in range(120))
    table = lambda rows, metric: as_counter_table(spark.createDataFrame([(None, c, 0.0, 0.0, *v) for c, v in rows], IDS + names), metric)
    none = [None] * 120
    found = death_lag_by_country([table([("X", cases), ("X", cases), ("calm", none)], "conf"), table([("X", deaths), ("calm", cases)], "death"), table([("other", cases)], "recovered")])
    found = {x.country: tuple(x)[1:] for x in found.collect()}
    # The first day has no change, so the match is not quite whole.
    assert found["X"] == (12, pytest.approx(1.0, abs=1e-4)) and found["calm"] == found["other"] == (None, None)


def test_the_smallest_of_equal_lags():
    wave = np.tile([0.0, 1.0, 5.0, 2.0], 12)
    assert best_lag(wave, np.roll(wave, 3), 20) == (3, pytest.approx(1.0))
    assert best_lag(np.ones(9), np.arange(9.0), 5) == (None, None) and best_lag(np.zeros(0), np.zeros(0), 5) == (None, None)
