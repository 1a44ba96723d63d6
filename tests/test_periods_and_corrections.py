"""Monthly summaries of affected locations, and corrected trends, against plain counting; all rows are made up."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from casetally.plans.corrections import corrected_trend_by_area, never_falling
from casetally.plans.periods import affected_by_period, affected_summaries
from casetally.sources.counters import as_counter_table
from tests.inputs import default_state_names

IDS = "region string, country string, lat double, long double, "


def table(spark, rows, days):
    df = spark.createDataFrame(rows, IDS + ", ".join(f"`{d:%Y-%m-%d}` bigint" for d in days))
    return as_counter_table(df.repartition(3), "conf")


def test_affected_locations_in_every_span(spark):
    r = random.Random(1)
    days = [dt.date(2020, 1, 29) + dt.timedelta(days=9 * i) for i in range(12)]
    rows = [(r.choice([None, "", "A", *[f"r{i}" for i in range(900)]]), c, 0.0, 0.0, *[r.choice([None, 5, 5, 5, 5, 5, 5, 6]) for _ in days])
            for c, n in (("X", 2500), ("Y", 20), (None, 3)) for _ in range(n)]
    rows += [("A", "calm", 0.0, 0.0, *[9 - i for i in range(12)]), rows[0]]
    hit = {}
    for region, country, _, _, *vals in rows:
        for before, value, day in zip(vals, vals[1:], days[1:]):
            if None not in (before, value) and value > before:
                hit.setdefault((country, day.replace(day=1)), set()).add(region)
    months = sorted({d.replace(day=1) for d in days})
    found = {tuple(x)[:3]: x.locations for x in affected_by_period(affected_summaries(table(spark, rows, days))).collect()}
    assert len(found) == 4 * len(months) * (len(months) + 1) // 2
    for (country, low, high), estimate in found.items():
        exact = len(set().union(*[hit.get((country, m), set()) for m in months if low <= m <= high]))
        assert estimate == pytest.approx(exact, rel=0.05) and (exact or estimate == 0)


def test_never_falling_series_equal_a_search_over_all():
    """Optimal values are means of runs of counts, or the last count, so a search over those finds the best."""
    r = random.Random(2)
    for _ in range(60):
        counts = np.array([r.randint(0, 6) for _ in range(r.randint(1, 5))])
        means = sorted({float(np.mean(counts[i:j])) for i in range(len(counts)) for j in range(i + 1, len(counts) + 1)})
        options = (x for x in itertools.combinations_with_replacement([m for m in means if m <= counts[-1]], len(counts)) if x[-1] == counts[-1])
        best = min(sum((np.array(x) - counts) ** 2) for x in options)
        found = never_falling(counts)
        assert found[-1] == counts[-1] and np.all(np.diff(found) >= 0)
        assert sum((found - counts) ** 2) == pytest.approx(best)


def test_corrected_trend_adds_up_single_rows(spark):
    days = [dt.date(2020, 3, 1) + dt.timedelta(days=i) for i in range(5)]
    rows = [("Hubei", "China", 1.0, 1.0, None, 10, 20, None, 15), ("Anhui", "China", 1.0, 1.0, 1, 2, 3, 4, None), ("Kent County, WA", "US", 1.0, 1.0, *[None] * 5)]
    found = {(r.final_state, r.date.day): tuple(r)[4:] for r in corrected_trend_by_area([table(spark, rows, days)], default_state_names(spark)).collect()}
    assert [found["China", d] for d in range(1, 6)] == [(1, 1.0, 0.0), (12, 12.0, 1.0), (23, 18.0, 6.0), (4, 19.0, 1.0), (15, 19.0, 0.0)]
    assert [found["Washington", d] for d in range(1, 6)] == [(None, None, 0.0)] * 5
