"""Neighbours on the globe against all pairs; all positions are made up, some at the date line and the poles."""

import datetime as dt
import math
import random

import pytest

from casetally.plans.places import nearest_state_for_unknown_codes, new_cases_nearby
from casetally.sources.counters import as_counter_table
from tests.inputs import default_state_names


def distance(a, b):
    (la, lo), (lb, lp) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def positions(r, n):
    near = [(round(r.gauss(a, 1), 2), round((r.gauss(b, 1) + 180) % 360 - 180, 2)) for a, b in ((47, -121), (60, 179.9), (-17, -179.9), (10, 0)) for _ in range(n)]
    return [*near, (90.0, 12.0), (89.9, -170.0), (-90.0, 0.0), (0.0, 0.3), (0.0, 0.0), (None, 1.0), (2.0, None)]


def table(spark, rows, days, metric="conf"):
    names = ", ".join(f"`2020-03-{d + 1:02}` bigint" for d in range(days))
    return as_counter_table(spark.createDataFrame(rows, "region string, country string, lat double, long double, " + names).repartition(3), metric)


@pytest.mark.parametrize(("days", "radius"), [(10, 100.0), (4, 900.0), (1, 100.0)])
def test_new_cases_nearby(spark, days, radius):
    r = random.Random(days)
    rows = [("A", "X", *p, *[r.choice([None, 3, 7, 9]) for _ in range(days)]) for p in positions(r, 25)]
    rows += rows[:5]
    new = {}
    for _, _, lat, long, *vals in rows:
        if None not in (lat, long) and (lat, long) != (0, 0):
            changes = [0, *(b - a if None not in (a, b) else 0 for a, b in zip(vals, vals[1:]))]
            new.setdefault((lat, long), []).append(sum(changes[-7:]))
    wanted = {p: (sum(v), sum(len(w) for q, w in new.items() if distance(p, q) <= radius), sum(sum(w) for q, w in new.items() if distance(p, q) <= radius)) for p, v in new.items()}
    assert {(x.lat, x.long): tuple(x)[2:] for x in new_cases_nearby(table(spark, rows, days), radius).collect()} == wanted


def test_unknown_codes_take_the_nearest_state(spark):
    r = random.Random(9)
    regions = ["Washington", "Kent County, GA", "Lake County, NY", "Lost County, Z.Z.", "Ship", None, "Washington, D.C."]
    rows = [(r.choice(regions), "US", *p, 1) for p in positions(r, 20)] + [("Washington", "Canada", 47.0, -121.0, 1), ("Ship", "US", -60.0, 60.0, 1), ("Ship", "US", -60.0, 60.0, 1)]
    names = {x["code"]: x["name"] for x in default_state_names(spark).collect()}
    state = lambda region: names.get(region.split(",")[1].strip(), region) if region and "," in region else region
    home = {(x[0], x[2], x[3]) for x in rows if x[1] == "US"}
    placed = lambda x: None not in x[1:] and x[1:] != (0, 0)
    known = [(state(x[0]), x[1:]) for x in home if state(x[0]) in names.values() and placed(x)]
    found = nearest_state_for_unknown_codes([table(spark, rows, 1), table(spark, rows[:9], 1, "death")], default_state_names(spark)).collect()
    assert {tuple(x)[:3] for x in found} == {x for x in home if state(x[0]) not in names.values()} and len(found) == len({tuple(x)[:3] for x in found})
    for x in found:
        if placed(tuple(x)[:3]):
            near = min((round(distance((x.lat, x.long), p), 5), s) for s, p in known)
            assert x.state == near[1] and x.distance_km == pytest.approx(near[0], abs=1e-4)
        else:
            assert x.state is None and x.distance_km is None
