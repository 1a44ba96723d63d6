"""Runs a job's reference SQL in DuckDB over the landed Parquet tables and compares results."""

import collections
import datetime
import decimal
import math

import duckdb

from casetally.plans import reference_sql

TABLES = ["counts_confirmed", "counts_deaths", "counts_recovered", "state_tests", "state_names", "state_places"]


def duck_rows(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(reference_sql.query(name))
    return [d[0] for d in rel.description], rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6) + 0.0
    return v


def same_multiset(left, right):
    """Rows equal as multisets; floats within 1e-6 when their 6-place rounding differs."""
    if len(left) != len(right):
        return False
    a = collections.Counter(tuple(_norm(v) for v in r) for r in left)
    b = collections.Counter(tuple(_norm(v) for v in r) for r in right)
    if a == b:
        return True
    extra_a, extra_b = list((a - b).elements()), list((b - a).elements())
    key = lambda r: tuple(None if isinstance(v, float) else v for v in r)
    pool = collections.defaultdict(list)
    for r in extra_b:
        pool[key(r)].append(r)
    for r in extra_a:
        cands = pool.get(key(r), [])
        hit = next((c for c in cands if all(
            math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6) if isinstance(x, float) and isinstance(y, float) else x == y
            for x, y in zip(r, c))), None)
        if hit is None:
            return False
        cands.remove(hit)
    return True
