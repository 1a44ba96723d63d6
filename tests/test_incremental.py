import pytest
from pyspark.sql import functions as F

from casetally.plans import derived, totals_store
from casetally.plans.totals_store import DaysSinceStore
from casetally.sources.counters import as_counter_table
from tests.inputs import wide_tables
from tests.reference import same_multiset


def totals(tables):
    return list(map(tuple, derived.days_since_from_counters(tables).collect()))


def test_country_totals_follow_every_change(spark, scratch, monkeypatch):
    ids = "region string, country string, lat double, long double, "
    days = ["1/30/20", "1/31/20", "2/1/20", "2/2/20"]
    rows = [("A", "X", 0.0, 0.0, 90, 120, 130, 99), (None, "X", 0.0, 0.0, 1, None, 2, 3), ("B", "Y", 0.0, 0.0, 5, 6, 7, 300),
            ("B", "Y", 0.0, 0.0, 5, 6, 7, 300), ("C", None, 0.0, 0.0, 1, 2, None, None), ("D", "Z", 0.0, 0.0, 100, 100, 100, 100)]

    def tables(rows, days=days):
        df = spark.createDataFrame([r[: 4 + len(days)] for r in rows], ids + ", ".join(f"`{d}` bigint" for d in days))
        return [as_counter_table(df, m) for m in ("conf", "death")]

    store = DaysSinceStore(spark, f"{scratch}/days_since")
    assert store.read().count() == 0
    versions = [tables(rows[:-1], days[:2]), tables(rows), tables([rows[0], *rows[2:4]]), tables([(*rows[0][:7], 400), *rows[3:], rows[5]]), tables(rows, days[1:]), tables(rows)]
    for version in versions:
        assert store.update(version)
        assert same_multiset(list(map(tuple, store.read().collect())), totals(version))
        assert not store.update(version)

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(totals_store, "write_text", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        store.update(versions[0])
    monkeypatch.undo()
    assert same_multiset(list(map(tuple, store.read().collect())), totals(versions[-1]))
    assert store.update(versions[0])
    assert same_multiset(list(map(tuple, store.read().collect())), totals(versions[0]))


def test_only_changed_countries_are_summed_again(spark, scratch, monkeypatch):
    tables = wide_tables(spark, ("conf",))
    store = DaysSinceStore(spark, f"{scratch}/days_since")
    store.update(tables)
    summed, sums = [], totals_store.country_day_totals
    monkeypatch.setattr(totals_store, "country_day_totals", lambda t: summed.extend(x.frame for x in t) or sums(t))
    store.update([t.with_frame(t.frame.withColumn("1/25/20", F.when(F.col("country") == "Italy", 21).otherwise(F.col("1/25/20")))) for t in tables])
    assert {r["country"] for frame in summed for r in frame.collect()} == {"Italy"}
