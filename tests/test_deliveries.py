"""Landed files and feed answers, against plain Python parsing of the same texts."""

import collections
import csv
import datetime as dt
import glob
import io
import os

import duckdb
import pytest

from casetally import jobs
from casetally.streaming.jobs import landed_files_stream_totals
from tests.reference import same_multiset


def day(text):
    for layout in ("%Y-%m-%d", "%m/%d/%y", "%m/%d/%Y"):
        try:
            return dt.datetime.strptime(text, layout).date()
        except ValueError:
            pass
    raise ValueError(text)


def parsed(files):
    """(metric, id fields, {day: count}) of every data line."""
    for metric, content in files:
        header, *lines = [r for r in csv.reader(io.StringIO(content)) if r]
        for line in lines:
            line += [""] * (len(header) - len(line))
            yield metric, [x or None for x in line[:4]], {day(h): int(float(v)) if v else None for h, v in zip(header[4:], line[4:], strict=True)}


def landed(folder):
    return duckdb.sql(f"SELECT var_name, content FROM read_parquet('{folder}/counter_files.parquet')").fetchall()


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_clean_data_from_files(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    expected = []
    for metric, (region, country, _, _), counts in parsed(landed(folder)):
        before = [None, None]
        for date, count in sorted(counts.items()):
            minus = lambda a, b: 0 if a is None or b is None else a - b
            expected.append((date, country, metric, region, count, minus(count, before[-1]), minus(*before[::-1])))
            before = [before[-1], count]
    found = jobs.clean_data_from_files(spark, folder)
    same = found.select("date", "country", "var_name", "region", "var", "new_cases_t0", "new_cases_t1").collect()
    assert same_multiset(list(map(tuple, same)), expected)


def test_active_cases_and_stream_totals(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines = list(parsed(landed(folder)))
    last, countries = collections.defaultdict(dict), set()
    for metric, ids, counts in lines:
        countries.add(ids[1])
        held = [d for d, v in counts.items() if v is not None]
        if held:
            last[ids[1]][metric] = max([*held, last[ids[1]].get(metric, dt.date.min)])
    expected = []
    for country in countries:
        ends = last[country]
        if len(ends) < 3:
            expected.append((country, *[None] * 7))
            continue
        report, sums = min(ends.values()), {}
        for metric, ids, counts in lines:
            held = [(d, v) for d, v in counts.items() if v is not None and d <= report]
            if ids[1] == country and held:
                sums[metric] = sums.get(metric, 0) + max(held)[1]
        conf, death, recovered = (sums.get(m) for m in ("conf", "death", "recovered"))
        active = None if None in (conf, death, recovered) else conf - death - recovered
        expected.append((country, report, (max(ends.values()) - report).days, conf, death, recovered, active, death / conf if conf and death is not None else None))
    assert same_multiset(list(map(tuple, jobs.active_cases_by_country(spark, folder).collect())), expected)

    totals = {}
    for metric, ids, counts in lines:
        for date, count in counts.items():
            old = totals.get((ids[1], metric, date), (None, 0))
            totals[ids[1], metric, date] = old if count is None else ((old[0] or 0) + count, old[1] + 1)
    found = jobs.landed_files_stream_totals(spark, folder)
    assert same_multiset(list(map(tuple, found.collect())), [(*k, *v) for k, v in totals.items()])


def test_totals_stream_goes_on_with_new_days(spark, scratch):
    def land(name, content):
        spark.createDataFrame([("conf", content)], "var_name string, content string").coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        os.makedirs(f"{scratch}/landing", exist_ok=True)
        os.link(f"{scratch}/{name}/{part}", f"{scratch}/landing/{name}.parquet")

    run = lambda: sorted(tuple(r) for r in landed_files_stream_totals(spark, f"{scratch}/landing", "*.parquet", f"{scratch}/store", f"{scratch}/state").collect())
    land("one", "a,b,c,d,1/1/20\n,Italy,1,2,3")
    one = [("Italy", "conf", dt.date(2020, 1, 1), 3, 1)]
    assert run() == one
    assert run() == one
    land("two", "a,b,c,d,1/1/20,1/2/20\n,Italy,1,2,4,5")
    assert run() == [("Italy", "conf", dt.date(2020, 1, 1), 7, 2), ("Italy", "conf", dt.date(2020, 1, 2), 5, 1)]


def test_totals_stream_counts_a_repeated_batch_once(spark, scratch):
    """A batch that was stored but not committed runs again; the stored table is all that the stream keeps."""
    rows = [("conf", f"a,b,c,d,1/{day}/20\n,Italy,1,2,3\n,,1,2,") for day in (1, 1, 2)]
    for row in rows:
        spark.createDataFrame([row], "var_name string, content string").coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    run = lambda: landed_files_stream_totals(spark, f"{scratch}/landing", "*.parquet", f"{scratch}/store", f"{scratch}/state", max_files=1).collect()
    first, second = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    expected = [("Italy", "conf", first, 6, 2), ("Italy", "conf", second, 3, 1), (None, "conf", first, None, 0), (None, "conf", second, None, 0)]
    assert same_multiset(list(map(tuple, run())), expected)
    last = max(glob.glob(f"{scratch}/state/**/commits/*", recursive=True))
    os.remove(last)
    os.remove(f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc")
    assert same_multiset(list(map(tuple, run())), expected)
    assert not glob.glob(f"{scratch}/state/**/state/*", recursive=True)


def heavy_filters(df):
    """Filters of a plan that split lines into fields."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Filter " in line and "regexp_extract_all" in line]
