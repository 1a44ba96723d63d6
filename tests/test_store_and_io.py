import datetime as dt

import pytest
from pyspark.sql import functions as F
from casetally.sources.store import SnapshotTable, write_folders
from pyspark.sql import types as T
from tests.inputs import default_state_names, feed

TRICKY = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("day", T.DateType()), T.StructField("x", T.DoubleType()),
                       T.StructField("at", T.TimestampType())])


def test_snapshot_replaces_whole(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/snap")
    assert not table.exists()
    table.write(spark.range(5))
    table.write(spark.range(3))
    assert table.read().count() == 3
    # a snapshot folder without its commit marker is never read
    unfinished = f"{scratch}/snap/snapshot-99999999999999999999-unfinished"
    spark.range(100).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    assert table.read().count() == 3


def test_wide_csv_and_json_feed_readers(spark, scratch):
    import json
    import os

    from casetally.plans import derived
    from casetally.sources.counters import read_counters
    from casetally.sources.feed import read_feed_json
    
    os.makedirs(f"{scratch}/wide")
    # made-up counters in the raw feed layout: M/D/YY headers, quoted regions with commas
    with open(f"{scratch}/wide/conf.csv", "w") as fh:
        fh.write('Province/State,Country/Region,Lat,Long,1/22/20,1/23/20,1/24/20\n'
                 '"King County, WA",US,48,-122,1,2,30\n'
                 'Washington,US,47,-121,0,40,70\n'
                 ',"Korea, South",36,128,99,,150\n')
    table = read_counters(spark, f"{scratch}/wide/conf.csv", "conf", fmt="csv")
    clean = derived.clean_data([table], default_state_names(spark))
    rows = clean.where("region = 'King County, WA'").orderBy("date").collect()
    assert [r.new_cases_t0 for r in rows] == [0, 1, 28]
    assert {r.final_state for r in rows} == {"Washington"}
    korea = clean.where("country = 'Korea, South'").orderBy("date").collect()
    assert [r.var for r in korea] == [99, None, 150]
    # made-up feed payload: one JSON array of records
    with open(f"{scratch}/feed.json", "w") as fh:
        json.dump([{"state": "NY", "date": 20200301, "positive": 20, "total": 100,
                    "dateChecked": "2020-03-01T21:13:00Z"},
                   {"state": "NY", "date": 20200302, "positive": None, "total": 180, "extra": 1}], fh)
    fed = read_feed_json(spark, f"{scratch}/feed.json")
    tests = derived.states_daily_tests(fed, default_state_names(spark)).orderBy("date").collect()
    assert [r.daily_new_tst_rcrd for r in tests] == [None, 80]
    assert tests[0].dateChecked == dt.datetime(2020, 3, 1, 21, 13)


def test_each_folder_reads_its_own_part_alone(spark, scratch):
    part = lambda name, value: spark.range(3).select(F.lit(name).alias("var_name"), value.cast("bigint").alias("var"))
    unread = part("death", F.raise_error(F.lit("read for another metric")))
    write_folders(part("conf", F.col("id")).union(unread), f"{scratch}/t", "var_name", ["conf"])
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t").select("var_name", "var").collect()) == [("conf", i) for i in range(3)]
