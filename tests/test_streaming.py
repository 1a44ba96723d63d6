"""Streams over files landing in a folder: restarts pick up where they stopped, replays change nothing."""

import json
import os
import random

from casetally.plans import derived
from casetally.schemas import FEED
from casetally.sources.feed import feed_from_payloads
from casetally.streaming import jobs as streams
from tests.inputs import default_state_names, wide_tables
from tests.reference import same_multiset

# made-up feed records arriving in two files; the second revises a day of the first
FIRST = [("NY", 20200301, 20, 100, "2020-03-01T10:00:00Z"), ("NY", 20200302, 30, 150, None),
         ("WA", 20200301, 5, 50, "2020-03-01T09:00:00Z")]
SECOND = [("NY", 20200301, 25, 110, "2020-03-02T10:00:00Z"), ("NY", 20200301, 19, 90, "2020-03-01T08:00:00Z"),
          ("WA", 20200302, 7, 60, "2020-03-02T09:00:00Z")]


def land(spark, folder, name, rows):
    df = spark.createDataFrame([(s, d, p, None, None, None, None, t, c) for s, d, p, t, c in rows], FEED)
    df.coalesce(1).write.parquet(f"{folder}/_tmp_{name}")
    part = [f for f in os.listdir(f"{folder}/_tmp_{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/_tmp_{name}/{part}", f"{folder}/{name}.parquet")


def test_counter_stream_takes_new_files_with_new_days(spark, scratch):
    ids = "province_state string, country_region string, lat double, long double, d_2020_01_22 bigint, d_2020_01_23 bigint"
    folder = f"{scratch}/wide.parquet"
    spark.createDataFrame([("A", "X", 1.0, 2.0, 1, None)], ids).coalesce(1).write.parquet(folder)
    run = lambda: sorted(((r.region, r.date.day, r.var) for r in streams.counters_stream_long(
        spark, {"conf": streams.landing_place(spark, folder)}, f"{scratch}/sink", f"{scratch}/ckpt").collect()), key=str)
    first = [("A", 22, 1), ("A", 23, None)]
    assert run() == run() == first
    spark.createDataFrame([("B", "X", 1.0, 2.0, 3, 4, 5)], ids + ", d_2020_01_24 bigint").coalesce(1).write.mode("append").parquet(folder)
    assert run() == run() == [*first, ("B", 22, 3), ("B", 23, 4), ("B", 24, 5)]


def test_landing_place_of_a_file_and_a_folder(spark, scratch):
    spark.range(1).coalesce(1).write.parquet(f"{scratch}/t.parquet")
    name = next(f for f in os.listdir(f"{scratch}/t.parquet") if f.endswith(".parquet"))
    assert streams.landing_place(spark, f"{scratch}/t.parquet") == (f"{scratch}/t.parquet", "*.parquet")
    assert streams.landing_place(spark, f"{scratch}/t.parquet/{name}") == (f"{scratch}/t.parquet", name)


def test_daily_tests_follow_answers_in_any_order(spark, scratch):
    """Made-up answers: resends, late revisions, equal check times, a failed request and one without records."""
    r = random.Random(4)
    record = lambda: {"state": r.choice(["NY", "WA", "GU"]), "date": 20200301 + r.randint(0, 8), "positive": r.choice([None, r.randint(0, 200)]), "total": r.randint(0, 900),
                      "dateChecked": r.choice([None, f"2020-03-{r.randint(1, 20):02}T10:00:00Z"]), "more": 1}
    answers = [(i, 200, json.dumps([record() for _ in range(r.randint(0, 9))])) for i in range(12)]
    answers += [answers[3], (20, 500, json.dumps([record()])), (21, 404, "<html>"), (22, 200, "[]")]
    schema, names = "response_id long, status long, payload string", default_state_names(spark)
    r.shuffle(answers)
    landing = f"{scratch}/responses.parquet"
    run = lambda: list(map(tuple, streams.states_daily_tests_stream(spark, landing, "*.parquet", names, f"{scratch}/store", f"{scratch}/ckpt", max_files=2).collect()))
    for upto in (4, 9, len(answers)):
        spark.createDataFrame(answers[:upto][-5:] if upto < len(answers) else answers[4:], schema).repartition(3).write.mode("append").parquet(landing)
        found = run()
        landed = spark.read.parquet(landing).where("status = 200")
        assert same_multiset(found, list(map(tuple, derived.states_daily_tests(feed_from_payloads(landed), names).collect())))
    assert sorted(run(), key=str) == sorted(found, key=str)


def test_long_rows_come_from_compiled_columns(spark):
    plan = streams.counters_long(wide_tables(spark, ["conf"])[0].frame, "conf")._jdf.queryExecution().optimizedPlan().toString()
    assert "posexplode" in plan and "transform(" not in plan  # functions over whole arrays are interpreted for each value
