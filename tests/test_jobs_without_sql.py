"""Jobs whose result no reference SQL states: checked against exact counts, hand values and round trips."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casetally import jobs


def test_header_check(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = {r.table_name: r for r in jobs.counters_header_check(spark, folder).collect()}
    assert set(rows) == {"counts_confirmed", "counts_deaths", "counts_recovered"}
    for name, r in rows.items():
        meta = pq.ParquetFile(f"{folder}/{name}.parquet").metadata
        assert r.rows == meta.num_rows
        assert (r.id_columns, r.date_columns) == (4, meta.num_columns - 4)
        assert r.dates_ok and r.first_date == dt.date(2020, 1, 22)


def test_approximate_locations_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {r.country: r.locations for r in jobs.locations_per_country_approx(spark, folder).collect()}
    exact = (spark.read.parquet(f"{folder}/counts_confirmed.parquet")
             .groupBy("country_region").agg(F.count_distinct(F.struct("province_state")).alias("n")).collect())
    assert len(approx) == len(exact)
    for r in exact:
        assert abs(approx[r.country_region] - r.n) <= 0.05 * r.n


def test_refresh_counts_match_the_jobs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = {r.table_name: r.row_count for r in jobs.daily_refresh(spark, folder).collect()}
    assert counts == {
        "clean_data": jobs.clean_data_rows(spark, folder).count(),
        "days_since": jobs.days_since_rows(spark, folder).count(),
        "states_daily_tests": jobs.states_daily_tests_rows(spark, folder).count(),
    }
