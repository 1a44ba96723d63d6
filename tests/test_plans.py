"""Plan checks: filters reach the scan, only forecasts run Python, latest-day reports read few columns."""

from casetally import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_reaches_the_scan(spark, data_dir):
    text = plan(jobs.confirmed_trend(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(country_region,US)" in text


def test_no_python_outside_forecasts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ["clean_data_rows", "days_since_rows", "states_daily_tests_rows", "top_new_areas",
                 "holt_forecast_by_area", "feed_revisions", "stale_series"]:
        text = plan(getattr(jobs, name)(spark, folder))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_latest_day_reads_three_day_columns(spark, data_dir):
    text = plan(jobs.top_new_areas(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "counts_confirmed" in line]
    assert scans
    for line in scans:
        read_columns = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
        assert read_columns.count("d_2020_") <= 3
