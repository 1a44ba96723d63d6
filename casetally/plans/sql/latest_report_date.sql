-- Latest date of clean_data and states_daily_tests, rows on it and series missing from it.
SELECT 'clean_data' AS source, max_d AS latest_date,
       (SELECT count(*) FROM clean_data WHERE date = max_d) AS rows_on_latest,
       (SELECT count(*) FROM (
            SELECT region, country, var_name FROM clean_data GROUP BY ALL
            HAVING count(*) FILTER (WHERE date = max_d AND var IS NOT NULL) = 0)) AS series_missing
FROM (SELECT max(date) AS max_d FROM clean_data)
UNION ALL
SELECT 'states_daily_tests', max_d,
       (SELECT count(*) FROM states_daily_tests WHERE date = max_d),
       (SELECT count(*) FROM (
            SELECT state FROM states_daily_tests GROUP BY state
            HAVING count(*) FILTER (WHERE date = max_d) = 0))
FROM (SELECT max(date) AS max_d FROM states_daily_tests)
