-- Per state and day: positivity, new tests and new positives.
SELECT state, full_state, date,
       CASE WHEN total = 0 THEN NULL ELSE positive::DOUBLE / total::DOUBLE END AS positivity,
       daily_new_tst_rcrd AS new_tests, daily_new_positive AS new_positive
FROM states_daily_tests
