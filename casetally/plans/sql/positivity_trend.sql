-- Daily positivity (ratio of cumulative sums) and new tests over all states.
SELECT date,
       CASE WHEN sum(total) = 0 THEN NULL ELSE sum(positive)::DOUBLE / sum(total)::DOUBLE END AS positivity,
       sum(daily_new_tst_rcrd)::BIGINT AS new_tests
FROM states_daily_tests GROUP BY date
