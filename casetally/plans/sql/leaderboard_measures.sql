-- The testing leaderboard as measure name and value pairs.
WITH board AS (
    SELECT position::INTEGER AS position, state, new_tests, positivity
    FROM (
        SELECT state, new_tests, positivity,
               row_number() OVER (ORDER BY new_tests DESC NULLS LAST, state ASC) AS position
        FROM (SELECT state, sum(daily_new_tst_rcrd)::BIGINT AS new_tests,
                     CASE WHEN sum(total) = 0 THEN NULL ELSE sum(positive)::DOUBLE / sum(total)::DOUBLE END AS positivity
              FROM states_daily_tests WHERE date = (SELECT max(date) FROM states_daily_tests) GROUP BY state)
    )
    WHERE position <= 15
)
SELECT position, state, 'new_tests' AS measure_name, 1 AS measure_order, new_tests::DOUBLE AS measure_value FROM board
UNION ALL
SELECT position, state, 'positivity', 2, positivity FROM board
