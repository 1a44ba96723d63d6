-- Each state's own latest record and its lag behind the table-wide latest day.
SELECT state, full_state, date, positive, total,
       CASE WHEN total = 0 THEN NULL ELSE positive::DOUBLE / total::DOUBLE END AS positivity,
       ((SELECT max(date) FROM states_daily_tests) - date)::INTEGER AS days_behind
FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY date DESC) AS rn FROM states_daily_tests)
WHERE rn = 1
