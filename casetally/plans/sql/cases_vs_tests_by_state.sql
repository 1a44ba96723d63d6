-- Home confirmed cases beside tests per state and day.
SELECT t.state, t.full_state, t.date, t.total, t.positive, c.confirmed,
       CASE WHEN t.total = 0 OR c.confirmed IS NULL THEN NULL ELSE c.confirmed::DOUBLE / t.total::DOUBLE END AS cases_per_test
FROM states_daily_tests t
LEFT JOIN (SELECT final_state, date, sum(var)::BIGINT AS confirmed FROM clean_data
           WHERE var_name = 'conf' AND country = 'US' GROUP BY final_state, date) c
  ON c.final_state = t.full_state AND c.date = t.date
WHERE t.full_state IS NOT NULL
