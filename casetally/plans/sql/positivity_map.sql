-- Positivity per state on the latest day in five classes, with map positions.
SELECT s.state, s.full_state, s.positive, s.positivity,
       CASE WHEN s.positivity IS NULL THEN NULL
            ELSE least(greatest(1 + floor((s.positivity - 0.00515) / 0.048970), 1), 5)::INTEGER END AS positivity_class,
       p.lat, p.long
FROM (SELECT state, full_state, sum(positive)::BIGINT AS positive,
             CASE WHEN sum(total) = 0 THEN NULL ELSE sum(positive)::DOUBLE / sum(total)::DOUBLE END AS positivity
      FROM states_daily_tests WHERE date = (SELECT max(date) FROM states_daily_tests)
      GROUP BY state, full_state) s
LEFT JOIN state_places p ON p.code = s.state
