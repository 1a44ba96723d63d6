-- Display labels of the positivity map.
WITH layer AS (
    SELECT s.state, s.full_state, s.positive, s.positivity, p.lat, p.long
    FROM (SELECT state, full_state, sum(positive)::BIGINT AS positive,
                 CASE WHEN sum(total) = 0 THEN NULL ELSE sum(positive)::DOUBLE / sum(total)::DOUBLE END AS positivity
          FROM states_daily_tests WHERE date = (SELECT max(date) FROM states_daily_tests)
          GROUP BY state, full_state) s
    LEFT JOIN state_places p ON p.code = s.state
)
SELECT state, full_state,
       format('{:,}', positive) AS positive_label,
       CAST(round(CAST(positivity * 100 AS DECIMAL(38, 10)), 1) AS DECIMAL(38, 1))::VARCHAR || '%' AS positivity_label,
       CAST(round(CAST(lat AS DECIMAL(38, 10)), 5) AS DECIMAL(38, 5))::VARCHAR AS lat_label,
       CAST(round(CAST(long AS DECIMAL(38, 10)), 5) AS DECIMAL(38, 5))::VARCHAR AS long_label
FROM layer
