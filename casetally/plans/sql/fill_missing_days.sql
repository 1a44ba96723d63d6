-- Each state's series made daily; skipped days get zeros and are flagged.
WITH span AS (SELECT state, min(date) AS lo, max(date) AS hi FROM states_daily_tests GROUP BY state),
days AS (SELECT state, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT d.state, d.date,
       CASE WHEN t.state IS NULL THEN 0 ELSE t.total END AS total,
       CASE WHEN t.state IS NULL THEN 0 ELSE t.positive END AS positive,
       t.state IS NULL AS filled
FROM days d LEFT JOIN states_daily_tests t ON t.state = d.state AND t.date = d.date
