-- Days each state skipped between its first and last report.
WITH days AS (
    SELECT DISTINCT state, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS date
    FROM state_tests
),
steps AS (
    SELECT state, date, lag(date) OVER (PARTITION BY state ORDER BY date) AS prev
    FROM days WHERE date IS NOT NULL
)
SELECT state, CAST(unnest(generate_series(prev + 1, date - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date,
       (date - prev - 1)::INTEGER AS gap_days
FROM steps WHERE date - prev > 1
