-- Per country: first day at or above 100, day of offset 0, days at or above 100.
SELECT country, min(date) FILTER (WHERE var >= 100) AS first_date,
       min(date) FILTER (WHERE days_since_100 = 0) AS zero_date,
       count(*) FILTER (WHERE var >= 100) AS days_at_or_above
FROM days_since WHERE var_name = 'conf' GROUP BY country
