-- Confirmed totals of nine countries aligned on their day 100, offsets -4 to 40.
SELECT country, days_since_100, var, CASE WHEN var > 0 THEN log10(var) END AS log_var
FROM (
    SELECT country, days_since_100, sum(var)::BIGINT AS var
    FROM days_since
    WHERE var_name = 'conf'
      AND country IN ('Australia', 'China', 'France', 'Germany', 'Iran', 'Italy', 'Japan', 'Korea, South', 'US')
      AND days_since_100 BETWEEN -4 AND 40
    GROUP BY country, days_since_100
)
