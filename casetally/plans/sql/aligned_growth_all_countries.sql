-- Every country aligned on its day 100, offsets -4 to 40, with countries per offset.
SELECT country, days_since_100, var, CASE WHEN var > 0 THEN log10(var) END AS log_var,
       count(*) OVER (PARTITION BY days_since_100) AS countries
FROM (
    SELECT country, days_since_100, sum(var)::BIGINT AS var
    FROM days_since
    WHERE var_name = 'conf' AND days_since_100 BETWEEN -4 AND 40
    GROUP BY country, days_since_100
)
