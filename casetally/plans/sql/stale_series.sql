-- Wide rows with no value on the last date column, and the last date they reported.
WITH wide AS (
    SELECT row_number() OVER () AS rid, * FROM (
        SELECT 'conf' AS var_name, * FROM counts_confirmed
        UNION ALL BY NAME SELECT 'death' AS var_name, * FROM counts_deaths
        UNION ALL BY NAME SELECT 'recovered' AS var_name, * FROM counts_recovered)
),
long AS (
    SELECT rid, var_name, province_state, country_region, var,
           CAST(strptime(dname, 'd_%Y_%m_%d') AS DATE) AS date
    FROM (FROM wide UNPIVOT INCLUDE NULLS (var FOR dname IN (COLUMNS('^d_'))))
),
per_row AS (
    SELECT rid, var_name, province_state AS region, country_region AS country,
           max(date) FILTER (WHERE var IS NOT NULL) AS last_reported,
           max(date) AS last_col,
           max(date) FILTER (WHERE var IS NULL) AS last_null,
           count(*) AS n_cells
    FROM long GROUP BY rid, var_name, province_state, country_region
)
SELECT var_name, region, country, last_reported,
       CASE WHEN last_reported IS NULL THEN n_cells ELSE (last_col - last_reported) END::INTEGER AS days_missing
FROM per_row
WHERE last_null = last_col
