-- Long rows of the three wide tables: metric, location ids, date and cumulative count.
WITH wide AS (
    SELECT 'conf' AS var_name, * FROM counts_confirmed
    UNION ALL BY NAME SELECT 'death' AS var_name, * FROM counts_deaths
    UNION ALL BY NAME SELECT 'recovered' AS var_name, * FROM counts_recovered
)
SELECT var_name, province_state AS region, country_region AS country, CAST(lat AS DOUBLE) AS lat,
       CAST(long AS DOUBLE) AS long, CAST(strptime(dname, 'd_%Y_%m_%d') AS DATE) AS date, CAST(var AS BIGINT) AS var
FROM (FROM wide UNPIVOT INCLUDE NULLS (var FOR dname IN (COLUMNS('^d_'))))
