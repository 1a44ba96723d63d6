-- Mean position of non-city long rows per home region and per foreign country.
WITH wide AS (
    SELECT * FROM (
        SELECT * FROM counts_confirmed UNION ALL BY NAME SELECT * FROM counts_deaths
        UNION ALL BY NAME SELECT * FROM counts_recovered)
),
long AS (FROM wide UNPIVOT INCLUDE NULLS (var FOR dname IN (COLUMNS('^d_'))))
SELECT CASE WHEN country_region = 'US' THEN province_state ELSE country_region END AS area,
       CASE WHEN country_region = 'US' THEN 'US' ELSE 'other' END AS scope,
       avg(lat) AS state_lat, avg(long) AS state_long
FROM long
WHERE NOT coalesce(contains(province_state, ','), false)
  AND NOT (country_region = 'US' AND province_state IS NULL)
GROUP BY 1, 2
