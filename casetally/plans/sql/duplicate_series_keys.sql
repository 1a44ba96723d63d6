-- Per wide table, (region, country) pairs held by two or more rows.
WITH tagged AS (
    SELECT 'conf' AS var_name, * FROM counts_confirmed
    UNION ALL BY NAME SELECT 'death' AS var_name, * FROM counts_deaths
    UNION ALL BY NAME SELECT 'recovered' AS var_name, * FROM counts_recovered
),
versions AS (SELECT *, count(*) AS n FROM tagged GROUP BY ALL)
SELECT var_name, province_state AS region, country_region AS country, sum(n)::BIGINT AS copies,
       count(*) AS versions, count(*) > 1 AS conflicting
FROM versions
GROUP BY var_name, province_state, country_region
HAVING sum(n) >= 2
