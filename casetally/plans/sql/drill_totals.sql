-- Latest-day totals per metric at area, country and world level.
WITH day AS (SELECT * FROM clean_data WHERE date = (SELECT max(date) FROM clean_data))
SELECT var_name, 'area' AS level, country, final_state, sum(var)::BIGINT AS var, sum(new_cases_t0)::BIGINT AS new_cases_t0
FROM day GROUP BY var_name, country, final_state
UNION ALL
SELECT var_name, 'country', country, NULL, sum(var)::BIGINT, sum(new_cases_t0)::BIGINT FROM day GROUP BY var_name, country
UNION ALL
SELECT var_name, 'all', NULL, NULL, sum(var)::BIGINT, sum(new_cases_t0)::BIGINT FROM day GROUP BY var_name
