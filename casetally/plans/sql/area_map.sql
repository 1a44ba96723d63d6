-- Confirmed sums per US area and centroid on the latest confirmed day.
SELECT country, final_state, var_name, state_lat, state_long,
       sum(var)::BIGINT AS var, sum(new_cases_t0)::BIGINT AS new_cases_t0, sum(new_cases_t1)::BIGINT AS new_cases_t1
FROM clean_data
WHERE var_name = 'conf' AND country = 'US'
  AND date = (SELECT max(date) FROM clean_data WHERE var_name = 'conf')
GROUP BY ALL
