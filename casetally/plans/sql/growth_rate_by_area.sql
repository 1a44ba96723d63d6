-- Daily confirmed growth rate per area.
SELECT country, final_state, date, t0 AS new_cases_t0, t1 AS new_cases_t1,
       CASE WHEN t1 = 0 THEN NULL ELSE t0::DOUBLE / t1::DOUBLE END AS growth_rate
FROM (SELECT country, final_state, date, sum(new_cases_t0)::BIGINT AS t0, sum(new_cases_t1)::BIGINT AS t1
      FROM clean_data WHERE var_name = 'conf' GROUP BY country, final_state, date)
