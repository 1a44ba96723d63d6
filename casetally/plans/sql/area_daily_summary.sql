-- Per area, metric and day: sums and row counts.
SELECT country, final_state, var_name, date, sum(var)::BIGINT AS var, sum(new_cases_t0)::BIGINT AS new_cases_t0,
       sum(new_cases_t1)::BIGINT AS new_cases_t1, count(*) AS locations
FROM clean_data GROUP BY country, final_state, var_name, date
