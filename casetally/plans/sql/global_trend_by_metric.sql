-- World daily totals and new counts per metric.
SELECT date, var_name, sum(var)::BIGINT AS var, sum(new_cases_t0)::BIGINT AS new_cases_t0
FROM clean_data GROUP BY date, var_name
