-- Daily sum of new_cases_t0 of US conf rows.
SELECT date, sum(new_cases_t0)::BIGINT AS new_cases_t0
FROM clean_data
WHERE country = 'US' AND var_name = 'conf'
GROUP BY date
