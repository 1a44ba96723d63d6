-- Daily sum of var of US conf rows.
SELECT date, sum(var)::BIGINT AS var
FROM clean_data
WHERE country = 'US' AND var_name = 'conf'
GROUP BY date
