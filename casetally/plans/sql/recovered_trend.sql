-- Daily sum of var of US recovered rows.
SELECT date, sum(var)::BIGINT AS var
FROM clean_data
WHERE country = 'US' AND var_name = 'recovered'
GROUP BY date
