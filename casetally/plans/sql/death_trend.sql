-- Daily sum of var of US death rows.
SELECT date, sum(var)::BIGINT AS var
FROM clean_data
WHERE country = 'US' AND var_name = 'death'
GROUP BY date
