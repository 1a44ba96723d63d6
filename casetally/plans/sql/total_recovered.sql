-- Recovered cases in the US on the latest day.
SELECT sum(var)::BIGINT AS total_recovered
FROM clean_data
WHERE date = (SELECT max(date) FROM clean_data) AND country = 'US' AND var_name = 'recovered'
