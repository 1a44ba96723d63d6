-- Confirmed trend per country with no selection (every pair kept).
SELECT country, date, sum(var)::BIGINT AS var FROM clean_data WHERE var_name = 'conf' GROUP BY country, date
