-- Case dashboard headline figures for the US, no area selection.
SELECT (SELECT max(date) FROM clean_data) AS latest_date,
       sum(CASE WHEN var_name = 'conf' THEN var END)::BIGINT AS total_confirmed,
       sum(CASE WHEN var_name = 'death' THEN var END)::BIGINT AS total_deaths,
       sum(CASE WHEN var_name = 'recovered' THEN var END)::BIGINT AS total_recovered
FROM clean_data
WHERE date = (SELECT max(date) FROM clean_data) AND country = 'US'
