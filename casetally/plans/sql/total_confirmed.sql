-- Confirmed cases in the US on the table-wide latest day.
SELECT sum(var)::BIGINT AS total_confirmed
FROM clean_data
WHERE date = (SELECT max(date) FROM clean_data) AND country = 'US' AND var_name = 'conf'
