-- Per area on the latest day: the three metrics side by side.
SELECT country, final_state,
       sum(CASE WHEN var_name = 'conf' THEN var END)::BIGINT AS confirmed,
       sum(CASE WHEN var_name = 'death' THEN var END)::BIGINT AS deaths,
       sum(CASE WHEN var_name = 'recovered' THEN var END)::BIGINT AS recovered,
       sum(CASE WHEN var_name = 'conf' THEN new_cases_t0 END)::BIGINT AS new_confirmed,
       sum(CASE WHEN var_name = 'death' THEN new_cases_t0 END)::BIGINT AS new_deaths
FROM clean_data WHERE date = (SELECT max(date) FROM clean_data)
GROUP BY country, final_state
