-- Per country, its 19 areas with the most new confirmed cases on the latest day.
SELECT country, position::INTEGER AS position, final_state, new_cases
FROM (
    SELECT country, final_state, new_cases,
           row_number() OVER (PARTITION BY country ORDER BY new_cases DESC NULLS LAST, final_state ASC NULLS FIRST) AS position
    FROM (SELECT country, final_state, sum(new_cases_t0)::BIGINT AS new_cases FROM clean_data
          WHERE var_name = 'conf' AND date = (SELECT max(date) FROM clean_data) GROUP BY country, final_state)
)
WHERE position <= 19
