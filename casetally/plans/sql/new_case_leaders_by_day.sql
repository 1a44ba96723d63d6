-- Per country and day, its 19 areas with the most new confirmed cases.
SELECT country, date, position::INTEGER AS position, final_state, new_cases
FROM (
    SELECT country, date, final_state, new_cases,
           row_number() OVER (PARTITION BY country, date ORDER BY new_cases DESC NULLS LAST, final_state ASC NULLS FIRST) AS position
    FROM (SELECT country, date, final_state, sum(new_cases_t0)::BIGINT AS new_cases FROM clean_data
          WHERE var_name = 'conf' GROUP BY country, date, final_state)
)
WHERE position <= 19
