-- The 19 US areas with the largest sum of new_cases_t0 on the latest day.
SELECT position::INTEGER AS position, final_state, new_cases
FROM (
    SELECT final_state, new_cases,
           row_number() OVER (ORDER BY new_cases DESC NULLS LAST, final_state ASC NULLS FIRST) AS position
    FROM (
        SELECT final_state, sum(new_cases_t0)::BIGINT AS new_cases
        FROM clean_data
        WHERE date = (SELECT max(date) FROM clean_data) AND country = 'US' AND var_name = 'conf'
        GROUP BY final_state
    )
)
WHERE position <= 19
