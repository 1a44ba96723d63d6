-- The 19 US areas with the largest sum of var on the latest day.
SELECT position::INTEGER AS position, final_state, var
FROM (
    SELECT final_state, var,
           row_number() OVER (ORDER BY var DESC NULLS LAST, final_state ASC NULLS FIRST) AS position
    FROM (
        SELECT final_state, sum(var)::BIGINT AS var
        FROM clean_data
        WHERE date = (SELECT max(date) FROM clean_data) AND country = 'US' AND var_name = 'conf'
        GROUP BY final_state
    )
)
WHERE position <= 19
