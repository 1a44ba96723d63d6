-- Confirmed totals per area with the positional offset from the area's day 100.
SELECT country, final_state, date, var,
       (row_number() OVER (PARTITION BY country, final_state ORDER BY date) - 1
        - sum(CASE WHEN var < 100 THEN 1 ELSE 0 END) OVER (PARTITION BY country, final_state))::BIGINT AS days_since_100
FROM (SELECT country, final_state, date, coalesce(sum(var), 0)::BIGINT AS var
      FROM clean_data WHERE var_name = 'conf' GROUP BY country, final_state, date)
