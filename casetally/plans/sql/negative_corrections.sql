-- Days on which a cumulative count fell, with the size of the drop.
SELECT var_name, region, country, final_state, date, var, -new_cases_t0 AS drop
FROM clean_data WHERE new_cases_t0 < 0
