-- Deaths in the US on the latest day, with the area named when only one is involved.
SELECT sum(var)::BIGINT AS total_deaths,
       CASE WHEN count(final_state) = 0 THEN NULL
            WHEN min(final_state) = max(final_state) AND count(final_state) = count(*) THEN min(final_state)
            ELSE '*' END AS final_state
FROM clean_data
WHERE date = (SELECT max(date) FROM clean_data) AND country = 'US' AND var_name = 'death'
