-- Daily US growth rate of confirmed cases from 2020-02-19 on, against a baseline of 1.
SELECT date, g AS growth_rate, 1.0::DOUBLE AS baseline, g > 1.0 AS above_baseline
FROM (
    SELECT date,
           CASE WHEN sum(new_cases_t1) = 0 THEN NULL
                ELSE sum(new_cases_t0)::DOUBLE / sum(new_cases_t1)::DOUBLE END AS g
    FROM clean_data
    WHERE country = 'US' AND var_name = 'conf' AND date >= DATE '2020-02-19'
    GROUP BY date
)
