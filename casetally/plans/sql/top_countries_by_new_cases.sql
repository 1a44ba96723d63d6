-- The 19 countries with the most new confirmed cases on the latest day.
SELECT position::INTEGER AS position, country, new_cases, var
FROM (
    SELECT country, new_cases, var,
           row_number() OVER (ORDER BY new_cases DESC NULLS LAST, country ASC) AS position
    FROM (SELECT country, sum(new_cases_t0)::BIGINT AS new_cases, sum(var)::BIGINT AS var FROM clean_data
          WHERE var_name = 'conf' AND date = (SELECT max(date) FROM clean_data) GROUP BY country)
)
WHERE position <= 19
