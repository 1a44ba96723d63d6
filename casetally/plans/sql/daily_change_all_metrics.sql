-- Daily US new counts of all metrics added together, from 2020-02-10 on.
SELECT date, sum(new_cases_t0)::BIGINT AS new_cases_t0
FROM clean_data
WHERE country = 'US' AND date >= DATE '2020-02-10'
GROUP BY date
