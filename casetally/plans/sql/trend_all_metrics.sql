-- Daily US cumulative counts of all metrics added together.
SELECT date, sum(var)::BIGINT AS var FROM clean_data WHERE country = 'US' GROUP BY date
