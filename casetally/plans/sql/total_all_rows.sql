-- Every US cumulative value over all dates and metrics added together.
SELECT sum(var)::BIGINT AS var FROM clean_data WHERE country = 'US'
