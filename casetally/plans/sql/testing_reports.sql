-- Testing dashboard headline figures, no state selection.
SELECT (SELECT max(date) FROM states_daily_tests) AS latest_date, p AS total_positive, t AS total_tested,
       CASE WHEN t = 0 THEN NULL ELSE p::DOUBLE / t::DOUBLE END AS positivity
FROM (SELECT sum(positive)::BIGINT AS p, sum(total)::BIGINT AS t FROM states_daily_tests
      WHERE date = (SELECT max(date) FROM states_daily_tests))
