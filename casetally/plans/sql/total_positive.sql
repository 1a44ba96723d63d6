-- Cumulative positives of all states on the latest day.
SELECT sum(positive)::BIGINT AS positive FROM states_daily_tests WHERE date = (SELECT max(date) FROM states_daily_tests)
