-- Cumulative tests of all states on the latest day.
SELECT sum(total)::BIGINT AS total FROM states_daily_tests WHERE date = (SELECT max(date) FROM states_daily_tests)
