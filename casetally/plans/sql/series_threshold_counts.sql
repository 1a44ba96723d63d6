-- Per country, confirmed days below and at or above 100.
SELECT country, below, at_or_above, -below AS first_offset, at_or_above - 1 AS last_offset
FROM (SELECT country, count(*) FILTER (WHERE var < 100) AS below, count(*) FILTER (WHERE NOT var < 100) AS at_or_above
      FROM days_since WHERE var_name = 'conf' GROUP BY country)
