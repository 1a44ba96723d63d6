-- State codes of home county names and of the feed that the lookup cannot decode.
WITH codes AS (
    SELECT 'counters' AS source, regexp_replace(string_split(province_state, ',')[2], '^\s+|\s+$', '', 'g') AS code
    FROM (SELECT province_state, country_region FROM counts_confirmed
          UNION ALL SELECT province_state, country_region FROM counts_deaths
          UNION ALL SELECT province_state, country_region FROM counts_recovered)
    WHERE country_region = 'US' AND contains(province_state, ',')
    UNION ALL
    SELECT 'state_tests', regexp_replace(state, '^\s+|\s+$', '', 'g') FROM state_tests
)
SELECT source, code, count(*) AS rows
FROM codes
WHERE code IS NULL OR code NOT IN (SELECT code FROM state_names)
GROUP BY source, code
