-- One current record per (state, date): the latest dateChecked wins (null earliest).
SELECT state, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS date,
       positive, negative, pending, hospitalized, death, total,
       CAST(try_cast(dateChecked AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS dateChecked
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY state, try_strptime(CAST(date AS VARCHAR), '%Y%m%d')
        ORDER BY try_cast(dateChecked AS TIMESTAMPTZ) IS NOT NULL DESC, try_cast(dateChecked AS TIMESTAMPTZ) DESC,
                 positive DESC NULLS LAST, negative DESC NULLS LAST, pending DESC NULLS LAST,
                 hospitalized DESC NULLS LAST, death DESC NULLS LAST, total DESC NULLS LAST) AS rn
    FROM state_tests
    WHERE try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL
)
WHERE rn = 1
