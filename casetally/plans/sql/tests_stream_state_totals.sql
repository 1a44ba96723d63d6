-- Per state: its greatest date and the latest-checked record of that day, with the state's name.
WITH parsed AS (
    SELECT state, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS date, positive, total,
           negative, pending, hospitalized, death,
           try_cast(dateChecked AS TIMESTAMPTZ) AS checked
    FROM state_tests
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY state
        ORDER BY date DESC, checked IS NOT NULL DESC, checked DESC, positive DESC NULLS LAST,
                 negative DESC NULLS LAST, pending DESC NULLS LAST, hospitalized DESC NULLS LAST,
                 death DESC NULLS LAST, total DESC NULLS LAST) AS rn
    FROM parsed WHERE date IS NOT NULL
)
SELECT r.state, n.name AS full_state, r.date, r.positive, r.total
FROM ranked r LEFT JOIN state_names n ON n.code = regexp_replace(r.state, '^\s+|\s+$', '', 'g')
WHERE rn = 1
