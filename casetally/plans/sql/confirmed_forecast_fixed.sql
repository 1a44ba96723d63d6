-- US confirmed trend (every day from first to last, 0 where nothing is summed) with a
-- Holt forecast (alpha 0.5, beta 0.25) 14 days ahead and 99% bands, as a recursive fold.
WITH RECURSIVE trend AS (
    SELECT date, coalesce(sum(var), 0)::DOUBLE AS v FROM clean_data
    WHERE country = 'US' AND var_name = 'conf' GROUP BY date
),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM trend),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
series AS (
    SELECT row_number() OVER (ORDER BY d.date) AS i, d.date, coalesce(t.v, 0.0) AS y
    FROM days d LEFT JOIN trend t ON t.date = d.date
),
holt(i, level, trend, sse, n) AS (
    SELECT 1, y, 0.0::DOUBLE, 0.0::DOUBLE, 0 FROM series WHERE i = 1
    UNION ALL
    SELECT s.i,
           h.level + h.trend + 0.5 * (s.y - h.level - h.trend),
           h.trend + 0.25 * (s.y - h.level - h.trend),
           h.sse + (s.y - h.level - h.trend) * (s.y - h.level - h.trend),
           h.n + 1
    FROM holt h JOIN series s ON s.i = h.i + 1
),
final AS (SELECT * FROM holt WHERE i = (SELECT max(i) FROM holt)),
steps AS (SELECT unnest(generate_series(1, 14)) AS h),
est AS (
    SELECT st.h, f.level + st.h * f.trend AS e,
           CASE WHEN f.n > 0 THEN 2.5758293 * sqrt(f.sse / f.n * (1 + (
               SELECT coalesce(sum((0.5 + 0.25 * j) * (0.5 + 0.25 * j)), 0)
               FROM generate_series(1, st.h - 1) g(j)))) END AS half
    FROM final f, steps st
)
SELECT date, 'Actual' AS kind, y AS value, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper FROM series
UNION ALL
SELECT CAST((SELECT hi FROM span) + CAST(h AS INTEGER) AS DATE), 'Estimate', e, e - half, e + half FROM est
