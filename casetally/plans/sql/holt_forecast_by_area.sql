-- Holt forecast (alpha 0.5, beta 0.25) of every area's confirmed series, 14 days ahead with 99% bands.
WITH RECURSIVE daily AS (
    SELECT country, final_state, date, coalesce(sum(var), 0)::DOUBLE AS v FROM clean_data
    WHERE var_name = 'conf' GROUP BY country, final_state, date
),
keyed AS (
    SELECT dense_rank() OVER (ORDER BY country, final_state NULLS FIRST) AS sid, * FROM daily
),
span AS (SELECT sid, any_value(country) AS country, any_value(final_state) AS final_state,
                min(date) AS lo, max(date) AS hi FROM keyed GROUP BY sid),
days AS (SELECT sid, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
series AS (
    SELECT d.sid, row_number() OVER (PARTITION BY d.sid ORDER BY d.date) AS i, coalesce(k.v, 0.0) AS y
    FROM days d LEFT JOIN keyed k ON k.sid = d.sid AND k.date = d.date
),
holt(sid, i, level, trend, sse, n) AS (
    SELECT sid, 1, y, 0.0::DOUBLE, 0.0::DOUBLE, 0 FROM series WHERE i = 1
    UNION ALL
    SELECT s.sid, s.i,
           h.level + h.trend + 0.5 * (s.y - h.level - h.trend),
           h.trend + 0.25 * (s.y - h.level - h.trend),
           h.sse + (s.y - h.level - h.trend) * (s.y - h.level - h.trend),
           h.n + 1
    FROM holt h JOIN series s ON s.sid = h.sid AND s.i = h.i + 1
),
final AS (SELECT h.* FROM holt h JOIN (SELECT sid, max(i) AS m FROM holt GROUP BY sid) x ON x.sid = h.sid AND x.m = h.i),
steps AS (SELECT unnest(generate_series(1, 14)) AS h),
factors AS (
    SELECT st.h, 1 + coalesce((SELECT sum((0.5 + 0.25 * j) * (0.5 + 0.25 * j)) FROM generate_series(1, st.h - 1) g(j)), 0) AS f
    FROM steps st
),
est AS (
    SELECT f.sid, fa.h, f.level + fa.h * f.trend AS e,
           CASE WHEN f.n > 0 THEN 2.5758293 * sqrt(f.sse / f.n * fa.f) END AS half
    FROM final f, factors fa
)
SELECT sp.country, sp.final_state, CAST(sp.hi + CAST(e.h AS INTEGER) AS DATE) AS date, e.e AS estimate,
       e.e - e.half AS lower, e.e + e.half AS upper
FROM est e JOIN span sp ON sp.sid = e.sid
