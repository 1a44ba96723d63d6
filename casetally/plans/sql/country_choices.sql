-- Distinct countries of clean_data with their row counts.
SELECT country, count(*) AS rows FROM clean_data GROUP BY country
