-- Rows per country and metric.
SELECT country, var_name, count(*) AS records FROM clean_data GROUP BY country, var_name
