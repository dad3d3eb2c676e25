-- Sorted distinct program names and semester levels, each numbered from 1.
SELECT 'program' AS kind, name AS value, CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position
FROM (SELECT DISTINCT name FROM dim_program WHERE name IS NOT NULL)
UNION ALL
SELECT 'semester', CAST(semester AS VARCHAR), CAST(row_number() OVER (ORDER BY semester) AS INTEGER)
FROM (SELECT DISTINCT semester FROM dim_term WHERE semester IS NOT NULL)
