-- Fact rows whose reason mentions 'mixt' (any case) against all others.
SELECT CASE WHEN lower(r.kind) LIKE '%mixt%' THEN 'Mixta' ELSE 'Área' END AS class, CAST(COUNT(*) AS BIGINT) AS count
FROM fact_enrollment f JOIN dim_reason r ON f.reason_key = r.reason_key GROUP BY 1
