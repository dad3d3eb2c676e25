-- Per reason: count and share, with the call-wide totals.
WITH filtered AS (SELECT f.*, p.name AS program, t.semester FROM fact_enrollment f JOIN dim_program p ON f.program_key = p.program_key JOIN dim_term t ON f.term_key = t.term_key),
total AS (SELECT CAST(COUNT(*) AS BIGINT) AS total_servicios, CAST(COALESCE(SUM(dropout_loss), 0) AS DOUBLE) AS total_unidades FROM filtered),
per AS (SELECT r.kind AS reason, COUNT(*) AS n FROM filtered f JOIN dim_reason r ON f.reason_key = r.reason_key GROUP BY r.kind)
SELECT per.reason, CAST(COALESCE(per.n, 0) AS BIGINT) AS count,
       round((CAST(per.n AS DOUBLE) / total.total_servicios) * 100, 2) AS share,
       total.total_servicios, total.total_unidades
FROM total LEFT JOIN per ON TRUE
