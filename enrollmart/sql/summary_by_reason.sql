-- Filtered fact rows per reason label.
WITH filtered AS (SELECT f.*, p.name AS program, t.semester FROM fact_enrollment f JOIN dim_program p ON f.program_key = p.program_key JOIN dim_term t ON f.term_key = t.term_key)
SELECT r.kind AS reason, CAST(COUNT(*) AS BIGINT) AS count
FROM filtered f JOIN dim_reason r ON f.reason_key = r.reason_key GROUP BY r.kind
