-- Verdict on KPI 2 against a 50,000,000 ceiling.
WITH filtered AS (SELECT f.*, p.name AS program, t.semester FROM fact_enrollment f JOIN dim_program p ON f.program_key = p.program_key JOIN dim_term t ON f.term_key = t.term_key), i AS (SELECT CAST(COALESCE(SUM(dropout_loss), 0) AS DOUBLE) AS loss FROM filtered)
SELECT loss, round(least((loss / 50000000.0) * 100, 100.0), 1) AS progress,
       CASE WHEN loss <= 50000000 THEN 'CUMPLE' ELSE 'ALERTA' END AS verdict
FROM i
