-- KPI 2: total projected loss.
WITH filtered AS (SELECT f.*, p.name AS program, t.semester FROM fact_enrollment f JOIN dim_program p ON f.program_key = p.program_key JOIN dim_term t ON f.term_key = t.term_key)
SELECT CAST(COALESCE(SUM(dropout_loss), 0) AS DOUBLE) AS economic_impact FROM filtered
