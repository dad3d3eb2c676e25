-- KPI 1: percent of distinct students who dropped out, per semester.
WITH filtered AS (SELECT f.*, p.name AS program, t.semester FROM fact_enrollment f JOIN dim_program p ON f.program_key = p.program_key JOIN dim_term t ON f.term_key = t.term_key), s AS (SELECT f.*, st.id_number, st.stratum_key FROM filtered f JOIN dim_student st ON f.student_key = st.student_key)
SELECT semester, 100.0 * COUNT(DISTINCT CASE WHEN dropout_date_key IS NOT NULL AND dropout_date_key <> 39991231 THEN id_number END)
       / COUNT(DISTINCT id_number) AS rate
FROM s GROUP BY semester
