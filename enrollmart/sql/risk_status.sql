-- Verdict on KPI 3: the highest stratum rate against 20.
WITH filtered AS (SELECT f.*, p.name AS program, t.semester FROM fact_enrollment f JOIN dim_program p ON f.program_key = p.program_key JOIN dim_term t ON f.term_key = t.term_key), s AS (SELECT f.*, st.id_number, st.stratum_key FROM filtered f JOIN dim_student st ON f.student_key = st.student_key), r AS (
  SELECT d.description, 100.0 * COUNT(DISTINCT CASE WHEN dropout_date_key IS NOT NULL AND dropout_date_key <> 39991231 THEN id_number END) / COUNT(DISTINCT id_number) AS rate
  FROM s JOIN dim_stratum d ON s.stratum_key = d.stratum_key GROUP BY d.description)
SELECT MAX(rate) AS max_rate, CASE WHEN MAX(rate) IS NULL OR MAX(rate) <= 20 THEN 'CUMPLE' ELSE 'ALERTA' END AS verdict FROM r
