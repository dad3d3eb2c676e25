-- Arrears of each student's last dropout row, summed per program and stratum.
WITH rows AS (
  SELECT p.name AS program, st.description AS stratum, f.debt,
         ROW_NUMBER() OVER (PARTITION BY s.id_number ORDER BY t.semester DESC, f.fact_key DESC) AS back
  FROM fact_enrollment f
  JOIN dim_student s USING (student_key) JOIN dim_term t USING (term_key)
  JOIN dim_program p USING (program_key) JOIN dim_stratum st USING (stratum_key)
  WHERE f.dropout_date_key <> 39991231
)
SELECT program, stratum, COUNT(*) AS dropouts, COUNT(*) FILTER (WHERE debt > 0) AS in_arrears,
       CAST(COALESCE(SUM(debt), 0) AS DECIMAL(22,2)) AS total_debt
FROM rows WHERE back = 1 GROUP BY program, stratum
