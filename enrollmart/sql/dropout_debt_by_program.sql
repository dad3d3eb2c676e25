-- Arrears and projected loss of each student's last dropout row per program, summed per program, largest total first (ties by program).
WITH rows AS (
  SELECT s.id_number, p.name AS program, f.debt, f.dropout_loss,
         ROW_NUMBER() OVER (PARTITION BY s.id_number, p.name ORDER BY t.semester DESC, f.fact_key DESC) AS back
  FROM fact_enrollment f
  JOIN dim_student s USING (student_key) JOIN dim_term t USING (term_key) JOIN dim_program p USING (program_key)
  WHERE f.dropout_date_key <> 39991231
), g AS (
  SELECT program, COUNT(*) AS dropouts, COUNT(*) FILTER (WHERE debt > 0) AS in_arrears,
         CAST(COALESCE(SUM(debt), 0) AS DOUBLE) AS total_debt,
         CAST(COALESCE(SUM(dropout_loss), 0) AS DOUBLE) AS total_loss
  FROM rows WHERE back = 1 GROUP BY program
)
SELECT program, dropouts, in_arrears, total_debt, total_loss,
       CAST(ROW_NUMBER() OVER (ORDER BY total_debt DESC, program) AS INTEGER) AS rank
FROM g
