-- One dropout per student and dropout date, at its row with the highest semester; counted per reason and semester.
WITH rows AS (
  SELECT r.kind AS reason, t.semester,
         ROW_NUMBER() OVER (PARTITION BY s.id_number, f.dropout_date_key ORDER BY t.semester DESC, f.fact_key DESC) AS back
  FROM fact_enrollment f
  JOIN dim_student s USING (student_key) JOIN dim_term t USING (term_key) JOIN dim_reason r USING (reason_key)
  WHERE f.dropout_date_key <> 39991231
)
SELECT reason, semester, COUNT(*) AS dropouts FROM rows WHERE back = 1 GROUP BY reason, semester
