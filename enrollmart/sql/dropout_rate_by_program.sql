-- Percent of distinct students who dropped out, per program, highest rate first (ties by program).
WITH s AS (
  SELECT p.name AS program, st.id_number,
         CASE WHEN f.dropout_date_key IS NOT NULL AND f.dropout_date_key <> 39991231 THEN 1 ELSE 0 END AS dropped
  FROM fact_enrollment f
  JOIN dim_program p ON f.program_key = p.program_key
  JOIN dim_term t ON f.term_key = t.term_key
  JOIN dim_student st ON f.student_key = st.student_key
), per_student AS (
  SELECT program, id_number, MAX(dropped) AS dropped FROM s GROUP BY program, id_number
), g AS (
  SELECT program, COUNT(*) AS students, SUM(dropped)::BIGINT AS dropouts,
         100.0 * SUM(dropped) / COUNT(*) AS rate
  FROM per_student GROUP BY program
)
SELECT program, students, dropouts, rate,
       CAST(ROW_NUMBER() OVER (ORDER BY rate DESC, program) AS INTEGER) AS rank
FROM g
