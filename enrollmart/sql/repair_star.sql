WITH sound AS (
  SELECT * FROM fact_enrollment
  WHERE student_key IN (SELECT student_key FROM dim_student)
    AND len(list_filter([studies_start_key, dropout_date_key, term_start_key, term_end_key],
        lambda k: k IS NOT NULL AND k <> 39991231 AND try_strptime(k::VARCHAR, '%Y%m%d') IS NULL)) = 0
), mended AS (
  SELECT * REPLACE (
    CASE WHEN program_key IN (SELECT program_key FROM dim_program) THEN program_key
         ELSE (SELECT min(program_key) FROM dim_program WHERE name = 'sin definir') END AS program_key,
    CASE WHEN reason_key IN (SELECT reason_key FROM dim_reason) THEN reason_key
         ELSE (SELECT min(reason_key) FROM dim_reason WHERE kind = 'sin definir') END AS reason_key,
    CASE WHEN shift_key IN (SELECT shift_key FROM dim_shift) THEN shift_key
         ELSE (SELECT min(shift_key) FROM dim_shift WHERE kind = 'sin definir') END AS shift_key,
    CASE WHEN term_key IN (SELECT term_key FROM dim_term) THEN term_key
         ELSE (SELECT min(term_key) FROM dim_term WHERE semester = -1 AND fee = 0) END AS term_key)
  FROM sound
)
SELECT * FROM mended
QUALIFY row_number() OVER (
  PARTITION BY student_key, program_key, term_key, reason_key, shift_key, studies_start_key, dropout_date_key, term_start_key,
    term_end_key, gpa, failed_courses, dropout_loss, debt, created_key, updated_key, active
  ORDER BY fact_key) = 1
