WITH f AS (
  SELECT s.id_number, f.fact_key, f.program_key, f.term_key,
         CASE WHEN f.term_start_key <> 39991231 THEN try_strptime(f.term_start_key::VARCHAR, '%Y%m%d')::DATE END AS starts,
         coalesce(f.dropout_date_key, 39991231) <> 39991231 OR coalesce(r.kind = 'graduado', false) AS explained
  FROM fact_enrollment f JOIN dim_student s USING (student_key) LEFT JOIN dim_reason r USING (reason_key)
), people AS (
  SELECT id_number, max(starts) AS last_start, bool_or(explained) AS explained FROM f GROUP BY id_number
), gone AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.id_number ORDER BY f.fact_key DESC) AS n
  FROM f JOIN people p ON p.id_number = f.id_number AND f.starts = p.last_start
  WHERE NOT p.explained AND date_diff('day', p.last_start, (SELECT max(starts) FROM f)) > 365
)
SELECT id_number, starts AS last_term_start, p.name AS program, t.semester,
       t.fee::DOUBLE * coalesce(list_sum(list_transform(range(1, 11 - t.semester), lambda i: pow(1.05, i))), 0) AS lost_revenue
FROM gone LEFT JOIN dim_program p USING (program_key) LEFT JOIN dim_term t USING (term_key)
WHERE n = 1
