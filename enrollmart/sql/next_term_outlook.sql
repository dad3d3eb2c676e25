WITH f AS (
  SELECT s.id_number, f.fact_key, p.name AS program, t.semester, t.fee::DOUBLE AS fee,
         CASE WHEN f.term_start_key <> 39991231 THEN try_strptime(f.term_start_key::VARCHAR, '%Y%m%d') END AS starts
  FROM fact_enrollment f JOIN dim_student s USING (student_key) JOIN dim_program p USING (program_key) JOIN dim_term t USING (term_key)
), e AS (
  SELECT *, year(starts) * 2 + (month(starts) > 6)::INT AS term FROM f WHERE starts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_number, year(starts) * 2 + (month(starts) > 6)::INT ORDER BY semester DESC, fact_key DESC) = 1
), past AS (
  SELECT a.program, a.semester, (b.id_number IS NOT NULL)::INT AS back
  FROM e a LEFT JOIN e b ON b.id_number = a.id_number AND b.term = a.term + 1
  WHERE a.term < (SELECT max(term) FROM e)
), own AS (SELECT program, semester, avg(back) AS rate FROM past GROUP BY ALL),
overall AS (SELECT semester, avg(back) AS rate FROM past GROUP BY ALL)
SELECT e.program, count(*) AS enrolled, sum(coalesce(own.rate, overall.rate, 0)) AS expected_students,
       sum(coalesce(own.rate, overall.rate, 0) * e.fee * 1.05) AS expected_income
FROM e LEFT JOIN own USING (program, semester) LEFT JOIN overall ON overall.semester = e.semester
WHERE e.term = (SELECT max(term) FROM e)
GROUP BY e.program
