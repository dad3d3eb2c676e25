-- Students still enrolled at each level, per year in which they started, and their percent of the cohort.
WITH reached AS (
  SELECT s.id_number, MAX(t.semester) AS highest,
         MIN(CASE WHEN f.studies_start_key <> 39991231 THEN f.studies_start_key END) // 10000 AS cohort
  FROM fact_enrollment f JOIN dim_student s USING (student_key) JOIN dim_term t USING (term_key)
  WHERE t.semester >= 1
  GROUP BY s.id_number
),
levels AS (SELECT cohort, UNNEST(range(1, MAX(highest) + 1)) AS semester FROM reached WHERE cohort IS NOT NULL GROUP BY cohort)
SELECT l.cohort, CAST(l.semester AS INTEGER) AS semester, COUNT(*) FILTER (r.highest >= l.semester) AS students,
       CAST(100 AS DOUBLE) * COUNT(*) FILTER (r.highest >= l.semester) / COUNT(*) AS retention
FROM levels l JOIN reached r USING (cohort)
GROUP BY l.cohort, l.semester
