-- Dropouts per funding against those expected from peers of the same program, stratum and entry year.
WITH f AS (
  SELECT s.id_number, t.semester, f.fact_key, p.name AS program, st.description AS stratum, fu.name AS funding,
         nullif(f.studies_start_key, 39991231) // 10000 AS entry_year,
         coalesce(f.dropout_date_key, 39991231) <> 39991231 AS dropped
  FROM fact_enrollment f JOIN dim_student s USING (student_key) JOIN dim_term t USING (term_key) JOIN dim_program p USING (program_key)
  JOIN dim_stratum st ON s.stratum_key = st.stratum_key JOIN dim_funding fu ON s.funding_key = fu.funding_key
), people AS (
  SELECT *, min(entry_year) OVER student AS began, max(dropped::INT) OVER student AS left_early,
         row_number() OVER (PARTITION BY id_number ORDER BY semester DESC NULLS LAST, fact_key DESC) AS n
  FROM f WINDOW student AS (PARTITION BY id_number)
), compared AS (
  SELECT funding, left_early, avg(left_early) OVER (PARTITION BY program, stratum, began) AS share
  FROM people WHERE n = 1 AND began IS NOT NULL
)
SELECT funding, count(*) AS students, sum(left_early)::BIGINT AS dropouts, sum(share) AS expected,
       CASE WHEN sum(share) > 0 THEN sum(left_early) / sum(share) END AS ratio
FROM compared GROUP BY funding
