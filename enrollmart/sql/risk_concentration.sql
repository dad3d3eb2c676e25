-- Dropout rate of distinct students for each combination of two or three attributes.
WITH people AS (
  SELECT s.id_number, f.dropout_date_key <> 39991231 AS dropped, g.name AS gender, st.description AS stratum,
         c.name AS city, o.description AS occupation, fu.name AS funding
  FROM fact_enrollment f
  JOIN dim_student s USING (student_key) JOIN dim_gender g USING (gender_key) JOIN dim_stratum st USING (stratum_key)
  JOIN dim_city c USING (city_key) JOIN dim_occupation o USING (occupation_key) JOIN dim_funding fu USING (funding_key)
)
SELECT gender, stratum, city, occupation, funding, COUNT(DISTINCT id_number) AS students,
       COUNT(DISTINCT CASE WHEN dropped THEN id_number END) AS dropouts,
       CAST(100 AS DOUBLE) * COUNT(DISTINCT CASE WHEN dropped THEN id_number END) / COUNT(DISTINCT id_number) AS rate
FROM people
GROUP BY GROUPING SETS (
  (gender, stratum), (gender, city), (gender, occupation), (gender, funding), (stratum, city), (stratum, occupation), (stratum, funding), (city, occupation), (city, funding), (occupation, funding),
  (gender, stratum, city), (gender, stratum, occupation), (gender, stratum, funding), (gender, city, occupation), (gender, city, funding), (gender, occupation, funding), (stratum, city, occupation), (stratum, city, funding), (stratum, occupation, funding), (city, occupation, funding)
)
