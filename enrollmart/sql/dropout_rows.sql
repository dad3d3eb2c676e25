-- Master-view rows that belong to a dropout (a null dropout key counts as one).
WITH wide AS (SELECT s.id_number, s.age, g.name AS gender, st.description AS stratum, c.name AS city,
       o.description AS occupation, fu.name AS funding, p.name AS program, t.semester,
       r.kind AS reason, sh.kind AS shift, f.dropout_loss, f.dropout_date_key
FROM fact_enrollment f
JOIN dim_student s ON f.student_key = s.student_key
JOIN dim_gender g ON s.gender_key = g.gender_key
JOIN dim_stratum st ON s.stratum_key = st.stratum_key
JOIN dim_city c ON s.city_key = c.city_key
JOIN dim_occupation o ON s.occupation_key = o.occupation_key
JOIN dim_funding fu ON s.funding_key = fu.funding_key
JOIN dim_program p ON f.program_key = p.program_key
JOIN dim_term t ON f.term_key = t.term_key
JOIN dim_reason r ON f.reason_key = r.reason_key
JOIN dim_shift sh ON f.shift_key = sh.shift_key), d AS (SELECT * FROM wide WHERE dropout_date_key IS NULL OR dropout_date_key <> 39991231)
SELECT * FROM d
