-- Count and loss of the fact rows of program 'derecho' in semester 3.
SELECT CAST(COUNT(*) AS BIGINT) AS total, CAST(COALESCE(SUM(f.dropout_loss), 0) AS DOUBLE) AS loss
FROM fact_enrollment f JOIN dim_program p ON f.program_key = p.program_key JOIN dim_term t ON f.term_key = t.term_key
WHERE p.name = 'derecho' AND t.semester = 3
