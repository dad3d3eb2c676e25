-- Fact rows with their program and semester (no filter given).
WITH filtered AS (SELECT f.*, p.name AS program, t.semester FROM fact_enrollment f JOIN dim_program p ON f.program_key = p.program_key JOIN dim_term t ON f.term_key = t.term_key)
SELECT fact_key, program, semester FROM filtered
