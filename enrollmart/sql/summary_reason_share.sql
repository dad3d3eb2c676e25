-- Each reason's percent of all filtered rows, two decimals.
WITH filtered AS (SELECT f.*, p.name AS program, t.semester FROM fact_enrollment f JOIN dim_program p ON f.program_key = p.program_key JOIN dim_term t ON f.term_key = t.term_key), total AS (SELECT COUNT(*) AS n FROM filtered)
SELECT r.kind AS reason, CAST(COUNT(*) AS BIGINT) AS count,
       round((CAST(COUNT(*) AS DOUBLE) / MAX(total.n)) * 100, 2) AS share
FROM filtered f JOIN dim_reason r ON f.reason_key = r.reason_key, total GROUP BY r.kind
