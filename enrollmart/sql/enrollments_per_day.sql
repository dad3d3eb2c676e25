-- Fact rows per valid term start date, as YYYY-MM-DD, in date order.
WITH k AS (SELECT term_start_key AS k FROM fact_enrollment WHERE term_start_key IS NOT NULL),
v AS (SELECT k FROM k WHERE k = 39991231 OR (k BETWEEN 10000101 AND 99991231
      AND try_strptime(CAST(k AS VARCHAR), '%Y%m%d') IS NOT NULL))
SELECT lpad(CAST(k // 10000 AS VARCHAR), 4, '0') || '-' || lpad(CAST((k // 100) % 100 AS VARCHAR), 2, '0') || '-' || lpad(CAST(k % 100 AS VARCHAR), 2, '0') AS date_text,
       CAST(COUNT(*) AS BIGINT) AS enrollments, CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS rank
FROM v GROUP BY k
