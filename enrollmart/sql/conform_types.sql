-- Text longer than declared (in characters) and numbers too large for their decimal type.
SELECT 'dim_student' AS table_name, 'id_type' AS column_name, CAST(student_key AS BIGINT) AS row_key, CAST(length(id_type) AS INTEGER) AS length FROM dim_student WHERE length(id_type) > 50
UNION ALL
SELECT 'dim_student' AS table_name, 'id_number' AS column_name, CAST(student_key AS BIGINT) AS row_key, CAST(length(id_number) AS INTEGER) AS length FROM dim_student WHERE length(id_number) > 100
UNION ALL
SELECT 'dim_student' AS table_name, 'name' AS column_name, CAST(student_key AS BIGINT) AS row_key, CAST(length(name) AS INTEGER) AS length FROM dim_student WHERE length(name) > 150
UNION ALL
SELECT 'dim_student' AS table_name, 'phone' AS column_name, CAST(student_key AS BIGINT) AS row_key, CAST(length(phone) AS INTEGER) AS length FROM dim_student WHERE length(phone) > 50
UNION ALL
SELECT 'dim_student' AS table_name, 'address' AS column_name, CAST(student_key AS BIGINT) AS row_key, CAST(length(address) AS INTEGER) AS length FROM dim_student WHERE length(address) > 200
UNION ALL
SELECT 'dim_gender' AS table_name, 'name' AS column_name, CAST(gender_key AS BIGINT) AS row_key, CAST(length(name) AS INTEGER) AS length FROM dim_gender WHERE length(name) > 50
UNION ALL
SELECT 'dim_stratum' AS table_name, 'description' AS column_name, CAST(stratum_key AS BIGINT) AS row_key, CAST(length(description) AS INTEGER) AS length FROM dim_stratum WHERE length(description) > 50
UNION ALL
SELECT 'dim_city' AS table_name, 'name' AS column_name, CAST(city_key AS BIGINT) AS row_key, CAST(length(name) AS INTEGER) AS length FROM dim_city WHERE length(name) > 100
UNION ALL
SELECT 'dim_occupation' AS table_name, 'description' AS column_name, CAST(occupation_key AS BIGINT) AS row_key, CAST(length(description) AS INTEGER) AS length FROM dim_occupation WHERE length(description) > 100
UNION ALL
SELECT 'dim_funding' AS table_name, 'name' AS column_name, CAST(funding_key AS BIGINT) AS row_key, CAST(length(name) AS INTEGER) AS length FROM dim_funding WHERE length(name) > 100
UNION ALL
SELECT 'dim_shift' AS table_name, 'kind' AS column_name, CAST(shift_key AS BIGINT) AS row_key, CAST(length(kind) AS INTEGER) AS length FROM dim_shift WHERE length(kind) > 50
UNION ALL
SELECT 'dim_reason' AS table_name, 'kind' AS column_name, CAST(reason_key AS BIGINT) AS row_key, CAST(length(kind) AS INTEGER) AS length FROM dim_reason WHERE length(kind) > 100
UNION ALL
SELECT 'dim_program' AS table_name, 'name' AS column_name, CAST(program_key AS BIGINT) AS row_key, CAST(length(name) AS INTEGER) AS length FROM dim_program WHERE length(name) > 150
UNION ALL
SELECT 'fact_enrollment' AS table_name, 'failed_courses' AS column_name, CAST(fact_key AS BIGINT) AS row_key, CAST(length(failed_courses) AS INTEGER) AS length FROM fact_enrollment WHERE length(failed_courses) > 50
UNION ALL
SELECT 'fact_enrollment', 'gpa', CAST(fact_key AS BIGINT), CAST(NULL AS INTEGER) FROM fact_enrollment WHERE abs(CAST(gpa AS DOUBLE)) >= 99.95
UNION ALL
SELECT 'fact_enrollment', 'dropout_loss', CAST(fact_key AS BIGINT), CAST(NULL AS INTEGER) FROM fact_enrollment WHERE abs(CAST(dropout_loss AS DOUBLE)) >= 10000000000
UNION ALL
SELECT 'fact_enrollment', 'debt', CAST(fact_key AS BIGINT), CAST(NULL AS INTEGER) FROM fact_enrollment WHERE abs(CAST(debt AS DOUBLE)) >= 10000000000
