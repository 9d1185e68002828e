-- union_by_name: statement of the job's result over the source tables (DuckDB).
WITH a AS (SELECT * FROM sql_readings)
SELECT * FROM a UNION ALL BY NAME SELECT * FROM served_hourly
