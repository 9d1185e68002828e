-- format_times: statement of the job's result over the source tables (DuckDB).
WITH r AS (SELECT id, time_update FROM sql_readings)
SELECT id, strftime(time_update, '%Y-%m-%d %H:%M:%S') AS time_text, strftime(time_update, '%Y-%m-%d') AS date_text FROM r
