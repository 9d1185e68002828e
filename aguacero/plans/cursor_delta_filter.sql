-- cursor_delta_filter: statement of the job's result over the source tables (DuckDB).
WITH r AS (SELECT id, localidad, time_update FROM sql_readings)
SELECT * FROM r WHERE time_update > TIMESTAMP '2024-06-22 23:00:00'
