-- date_hour_parts: statement of the job's result over the source tables (DuckDB).
WITH r AS (SELECT id, time_update FROM sql_readings)
SELECT id, CAST(time_update AS DATE) AS obs_date, CAST(hour(time_update) AS INTEGER) AS obs_hour FROM r
