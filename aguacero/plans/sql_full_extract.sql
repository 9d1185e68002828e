-- sql_full_extract: statement of the job's result over the source tables (DuckDB).
WITH r AS (SELECT id, localidad, time_solicitud, time_update, temperatura, humedad, condicion_climatica FROM sql_readings)
SELECT * FROM r
