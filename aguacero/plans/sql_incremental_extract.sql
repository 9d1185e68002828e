-- sql_incremental_extract: statement of the job's result over the source tables (DuckDB).
WITH cur AS (SELECT arg_max(last_value, batch_id) AS c FROM cursor_log WHERE table_name = 'sql_readings')
SELECT id, localidad, time_solicitud, time_update, temperatura, humedad, condicion_climatica FROM sql_readings, cur WHERE time_update > cur.c
