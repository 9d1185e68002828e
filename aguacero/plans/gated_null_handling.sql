-- gated_null_handling: statement of the job's result over the source tables (DuckDB).
WITH r AS (SELECT id, localidad, time_update, temperatura, humedad, condicion_climatica FROM sql_readings),
gate AS (SELECT count(*) FILTER (WHERE localidad IS NULL) > 0 AS on FROM r)
SELECT id, localidad,
  CASE WHEN gate.on THEN coalesce(time_update, TIMESTAMP '1900-01-01 00:00:00') ELSE time_update END AS time_update,
  CASE WHEN gate.on THEN coalesce(CASE WHEN isnan(temperatura) THEN NULL ELSE temperatura END, -1) ELSE temperatura END AS temperatura,
  CASE WHEN gate.on THEN coalesce(CASE WHEN isnan(humedad) THEN NULL ELSE humedad END, -1) ELSE humedad END AS humedad,
  CASE WHEN gate.on THEN coalesce(condicion_climatica, 'Nada') ELSE condicion_climatica END AS condicion_climatica
FROM r, gate WHERE NOT gate.on OR localidad IS NOT NULL
