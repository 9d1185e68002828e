-- null_counts: statement of the job's result over the source tables (DuckDB).
WITH r AS (SELECT * FROM sql_readings)
SELECT * FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls FROM r
  UNION ALL SELECT 'localidad', count(*) FILTER (WHERE localidad IS NULL) FROM r
  UNION ALL SELECT 'time_solicitud', count(*) FILTER (WHERE time_solicitud IS NULL) FROM r
  UNION ALL SELECT 'time_update', count(*) FILTER (WHERE time_update IS NULL) FROM r
  UNION ALL SELECT 'temperatura', count(*) FILTER (WHERE temperatura IS NULL OR isnan(temperatura)) FROM r
  UNION ALL SELECT 'humedad', count(*) FILTER (WHERE humedad IS NULL OR isnan(humedad)) FROM r
  UNION ALL SELECT 'condicion_climatica', count(*) FILTER (WHERE condicion_climatica IS NULL) FROM r)
