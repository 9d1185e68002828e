-- served_range_rebuild: statement of the job's result over the source tables (DuckDB).
WITH fresh AS (
  SELECT localidad, CAST(fecha AS TIMESTAMP) AS fecha, hora, temp_c, presion_mb, precip_mm, humedad
  FROM (${hourly_latest_revision}
  ) WHERE fecha + hora * INTERVAL 1 HOUR >= TIMESTAMP '2024-06-10 06:00' AND fecha + hora * INTERVAL 1 HOUR < TIMESTAMP '2024-06-12 18:00'
)
SELECT id, localidad, fecha, hora, temp_c, presion_mb, precip_mm, humedad FROM served_hourly
WHERE coalesce(fecha + hora * INTERVAL 1 HOUR < TIMESTAMP '2024-06-10 06:00' OR fecha + hora * INTERVAL 1 HOUR >= TIMESTAMP '2024-06-12 18:00', true)
UNION ALL
SELECT (SELECT max(id) FROM served_hourly) + row_number() OVER (ORDER BY localidad, fecha, hora), localidad, fecha, hora,
  coalesce(CASE WHEN NOT isnan(temp_c) THEN temp_c END, -1), coalesce(CASE WHEN NOT isnan(presion_mb) THEN presion_mb END, -1),
  coalesce(CASE WHEN NOT isnan(precip_mm) THEN precip_mm END, -1), coalesce(CASE WHEN NOT isnan(humedad) THEN humedad END, -1)
FROM fresh
