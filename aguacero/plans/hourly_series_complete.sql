-- hourly_series_complete: statement of the job's result over the source tables (DuckDB).
WITH given AS (
  SELECT localidad, fecha + hora * INTERVAL 1 HOUR AS time, COLUMNS(['temp_c', 'presion_mb', 'humedad', 'precip_mm'])
  FROM (${hourly_latest_revision}
  )
),
clean AS (
  SELECT localidad, time, CASE WHEN NOT isnan(temp_c) THEN temp_c END AS temp_c, CASE WHEN NOT isnan(presion_mb) THEN presion_mb END AS presion_mb,
    CASE WHEN NOT isnan(humedad) THEN humedad END AS humedad, CASE WHEN NOT isnan(precip_mm) THEN precip_mm END AS precip_mm
  FROM given
),
hours AS (
  SELECT localidad, unnest(generate_series(min(time), max(time), INTERVAL 1 HOUR)) AS time FROM clean GROUP BY localidad
),
long AS (
  SELECT localidad, time, measure, value
  FROM clean UNPIVOT (value FOR measure IN (temp_c, presion_mb, humedad))
),
asked AS (
  SELECT localidad, time, measure FROM hours, (VALUES ('temp_c'), ('presion_mb'), ('humedad')) AS m(measure)
),
filled AS (
  SELECT a.localidad, a.time, a.measure,
    CASE WHEN b.time = a.time THEN b.value
         ELSE b.value + (n.value - b.value) * epoch(a.time - b.time) / epoch(n.time - b.time) END AS value
  FROM asked a
  ASOF LEFT JOIN long b ON a.localidad = b.localidad AND a.measure = b.measure AND a.time >= b.time
  ASOF LEFT JOIN long n ON a.localidad = n.localidad AND a.measure = n.measure AND a.time < n.time
)
SELECT f.localidad, f.time, bool_or(c.time IS NOT NULL) AS delivered, max(value) FILTER (measure = 'temp_c') AS temp_c,
  max(value) FILTER (measure = 'presion_mb') AS presion_mb, max(value) FILTER (measure = 'humedad') AS humedad, any_value(c.precip_mm) AS precip_mm
FROM filled f LEFT JOIN clean c ON f.localidad = c.localidad AND f.time = c.time
GROUP BY f.localidad, f.time
