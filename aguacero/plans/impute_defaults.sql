-- impute_defaults: statement of the job's result over the source tables (DuckDB).
WITH h0 AS (
  SELECT fetch_id, run_id, requested_at, doc.location AS loc, doc.forecast.forecastday[1].hour AS hrs,
         timezone('UTC', requested_at) - INTERVAL 185 MINUTE AS ws
  FROM history_fetches WHERE doc IS NOT NULL
),
h AS (
  SELECT fetch_id, run_id, requested_at, loc, loc.name AS localidad, CAST(i AS INTEGER) AS hour_pos,
         hrs[i + 1] AS e, CASE WHEN regexp_matches(hrs[i + 1].time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$') THEN try_strptime(hrs[i + 1].time, '%Y-%m-%d %H:%M') END AS time, ws, ws + INTERVAL 1 HOUR AS we
  FROM h0, unnest(range(coalesce(len(hrs), 0))) AS t(i)
),
w AS (SELECT * FROM h WHERE time BETWEEN ws AND we),
p AS (SELECT localidad, strftime(time, '%Y-%m-%d') AS fecha, CAST(hour(time) AS INTEGER) AS hora, e.temp_c AS temp_c, e.pressure_mb AS presion_mb, e.precip_mm AS precip_mm, e.humidity AS humedad FROM w)
SELECT localidad, coalesce(fecha, '1900-01-01') AS fecha, coalesce(hora, 0) AS hora,
  coalesce(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, -1) AS temp_c,
  coalesce(CASE WHEN isnan(presion_mb) THEN NULL ELSE presion_mb END, -1) AS presion_mb,
  coalesce(CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END, -1) AS precip_mm,
  coalesce(CASE WHEN isnan(humedad) THEN NULL ELSE humedad END, -1) AS humedad
FROM p
