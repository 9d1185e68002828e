-- served_vs_source_reconcile: statement of the job's result over the source tables (DuckDB).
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
rv0 AS (
  SELECT localidad, CAST(time AS DATE) AS fecha, CAST(hour(time) AS INTEGER) AS hora,
    arg_max({'t': e.temp_c, 'p': e.pressure_mb, 'r': e.precip_mm, 'u': e.humidity},
            (requested_at, fetch_id, hour_pos)) AS v,
    count(*) AS revisions
  FROM h WHERE localidad IS NOT NULL AND time IS NOT NULL
  GROUP BY ALL
),
rv AS (
  SELECT localidad, fecha, hora, v.t AS temp_c, v.p AS presion_mb, v.r AS precip_mm, v.u AS humedad, revisions
  FROM rv0
),
sd AS (
  SELECT * FROM served_hourly
  QUALIFY row_number() OVER (PARTITION BY localidad, fecha, hora ORDER BY id DESC) = 1
),
sk AS (
  SELECT localidad, CAST(fecha AS DATE) AS fecha, hora, temp_c, presion_mb, precip_mm, humedad FROM sd
  WHERE localidad IS NOT NULL AND fecha IS NOT NULL AND hora IS NOT NULL AND CAST(fecha AS DATE) <> DATE '1900-01-01'
),
src AS (
  SELECT localidad, fecha, hora,
    coalesce(CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, -1) AS temp_c,
    coalesce(CASE WHEN isnan(presion_mb) THEN NULL ELSE presion_mb END, -1) AS presion_mb,
    coalesce(CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END, -1) AS precip_mm,
    coalesce(CASE WHEN isnan(humedad) THEN NULL ELSE humedad END, -1) AS humedad
  FROM rv
)
SELECT coalesce(a.localidad, b.localidad) AS localidad, coalesce(a.fecha, b.fecha) AS fecha,
  coalesce(a.hora, b.hora) AS hora,
  CASE WHEN b.localidad IS NULL THEN 'missing' WHEN a.localidad IS NULL THEN 'extra'
       WHEN a.temp_c IS NOT DISTINCT FROM b.temp_c AND a.presion_mb IS NOT DISTINCT FROM b.presion_mb
        AND a.precip_mm IS NOT DISTINCT FROM b.precip_mm AND a.humedad IS NOT DISTINCT FROM b.humedad
       THEN 'same' ELSE 'differs' END AS status
FROM src a FULL OUTER JOIN sk b ON a.localidad = b.localidad AND a.fecha = b.fecha AND a.hora = b.hora
