-- hourly_latest_revision: statement of the job's result over the source tables (DuckDB).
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
)
SELECT * FROM rv
