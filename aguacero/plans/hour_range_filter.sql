-- hour_range_filter: statement of the job's result over the source tables (DuckDB).
WITH h0 AS (
  SELECT fetch_id, run_id, requested_at, doc.location AS loc, doc.forecast.forecastday[1].hour AS hrs,
         timezone('UTC', requested_at) - INTERVAL 185 MINUTE AS ws
  FROM history_fetches WHERE doc IS NOT NULL
),
h AS (
  SELECT fetch_id, run_id, requested_at, loc, loc.name AS localidad, CAST(i AS INTEGER) AS hour_pos,
         hrs[i + 1] AS e, CASE WHEN regexp_matches(hrs[i + 1].time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$') THEN try_strptime(hrs[i + 1].time, '%Y-%m-%d %H:%M') END AS time, ws, ws + INTERVAL 1 HOUR AS we
  FROM h0, unnest(range(coalesce(len(hrs), 0))) AS t(i)
)
SELECT fetch_id, hour_pos, requested_at, localidad, time, e.temp_c AS temp_c, e.pressure_mb AS pressure_mb, e.precip_mm AS precip_mm, e.humidity AS humidity, e.condition.text AS condition_text FROM h WHERE time BETWEEN TIMESTAMP '2024-06-22 13:57:00' AND TIMESTAMP '2024-06-22 14:57:00'
