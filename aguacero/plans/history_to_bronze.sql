-- history_to_bronze: statement of the job's result over the source tables (DuckDB).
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
cur AS (SELECT arg_max(last_value, batch_id) AS c FROM cursor_log WHERE table_name = 'history_fetches'),
b AS (
  SELECT fetch_id, hour_pos, requested_at, loc.name AS location_name, loc.region AS location_region,
    loc.country AS location_country, loc.lat AS location_lat, loc.lon AS location_lon,
    loc.localtime AS location_localtime, time, e.time_epoch AS time_epoch, e.temp_c AS temp_c,
    e.is_day AS is_day, e.condition.text AS condition_text, e.condition.code AS condition_code,
    e.wind_kph AS wind_kph, e.pressure_mb AS pressure_mb, e.precip_mm AS precip_mm,
    e.humidity AS humidity, e.cloud AS cloud, e.feelslike_c AS feelslike_c,
    e.chance_of_rain AS chance_of_rain, CAST(time AS DATE) AS update_date,
    CAST(hour(time) AS INTEGER) AS update_hour
  FROM w, cur WHERE time > cur.c
)
SELECT * FROM b
