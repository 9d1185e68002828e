-- daily_weather_summary: statement of the job's result over the source tables (DuckDB).
WITH docs AS (
  SELECT fetch_id, requested_at, doc.location.name AS localidad, doc.forecast.forecastday[1].hour AS hours
  FROM history_fetches WHERE doc IS NOT NULL
),
entries AS (
  SELECT fetch_id, requested_at, localidad, i AS hour_pos, hours[i + 1] AS e,
         CASE WHEN regexp_matches(hours[i + 1].time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$')
              THEN try_strptime(hours[i + 1].time, '%Y-%m-%d %H:%M') END AS time
  FROM docs, unnest(range(coalesce(len(hours), 0))) AS t(i)
),
latest AS (
  SELECT localidad, CAST(time AS DATE) AS fecha, hour(time) AS hora,
         arg_max({'e': e, 'at': requested_at}, (requested_at, fetch_id, hour_pos)) AS v
  FROM entries WHERE localidad IS NOT NULL AND time IS NOT NULL GROUP BY ALL
)
SELECT localidad, fecha, CAST(count(*) AS INTEGER) AS hours,
       CAST(count(*) FILTER (v.e.time_epoch * 1000000 <= epoch_us(v.at)) AS INTEGER) AS observed_hours,
       min(v.e.temp_c) AS temp_min, max(v.e.temp_c) AS temp_max, avg(v.e.temp_c) AS temp_avg,
       sum(v.e.precip_mm) AS precip_total, avg(v.e.humidity) AS humedad_avg
FROM latest GROUP BY ALL
