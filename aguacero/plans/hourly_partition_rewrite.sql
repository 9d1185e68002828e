-- hourly_partition_rewrite: statement of the job's result over the source tables (DuckDB).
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
r AS (SELECT fetch_id, hour_pos, localidad, time, e.temp_c AS temp_c, CAST(time AS DATE) AS update_date, CAST(hour(time) AS INTEGER) AS update_hour FROM w),
touched AS (SELECT DISTINCT update_date, update_hour FROM r WHERE fetch_id % 2 = 0)
SELECT r.* FROM r WHERE fetch_id % 2 = 0
UNION ALL
SELECT r.* FROM r WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.update_date IS NOT DISTINCT FROM r.update_date
  AND t.update_hour IS NOT DISTINCT FROM r.update_hour)
