-- local_hours_to_bronze: statement of the job's result over the source tables (DuckDB).
WITH offsets AS (
  SELECT q, requested_at, arg_max(CAST(json_extract(body, '$.location.tz_offset_min') AS INTEGER), fetch_id) AS offset_min
  FROM current_fetches
  WHERE status = 200
    AND CASE WHEN json_valid(body)
             THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.location') = 'OBJECT', false)
                  AND coalesce(json_type(body, '$.location.tz_offset_min') <> 'NULL', false)
             ELSE false END
  GROUP BY q, requested_at
),
f AS (
  SELECT h.fetch_id, h.requested_at, h.doc, coalesce(o.offset_min, -180) AS offset_min
  FROM history_fetches h ASOF LEFT JOIN offsets o ON h.q = o.q AND h.requested_at >= o.requested_at
  WHERE h.doc IS NOT NULL
),
x AS (
  SELECT fetch_id, CAST(i AS INTEGER) AS hour_pos, requested_at, doc.location.name AS localidad, offset_min,
    timezone('UTC', requested_at) + to_minutes(offset_min - 5) AS ws, doc.forecast.forecastday[1].hour[i + 1] AS e
  FROM f, unnest(range(coalesce(len(doc.forecast.forecastday[1].hour), 0))) AS t(i)
),
h AS (
  SELECT *,
    CASE WHEN regexp_matches(e.time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$') THEN try_strptime(e.time, '%Y-%m-%d %H:%M') END AS time
  FROM x
)
SELECT fetch_id, hour_pos, requested_at, localidad, offset_min, time, e.temp_c AS temp_c, e.pressure_mb AS pressure_mb,
  e.precip_mm AS precip_mm, e.humidity AS humidity, e.condition.text AS condition_text,
  CAST(time AS DATE) AS update_date, CAST(hour(time) AS INTEGER) AS update_hour
FROM h WHERE time BETWEEN ws AND ws + INTERVAL 1 HOUR
