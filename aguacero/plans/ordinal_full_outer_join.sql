-- ordinal_full_outer_join: statement of the job's result over the source tables (DuckDB).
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
l AS (SELECT row_number() OVER (ORDER BY requested_at, fetch_id, hour_pos) - 1 AS ordinal, fetch_id AS hour_fetch_id, time AS hour_time FROM w),
r AS (SELECT row_number() OVER (ORDER BY requested_at, fetch_id) - 1 AS ordinal, fetch_id AS parent_fetch_id, doc.location.name AS parent_name FROM history_fetches WHERE doc IS NOT NULL)
SELECT coalesce(l.ordinal, r.ordinal) AS ordinal, hour_fetch_id, hour_time, parent_fetch_id, parent_name FROM l FULL OUTER JOIN r ON l.ordinal = r.ordinal
