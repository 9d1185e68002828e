-- late_rows_report: statement of the job's result over the source tables (DuckDB).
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
runs AS (
  SELECT f.run_id, min(f.requested_at) AS run_start, max(x.time) AS run_top
  FROM history_fetches f LEFT JOIN w x ON x.fetch_id = f.fetch_id
  GROUP BY f.run_id
),
rc AS (
  SELECT run_id, run_start, greatest((SELECT c FROM cur),
    coalesce(max(run_top) OVER (ORDER BY run_start, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             (SELECT c FROM cur))) AS cursor_before
  FROM runs
)
SELECT w.run_id, fetch_id, hour_pos, localidad, time, rc.cursor_before,
  CASE WHEN time IS NULL THEN 'null_time' ELSE 'not_after_cursor' END AS reason
FROM w JOIN rc USING (run_id) WHERE time IS NULL OR time <= rc.cursor_before
