-- run_delta_counts: statement of the job's result over the source tables (DuckDB).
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
wc AS (SELECT run_id, count(*) AS windowed, count(*) FILTER (WHERE time > (SELECT c FROM cur)) AS past_cursor FROM w GROUP BY run_id),
fc AS (SELECT run_id, count(*) AS fetches, count(doc) AS answered FROM history_fetches GROUP BY run_id)
SELECT fc.run_id, fetches, answered, coalesce(windowed, 0) AS windowed, coalesce(past_cursor, 0) AS past_cursor,
  coalesce(past_cursor, 0) = 0 AS empty
FROM fc LEFT JOIN wc USING (run_id)
