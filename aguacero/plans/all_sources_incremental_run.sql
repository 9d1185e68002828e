-- all_sources_incremental_run: statement of the job's result over the source tables (DuckDB).
WITH cur AS (
  SELECT table_name, arg_max(incremental_column, batch_id) AS incremental_column, arg_max(last_value, batch_id) AS previous
  FROM cursor_log GROUP BY table_name
),
h AS (
  SELECT timezone('UTC', requested_at) - INTERVAL 185 MINUTE AS ws,
    unnest(list_transform(doc.forecast.forecastday[1].hour, lambda e: CASE WHEN regexp_matches(e.time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$')
      THEN try_strptime(e.time, '%Y-%m-%d %H:%M') END)) AS value
  FROM history_fetches WHERE doc IS NOT NULL
),
g AS (
  SELECT DISTINCT fetch_id, body FROM current_fetches
  WHERE status = 200
    AND CASE WHEN json_valid(body)
             THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.location') = 'OBJECT', false)
             ELSE false END
),
v AS (
  SELECT 'history_fetches' AS table_name, value FROM h WHERE value BETWEEN ws AND ws + INTERVAL 1 HOUR
  UNION ALL SELECT 'sql_readings', time_update FROM sql_readings
  UNION ALL SELECT 'current_fetches', CASE WHEN regexp_matches(json_extract_string(body, '$.current.last_updated'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$')
    THEN try_strptime(json_extract_string(body, '$.current.last_updated'), '%Y-%m-%d %H:%M') END FROM g
)
SELECT cur.table_name, any_value(incremental_column) AS incremental_column, any_value(previous) AS previous,
  count(v.value) AS rows, coalesce(max(v.value), any_value(previous)) AS new_value
FROM cur LEFT JOIN v ON v.table_name = cur.table_name AND v.value > cur.previous
GROUP BY cur.table_name
