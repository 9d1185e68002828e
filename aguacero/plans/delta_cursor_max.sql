-- delta_cursor_max: statement of the job's result over the source tables (DuckDB).
WITH cur AS (SELECT arg_max(last_value, batch_id) AS c FROM cursor_log WHERE table_name = 'sql_readings')
SELECT 'sql_readings' AS table_name, cur.c AS previous,
  coalesce(max(time_update) FILTER (WHERE time_update > cur.c), cur.c) AS new_value,
  count(*) FILTER (WHERE time_update > cur.c) AS rows
FROM cur LEFT JOIN sql_readings ON true GROUP BY cur.c
