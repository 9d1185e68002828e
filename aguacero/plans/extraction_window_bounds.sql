-- extraction_window_bounds: statement of the job's result over the source tables (DuckDB).
WITH x AS (SELECT fetch_id, timezone('UTC', requested_at) - INTERVAL 185 MINUTE AS window_start FROM history_fetches)
SELECT fetch_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(window_start AS DATE) AS start_date, CAST(window_start + INTERVAL 1 HOUR AS DATE) AS end_date FROM x
