-- cursor_lookup: statement of the job's result over the source tables (DuckDB).
WITH l AS (SELECT DISTINCT * FROM cursor_log)
SELECT table_name, arg_max(incremental_column, batch_id) AS incremental_column, arg_max(last_value, batch_id) AS last_value, max(batch_id) AS batch_id FROM l GROUP BY table_name
