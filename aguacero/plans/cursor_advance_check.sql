-- cursor_advance_check: statement of the job's result over the source tables (DuckDB).
WITH l AS (SELECT DISTINCT batch_id, table_name, last_value FROM cursor_log),
p AS (SELECT *, max(last_value) OVER (PARTITION BY table_name ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous FROM l)
SELECT batch_id, table_name, last_value, previous,
  CASE WHEN last_value IS NULL THEN 'rejected' WHEN previous IS NULL THEN 'first'
       WHEN last_value >= previous THEN 'accepted' ELSE 'rejected' END AS verdict FROM p
