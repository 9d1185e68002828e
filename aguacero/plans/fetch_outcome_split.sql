-- fetch_outcome_split: statement of the job's result over the source tables (DuckDB).
WITH d AS (SELECT DISTINCT * FROM current_fetches)
SELECT fetch_id, q, requested_at, status,
  CASE WHEN status IS NULL THEN 'no_answer'
       WHEN status < 200 OR status > 299 THEN 'http_error'
       WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                 AND coalesce(json_type(body, '$.location') = 'OBJECT', false) ELSE false END THEN 'ok'
       ELSE 'bad_body' END AS outcome,
  error
FROM d
