-- history_failure_quarantine: statement of the job's result over the source tables (DuckDB).
WITH x AS (SELECT fetch_id, q, dt, requested_at, status, error,
  CASE WHEN status IS NULL THEN 'no_answer'
       WHEN status < 200 OR status > 299 THEN 'http_error'
       WHEN doc IS NULL THEN 'no_document'
       WHEN doc.forecast.forecastday IS NULL OR len(doc.forecast.forecastday) = 0 THEN 'no_days' END AS reason
  FROM history_fetches)
SELECT * FROM x WHERE reason IS NOT NULL
