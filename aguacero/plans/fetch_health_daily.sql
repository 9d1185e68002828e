-- fetch_health_daily: statement of the job's result over the source tables (DuckDB).
WITH requests AS (
  SELECT 'current' AS endpoint, q, requested_at, status, latency_ms,
         CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.location') = 'OBJECT', false) ELSE false END AS usable
  FROM (SELECT DISTINCT * FROM current_fetches)
  UNION ALL
  SELECT 'history', q, requested_at, status, NULL, coalesce(len(doc.forecast.forecastday), 0) > 0 FROM history_fetches
),
judged AS (
  SELECT *, CAST(timezone('UTC', requested_at) AS DATE) AS day, status BETWEEN 200 AND 299 AS answered FROM requests
)
SELECT endpoint, day, count(*) AS requests, count(*) FILTER (status IS NULL) AS no_answer,
       count(*) FILTER (NOT answered) AS http_error, count(*) FILTER (answered AND NOT usable) AS bad_answer,
       count(*) FILTER (answered AND usable) AS ok,
       count(DISTINCT q) - count(DISTINCT q) FILTER (answered AND usable) AS keys_without_data,
       quantile_disc(latency_ms, 0.95) AS p95_latency_ms
FROM judged GROUP BY ALL
