-- history_request_keys: statement of the job's result over the source tables (DuckDB).
WITH k AS (SELECT DISTINCT q FROM places WHERE active)
SELECT q, CAST(d AS DATE) AS dt FROM k, unnest(generate_series(DATE '2024-06-22', DATE '2024-06-23', INTERVAL 1 DAY)) AS t(d)
