-- parse_current_body: statement of the job's result over the source tables (DuckDB).
WITH d AS (SELECT DISTINCT * FROM current_fetches WHERE body IS NOT NULL),
x AS (SELECT fetch_id, body, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS parsed FROM d)
SELECT fetch_id, parsed,
  CASE WHEN parsed THEN json_extract_string(body, '$.location.name') END AS name,
  CASE WHEN parsed THEN json_extract_string(body, '$.current.last_updated') END AS last_updated,
  CASE WHEN parsed THEN TRY_CAST(json_extract(body, '$.current.temp_c') AS DOUBLE) END AS temp_c,
  CASE WHEN parsed THEN TRY_CAST(json_extract(body, '$.error.code') AS BIGINT) END AS error_code,
  CASE WHEN parsed THEN json_extract_string(body, '$.error.message') END AS error_message
FROM x
