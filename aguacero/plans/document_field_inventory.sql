-- document_field_inventory: statement of the job's result over the source tables (DuckDB).
WITH d AS (SELECT DISTINCT * FROM current_fetches),
g AS (
  SELECT * FROM d
  WHERE status = 200
    AND CASE WHEN json_valid(body)
             THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.location') = 'OBJECT', false)
             ELSE false END
),
t AS (
  SELECT g.fetch_id, j.fullkey, j.type
  FROM g, json_tree(g.body) AS j
  WHERE j.type <> 'OBJECT' AND j.fullkey NOT LIKE '%[%'
)
SELECT substr(fullkey, 3) AS path,
  count(*) FILTER (WHERE type <> 'NULL') AS present,
  count(*) FILTER (WHERE type = 'NULL') AS nulls
FROM t GROUP BY 1
