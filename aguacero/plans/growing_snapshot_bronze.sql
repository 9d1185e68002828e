-- growing_snapshot_bronze: statement of the job's result over the source tables (DuckDB).
WITH g AS (
  SELECT DISTINCT fetch_id, body FROM current_fetches
  WHERE status = 200
    AND CASE WHEN json_valid(body)
             THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.location') = 'OBJECT', false)
             ELSE false END
),
t AS (
  SELECT substr(j.fullkey, 3) AS path, j.type,
    CASE WHEN json_exists(g.body, '$.current.air_quality') THEN 2 ELSE 1 END AS load
  FROM g, json_tree(g.body) AS j
  WHERE j.type NOT IN ('OBJECT', 'NULL') AND j.fullkey NOT LIKE '%[%'
)
SELECT path,
  CASE WHEN bool_and(type = 'BOOLEAN') THEN 'boolean'
       WHEN bool_and(type IN ('UBIGINT', 'BIGINT')) THEN 'bigint'
       WHEN bool_and(type IN ('UBIGINT', 'BIGINT', 'DOUBLE')) THEN 'double'
       ELSE 'string' END AS type,
  CAST(min(load) AS INTEGER) AS first_load, count(*) AS non_null
FROM t GROUP BY 1
