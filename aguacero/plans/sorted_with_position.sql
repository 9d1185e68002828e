-- sorted_with_position: statement of the job's result over the source tables (DuckDB).
WITH s AS (SELECT id, localidad, fecha FROM served_hourly)
SELECT id, localidad, fecha, row_number() OVER (ORDER BY localidad ASC NULLS LAST, fecha ASC NULLS LAST, id) - 1 AS position FROM s
