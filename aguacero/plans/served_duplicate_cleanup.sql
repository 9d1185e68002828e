-- served_duplicate_cleanup: statement of the job's result over the source tables (DuckDB).
WITH s AS (SELECT * FROM served_hourly)
SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY localidad, fecha, hora ORDER BY id DESC) = 1
