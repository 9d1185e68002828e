-- latest_row_per_place: statement of the job's result over the source tables (DuckDB).
WITH r AS (SELECT * FROM sql_readings)
SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY localidad ORDER BY time_update DESC NULLS FIRST, id DESC) = 1
