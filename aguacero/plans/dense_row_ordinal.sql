-- dense_row_ordinal: statement of the job's result over the source tables (DuckDB).
WITH r AS (SELECT id, time_update FROM sql_readings)
SELECT id, row_number() OVER (ORDER BY time_update ASC NULLS LAST, id) - 1 AS ordinal FROM r
