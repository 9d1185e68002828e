-- place_overview: statement of the job's result over the source tables (DuckDB).
SELECT * FROM (${current_bronze_to_silver}
) AS snapshot FULL JOIN (${hourly_bronze_to_silver}
) AS hours USING (localidad)
