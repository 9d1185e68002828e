-- hourly_bronze_compaction: statement of the job's result over the source tables (DuckDB).
SELECT CAST(time AS DATE) AS update_date, CAST(hour(time) AS INTEGER) AS update_hour, count(*) AS rows,
  count(DISTINCT fetch_id) AS fetches, 1 AS files
FROM (${unnest_all_hours}
) WHERE time IS NOT NULL GROUP BY ALL
