-- rain_spells: statement of the job's result over the source tables (DuckDB).
WITH wet AS (
  SELECT localidad, fecha + hora * INTERVAL 1 HOUR AS time, precip_mm
  FROM (${hourly_latest_revision}
  ) WHERE precip_mm > 0 AND NOT isnan(precip_mm)
),
begun AS (
  SELECT *, time - lag(time) OVER (PARTITION BY localidad ORDER BY time) IS DISTINCT FROM INTERVAL 1 HOUR AS begins FROM wet
),
numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY localidad ORDER BY time) AS spell FROM begun
)
SELECT localidad, min(time) AS start_time, max(time) AS end_time, CAST(count(*) AS INTEGER) AS hours,
  sum(precip_mm) AS precip_total, max(precip_mm) AS precip_max
FROM numbered GROUP BY localidad, spell
