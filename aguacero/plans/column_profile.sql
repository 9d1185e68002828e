-- column_profile: statement of the job's result over the source tables (DuckDB).
WITH d AS (SELECT DISTINCT * FROM current_fetches),
g AS (
  SELECT * FROM d
  WHERE status = 200
    AND CASE WHEN json_valid(body)
             THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.location') = 'OBJECT', false)
             ELSE false END
),
s AS (
  SELECT fetch_id, q, requested_at,
    json_extract_string(body, '$.location.name') AS location_name,
    json_extract_string(body, '$.location.region') AS location_region,
    json_extract_string(body, '$.location.country') AS location_country,
    TRY_CAST(json_extract(body, '$.location.lat') AS DOUBLE) AS location_lat,
    TRY_CAST(json_extract(body, '$.location.lon') AS DOUBLE) AS location_lon,
    TRY_CAST(json_extract(body, '$.location.tz_offset_min') AS BIGINT) AS location_tz_offset_min,
    TRY_CAST(json_extract(body, '$.location.localtime_epoch') AS BIGINT) AS location_localtime_epoch,
    json_extract_string(body, '$.location.localtime') AS location_localtime,
    TRY_CAST(json_extract(body, '$.current.last_updated_epoch') AS BIGINT) AS current_last_updated_epoch,
    CASE WHEN regexp_matches(json_extract_string(body, '$.current.last_updated'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$') THEN try_strptime(json_extract_string(body, '$.current.last_updated'), '%Y-%m-%d %H:%M') END AS current_last_updated,
    TRY_CAST(json_extract(body, '$.current.temp_c') AS DOUBLE) AS current_temp_c,
    TRY_CAST(json_extract(body, '$.current.is_day') AS BIGINT) AS current_is_day,
    json_extract_string(body, '$.current.condition.text') AS current_condition_text,
    json_extract_string(body, '$.current.condition.icon') AS current_condition_icon,
    TRY_CAST(json_extract(body, '$.current.condition.code') AS BIGINT) AS current_condition_code,
    TRY_CAST(json_extract(body, '$.current.wind_kph') AS DOUBLE) AS current_wind_kph,
    TRY_CAST(json_extract(body, '$.current.pressure_mb') AS DOUBLE) AS current_pressure_mb,
    TRY_CAST(json_extract(body, '$.current.precip_mm') AS DOUBLE) AS current_precip_mm,
    TRY_CAST(json_extract(body, '$.current.humidity') AS BIGINT) AS current_humidity,
    TRY_CAST(json_extract(body, '$.current.cloud') AS BIGINT) AS current_cloud,
    TRY_CAST(json_extract(body, '$.current.feelslike_c') AS DOUBLE) AS current_feelslike_c,
    TRY_CAST(json_extract(body, '$.current.air_quality.co') AS DOUBLE) AS current_air_quality_co,
    TRY_CAST(json_extract(body, '$.current.air_quality.no2') AS DOUBLE) AS current_air_quality_no2
  FROM g
),
p AS (
  SELECT location_name AS localidad, location_region AS region, location_country AS pais,
    strftime(CASE WHEN regexp_matches(location_localtime, '^\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}$') THEN try_strptime(location_localtime, '%Y-%m-%d %H:%M') END, '%Y-%m-%d %H:%M:%S') AS local_time,
    location_lat AS latitud, location_lon AS longitud, current_condition_text AS cond_climatica
  FROM s
),
c AS (
  SELECT fetch_id, location_name AS localidad, location_region AS region, location_country AS pais,
    coalesce(CASE WHEN regexp_matches(location_localtime, '^\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}$') THEN try_strptime(location_localtime, '%Y-%m-%d %H:%M') END, TIMESTAMP '1900-01-01 00:00:00') AS local_time,
    CAST(trunc(coalesce(location_lat, -1)) AS SMALLINT) AS latitud,
    CAST(trunc(coalesce(location_lon, -1)) AS SMALLINT) AS longitud,
    coalesce(current_condition_text, 'Nada') AS cond_climatica
  FROM s
  WHERE location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL
),
silver AS (
  SELECT localidad, region, pais, local_time, latitud, longitud, cond_climatica FROM c
  QUALIFY row_number() OVER (PARTITION BY localidad ORDER BY local_time DESC, fetch_id DESC) = 1
)
SELECT * FROM (
  SELECT 'before' AS stage, 'localidad' AS column_name, 'string' AS type, count(*) AS rows, count(localidad) AS non_null FROM p
  UNION ALL SELECT 'before', 'region', 'string', count(*), count(region) FROM p
  UNION ALL SELECT 'before', 'pais', 'string', count(*), count(pais) FROM p
  UNION ALL SELECT 'before', 'local_time', 'string', count(*), count(local_time) FROM p
  UNION ALL SELECT 'before', 'latitud', 'double', count(*), count(latitud) FROM p
  UNION ALL SELECT 'before', 'longitud', 'double', count(*), count(longitud) FROM p
  UNION ALL SELECT 'before', 'cond_climatica', 'string', count(*), count(cond_climatica) FROM p
  UNION ALL SELECT 'after', 'localidad', 'string', count(*), count(localidad) FROM silver
  UNION ALL SELECT 'after', 'region', 'string', count(*), count(region) FROM silver
  UNION ALL SELECT 'after', 'pais', 'string', count(*), count(pais) FROM silver
  UNION ALL SELECT 'after', 'local_time', 'timestamp_ntz', count(*), count(local_time) FROM silver
  UNION ALL SELECT 'after', 'latitud', 'smallint', count(*), count(latitud) FROM silver
  UNION ALL SELECT 'after', 'longitud', 'smallint', count(*), count(longitud) FROM silver
  UNION ALL SELECT 'after', 'cond_climatica', 'string', count(*), count(cond_climatica) FROM silver)
