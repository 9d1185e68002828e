-- first_day_hour_counts: statement of the job's result over the source tables (DuckDB).
WITH f AS (SELECT fetch_id, doc.forecast.forecastday AS days FROM history_fetches WHERE doc IS NOT NULL)
SELECT fetch_id, CAST(coalesce(len(days), 0) AS INTEGER) AS days,
  CASE WHEN regexp_matches(days[1].date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(days[1].date AS DATE) END AS first_date,
  CASE WHEN days[1] IS NOT NULL THEN CAST(coalesce(len(days[1].hour), 0) AS INTEGER) END AS hours,
  CASE WHEN days[1] IS NOT NULL THEN CAST(coalesce(len(list_distinct(list_filter(list_transform(days[1].hour, lambda x: x.time), lambda t: t IS NOT NULL))), 0) AS INTEGER) END AS distinct_hours
FROM f
