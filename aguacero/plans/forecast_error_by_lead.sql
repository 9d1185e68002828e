-- forecast_error_by_lead: statement of the job's result over the source tables (DuckDB).
WITH docs AS (
  SELECT q, fetch_id, requested_at, doc.forecast.forecastday[1].hour AS hours FROM history_fetches WHERE doc IS NOT NULL
),
entries AS (
  SELECT q, fetch_id, requested_at, i AS hour_pos, hours[i + 1].time_epoch AS epoch, hours[i + 1].temp_c AS temp_c,
         hours[i + 1].time_epoch * 1000000 - epoch_us(requested_at) AS ahead
  FROM docs, unnest(range(coalesce(len(hours), 0))) AS t(i)
  WHERE hours[i + 1].time_epoch IS NOT NULL AND hours[i + 1].temp_c IS NOT NULL
),
known AS (
  SELECT q, epoch, arg_max(temp_c, (requested_at, fetch_id, hour_pos)) AS truth FROM entries WHERE ahead <= 0 GROUP BY ALL
)
SELECT CAST(ceil(ahead / 3600000000) AS INTEGER) AS lead_hours, count(*) AS forecasts, avg(temp_c) AS mean_forecast,
       avg(truth) AS mean_observed, avg(abs(temp_c - truth)) AS mae, sqrt(avg((temp_c - truth) ** 2)) AS rmse
FROM entries JOIN known USING (q, epoch) WHERE ahead > 0 GROUP BY ALL
