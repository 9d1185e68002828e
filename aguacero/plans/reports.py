"""Reports over the recorded responses: daily weather, forecast accuracy and service health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.functions import times
from aguacero.operators import latest, nested
from aguacero.plans.common import work_folder
from aguacero.plans.hourly import answered, latest_revisions
from aguacero.sinks import lake
from aguacero.sources import responses
from aguacero.sources.tables import read_history, read_table


def observed(epoch: Column) -> Column:
    """Whether an hour had begun when its document was requested; later hours are forecasts."""
    return F.coalesce(epoch <= F.unix_seconds("requested_at"), F.lit(False))


def daily_weather_summary(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Temperature range and mean, rain and humidity per place and day, from the latest known hours.

    ``observed_hours`` counts the hours that are measurements rather than forecasts.
    """
    hours = latest_revisions(spark, tables, observed=observed(F.col("h.time_epoch")))
    summary = hours.groupBy("localidad", "fecha").agg(
        F.count(F.lit(1)).cast("int").alias("hours"), F.count_if("observed").cast("int").alias("observed_hours"),
        F.min("temp_c").alias("temp_min"), F.max("temp_c").alias("temp_max"), F.avg("temp_c").alias("temp_avg"),
        F.sum("precip_mm").alias("precip_total"), F.avg("humedad").alias("humedad_avg"))
    path = f"{work_folder(spark, work, 'daily_weather_summary')}/reports/daily_weather"
    lake.write_partitioned(summary, path, whole=True)
    return lake.read_zone(spark, path, summary.schema)


def forecast_error_by_lead(spark: SparkSession, tables: str) -> DataFrame:
    """How far forecast temperatures were from the ones observed later, by hours of lead time."""
    entries = (nested.explode_hours(answered(spark, tables, ("time_epoch", "temp_c")), ["q", "fetch_id", "requested_at"])
               .select("q", "fetch_id", "requested_at", "hour_pos", F.col("h.time_epoch").alias("epoch"), F.col("h.temp_c").alias("temp_c"))
               .where(F.col("epoch").isNotNull() & F.col("temp_c").isNotNull()))
    known = latest.latest_per_key(entries.where(observed(F.col("epoch"))), ["q", "epoch"],
                                  [F.col("requested_at"), F.col("fetch_id"), F.col("hour_pos")])
    lead = (F.col("epoch") * 1_000_000 - F.unix_micros("requested_at")) / 3_600_000_000
    pairs = (entries.where(~observed(F.col("epoch"))).select("q", "epoch", F.ceil(lead).cast("int").alias("lead_hours"), "temp_c")
             .join(known.select("q", "epoch", F.col("temp_c").alias("truth")), ["q", "epoch"]))
    error = F.col("temp_c") - F.col("truth")
    return pairs.groupBy("lead_hours").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg("temp_c").alias("mean_forecast"), F.avg("truth").alias("mean_observed"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))


def fetch_health_daily(spark: SparkSession, tables: str) -> DataFrame:
    """How the weather service answered, per endpoint and UTC day.

    A key has no data on a day when none of its requests got a usable answer.
    """
    current = (responses.with_body(read_table(spark, tables, "current_fetches"))
               .select(F.lit("current").alias("endpoint"), "fetch_id", "q", "requested_at",
                       responses.outcome().alias("outcome"), "latency_ms").distinct())
    history = read_history(spark, tables, ()).select(
        F.lit("history").alias("endpoint"), "fetch_id", "q", "requested_at",
        F.coalesce(responses.history_failure(), F.lit("ok")).alias("outcome"), F.lit(None).cast("int").alias("latency_ms"))
    is_ = lambda *outcomes: F.col("outcome").isin(*outcomes)
    keys = F.count_distinct("q") - F.count_distinct(F.when(is_("ok"), F.col("q")))
    return (current.unionByName(history)
            .groupBy("endpoint", times.date_part(times.utc_wall_clock(spark, "requested_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_("no_answer")).alias("no_answer"),
                 F.count_if(is_("http_error")).alias("http_error"),
                 F.count_if(~is_("no_answer", "http_error", "ok")).alias("bad_answer"), F.count_if(is_("ok")).alias("ok"),
                 keys.alias("keys_without_data"),
                 F.expr("percentile_disc(0.95) within group (order by latency_ms)").cast("int").alias("p95_latency_ms")))
