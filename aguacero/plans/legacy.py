"""Moving the legacy readings of the source database into the hourly serving table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.functions import times
from aguacero.operators import clean, combine, latest
from aguacero.plans.common import work_folder
from aguacero.plans.hourly import MEASURE_FILL, serving_hourly
from aguacero.sources.tables import read_table


def place_key(name: str) -> Column:
    """Names that differ only in case or outer spaces are one place."""
    return F.lower(F.trim(name))


def legacy_readings_to_served(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Append the last legacy reading of each place and hour that is not served yet; return the new rows.

    A place gets its most frequent spelling.  Measures that the legacy table lacks, or that
    are null, hold the fill value.  A second run on the same work folder appends nothing.
    """
    readings = (clean.drop_null_keys(read_table(spark, tables, "sql_readings"), ["localidad", "time_update"])
                .select("id", F.trim("localidad").alias("spelling"), place_key("localidad").alias("place"), "time_update",
                        times.midnight("time_update").alias("fecha"), times.hour_part("time_update").alias("hora"),
                        F.col("temperatura").alias("temp_c"), F.col("humedad")))
    spellings = (readings.groupBy("place", "spelling").count().groupBy("place")
                 .agg(F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias("localidad")))
    hours = latest.latest_per_key(readings, ["place", "fecha", "hora"], [F.col("time_update"), F.col("id")])

    table = serving_hourly(spark, tables, work_folder(spark, work, "legacy_readings_to_served"))
    served = table.read().where("localidad is not null").select(place_key("localidad").alias("place"), "fecha", "hora")
    rows = combine.new_keys_only(hours, served, ["place", "fecha", "hora"]).join(spellings, "place")
    missing = F.lit(MEASURE_FILL)
    rows = clean.impute(rows, {"temp_c": MEASURE_FILL, "humedad": MEASURE_FILL}).select(
        F.lit(None).cast("bigint").alias("id"), "localidad", "fecha", "hora", "temp_c", missing.alias("presion_mb"),
        missing.alias("precip_mm"), "humedad")
    return table.append(rows, [F.col("localidad"), F.col("fecha"), F.col("hora")])
