"""Hourly series per place: complete series with interpolated gaps, and spells of rain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aguacero.plans.common import work_folder
from aguacero.plans.hourly import latest_revisions
from aguacero.sinks import lake

#: Measures that change steadily, so a missing one can be told from its neighbours; rain can not.
STEADY = ("temp_c", "presion_mb", "humedad")
FIRST_DAY = "1970-01-01"


def hour_number() -> Column:
    """Hours from the first day of 1970 to ``fecha`` plus ``hora`` hours, on the wall clock."""
    return F.datediff("fecha", F.lit(FIRST_DAY).cast("date")).cast("bigint") * 24 + F.col("hora")


def time_of(hour: Column) -> Column:
    """The wall-clock time of an hour number."""
    days = F.floor(hour / 24).cast("int")
    return F.date_add(F.lit(FIRST_DAY).cast("date"), days).cast("timestamp_ntz") + F.make_dt_interval(hours=F.pmod(hour, F.lit(24)).cast("int"))


def known(value: str | Column) -> Column:
    """The value, or null where it is NaN."""
    return F.nanvl(value, F.lit(None).cast("double"))


def completed(rows: DataFrame) -> DataFrame:
    """``rows`` (one per ``localidad`` and ``hour``) with every hour between a place's first and last one.

    Each row looks up the nearest known values before and after it, then stands for itself and
    the hours missing up to the next row, so nothing is joined and a place's rows are sorted by Spark.
    """
    place = Window.partitionBy("localidad")
    before = place.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    after = place.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    point = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col("hour").alias("at"), F.col(c).alias("value")))
    rows = rows.withColumns({c: known(c) for c in (*STEADY, "precip_mm")})
    rows = rows.withColumns({"_next": F.lead("hour").over(place.orderBy("hour")),
                             **{f"_{c}_before": F.last(point(c), ignorenulls=True).over(before) for c in STEADY},
                             **{f"_{c}_after": F.last(point(c), ignorenulls=True).over(after) for c in STEADY}})
    hours = F.sequence(F.col("hour"), F.coalesce(F.col("_next") - 1, F.col("hour")))
    rows = rows.withColumn("_at", F.explode(hours))
    delivered = F.col("_at") == F.col("hour")

    def value(c: str) -> Column:
        low, high = F.col(f"_{c}_before"), F.col(f"_{c}_after")
        between = low["value"] + (high["value"] - low["value"]) * (F.col("_at") - low["at"]) / (high["at"] - low["at"])
        return F.when(delivered & F.col(c).isNotNull(), F.col(c)).otherwise(between).alias(c)

    return rows.select("localidad", time_of(F.col("_at")).alias("time"), delivered.alias("delivered"), *map(value, STEADY),
                       F.when(delivered, F.col("precip_mm")).alias("precip_mm"))


def hourly_series_complete(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Every hour of each place from its first to its last, for charts and models that need whole series.

    Missing temperature, pressure and humidity are interpolated in time; missing rain stays null.
    """
    rows = completed(latest_revisions(spark, tables).withColumn("hour", hour_number()))
    path = f"{work_folder(spark, work, 'hourly_series_complete')}/reports/hourly_series"
    lake.write_partitioned(rows, path, whole=True)
    return lake.read_zone(spark, path, rows.schema)


def rain_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Each longest run of consecutive wet hours of a place: when it began and ended, and how much fell.

    Within a run, the hour number less the row number stays the same.
    """
    wet = (latest_revisions(spark, tables).select("localidad", hour_number().alias("hour"), known("precip_mm").alias("precip_mm"))
           .where(F.col("precip_mm") > 0))
    run = F.col("hour") - F.row_number().over(Window.partitionBy("localidad").orderBy("hour"))
    spells = wet.withColumn("_run", run).groupBy("localidad", "_run").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.count(F.lit(1)).cast("int").alias("hours"),
        F.sum("precip_mm").alias("precip_total"), F.max("precip_mm").alias("precip_max"))
    return spells.select("localidad", time_of(F.col("first")).alias("start_time"), time_of(F.col("last")).alias("end_time"),
                         "hours", "precip_total", "precip_max")
