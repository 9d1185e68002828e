"""Hours of each history response that match its place's own clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.functions import times
from aguacero.operators import nested
from aguacero.operators.asof import latest_known
from aguacero.plans.common import work_folder
from aguacero.plans.current import columns_of, good_responses
from aguacero.plans.hourly import SHOWN_FIELDS, answered
from aguacero.sinks import lake

LOCAL_BRONZE_SCHEMA = ("fetch_id bigint, hour_pos int, requested_at timestamp, localidad string, offset_min int, time timestamp_ntz, temp_c double, "
                       "pressure_mb double, precip_mm double, humidity double, condition_text string, update_date date, update_hour int")
#: Minutes from UTC of a place whose offset was never seen.
USUAL_OFFSET = -int(times.ZONE_OFFSET.total_seconds() // 60)


def with_known_offset(fetches: DataFrame, responses: DataFrame) -> DataFrame:
    """``fetches`` with ``offset_min``, as the latest good current response to the same request text gave it by then."""
    offsets = responses.select("fetch_id", "q", "requested_at", F.col("doc.location.tz_offset_min").cast("int").alias("offset_min"))
    known = latest_known(fetches, offsets, by="q", at="requested_at", value="offset_min", tie="fetch_id")
    return known.withColumn("offset_min", F.coalesce("offset_min", F.lit(USUAL_OFFSET)))


def local_hours_to_bronze(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Hours inside each fetch's window, read on the clock of its place; landed in bronze by date and hour.

    Places in other zones, and those that change their offset in summer, get the hour that was
    current for them.  No cursor applies.
    """
    fetches = answered(spark, tables, SHOWN_FIELDS).select("fetch_id", "q", "requested_at", "doc")
    located = with_known_offset(fetches, good_responses(spark, tables))
    local = times.utc_wall_clock(spark, "requested_at") + F.make_dt_interval(mins="offset_min")
    start = local - times.interval(times.WINDOW_LAG)
    windowed = located.withColumns({"window_start": start, "window_end": times.window_end(start)})
    hours = nested.explode_hours(windowed, ["fetch_id", "requested_at", "offset_min", F.col("doc.location.name").alias("localidad")],
                                 nested.in_window(F.col("window_start"), F.col("window_end")))
    rows = nested.with_date_hour(hours.select("fetch_id", "hour_pos", "requested_at", "localidad", "offset_min", "time", *nested.hour_columns()))
    path = f"{work_folder(spark, work, 'local_hours_to_bronze')}/bronze/hourly_local"
    lake.write_partitioned(rows, path, ["update_date", "update_hour"], whole=True)
    return lake.read_zone(spark, path, LOCAL_BRONZE_SCHEMA).select(*columns_of(LOCAL_BRONZE_SCHEMA))
