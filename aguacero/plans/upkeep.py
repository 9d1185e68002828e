"""Upkeep of the stored tables: merge repeated places, rebuild a time range, compact bronze, publish an overview."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.functions import times
from aguacero.operators import clean
from aguacero.plans import current, hourly
from aguacero.plans.common import work_folder
from aguacero.sinks import lake
from aguacero.sinks.loads import LoadedTable
from aguacero.sources.tables import read_table


def place_key(q: Column) -> Column:
    """``q`` without what makes no other place: case, the length of white space, and white space at the ends and around commas."""
    single = F.regexp_replace(F.lower(F.upper(q)), r"(?U)\s+", " ")
    return F.regexp_replace(single, "^ | $| ?(,) ?", "$1")


def merged_places(places: DataFrame) -> DataFrame:
    """One row per place: the oldest of its entries, and the ids of the others.  An entry without ``q`` stays alone."""
    age = F.struct(F.col("added_at").isNull(), "added_at", "place_id")
    alone = F.when(F.col("q").isNull(), F.col("place_id"))
    merged = places.groupBy(place_key(F.col("q")).alias("_key"), alone.alias("_alone")).agg(
        F.min_by(F.struct("place_id", "q", "added_at"), age).alias("kept"),
        F.max(F.coalesce("active", F.lit(False))).alias("active"), F.collect_set("place_id").alias("ids"))
    return merged.select("kept.place_id", "kept.q", "active", "kept.added_at",
                         F.array_sort(F.array_except("ids", F.array("kept.place_id"))).alias("merged_ids"))


def place_registry_merge(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Registry entries of the same place merged, so that the service is asked once for each."""
    rows = merged_places(read_table(spark, tables, "places"))
    path = f"{work_folder(spark, work, 'place_registry_merge')}/registry/places"
    lake.write_partitioned(rows, path, whole=True)
    return lake.read_zone(spark, path, rows.schema)


def served_range_rebuild(spark: SparkSession, tables: str, work: str | None = None,
                         start: dt.datetime = dt.datetime(2024, 6, 10, 6), end: dt.datetime = dt.datetime(2024, 6, 12, 18)) -> DataFrame:
    """Serve the hours from ``start`` to before ``end`` anew from the fetched documents; return the whole table.

    Rows outside the range, or without a date or hour, stay as they are.  The removed ones are kept
    beside the table, named by the version they were removed from.  The new version counts only
    once it is complete, so a stopped rebuild leaves the old one in use.
    """
    work = work_folder(spark, work, "served_range_rebuild")
    table = hourly.serving_hourly(spark, tables, work)
    served = table.read(batches=True)
    time = F.col("fecha").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hora"))
    inside = F.coalesce((time >= times.literal(start)) & (time < times.literal(end)), F.lit(False))
    lake.write_partitioned(served.where(inside), f"{work}/removed/served_hourly/version={table.version()}", whole=True)
    # Whole days come first: Spark can test them before it looks for each hour's latest revision.
    days = F.col("fecha").between(F.lit(start.date()), F.lit(end.date()))
    fresh = hourly.latest_revisions(spark, tables).where(days & inside)
    rows = clean.impute(hourly.served_rows(fresh), {c: hourly.MEASURE_FILL for c in hourly.MEASURE_RENAMES})
    table.replace(served.where(~inside).unionByName(table.with_new_ids(rows, [F.col(c).asc() for c in hourly.NATURAL_KEY]),
                                                    allowMissingColumns=True))
    return table.read()


LOADED_SCHEMA = ("fetch_id bigint, hour_pos int, requested_at timestamp, localidad string, time timestamp_ntz, temp_c double, "
                 "pressure_mb double, precip_mm double, humidity double, condition_text string, update_date date, update_hour int")


def hourly_bronze_compaction(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Load the hours of each day's responses, then merge the loads' small files into one per date and hour.

    Returns the rows, fetches and data files of every partition of the compacted table.
    """
    table = LoadedTable(spark, f"{work_folder(spark, work, 'hourly_bronze_compaction')}/bronze/hours", LOADED_SCHEMA,
                        ["update_date", "update_hour"])
    hours = hourly.unnest_all_hours(spark, tables).where(F.col("time").isNotNull()).withColumns(
        {"update_date": times.date_part("time"), "update_hour": times.hour_part("time")})
    asked = times.date_part(times.utc_wall_clock(spark, "requested_at"))
    days = read_table(spark, tables, hourly.HOURLY_TABLE).select(asked.alias("day")).where("day is not null").distinct()
    for day in sorted(row.day for row in days.collect()):
        begin = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        of_day = (F.col("requested_at") >= F.lit(begin)) & (F.col("requested_at") < F.lit(begin + dt.timedelta(days=1)))
        table.add(hours.where(of_day), int(day.strftime("%Y%m%d")))
    table.compact()
    return table.read(with_file=True).groupBy("update_date", "update_hour").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("fetch_id").alias("fetches"), F.count_distinct("_file").cast("int").alias("files"))


def place_overview(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """The latest conditions of every place beside its latest hourly measures, from both silver tables."""
    work = work_folder(spark, work, "place_overview")
    conditions = current.current_bronze_to_silver(spark, tables, work)
    hourly.hourly_bronze_to_silver(spark, tables, work)
    return conditions.join(hourly.read_silver(spark, work), "localidad", "full_outer")
