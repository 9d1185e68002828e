"""Current-conditions jobs: raw responses to bronze, silver and serving.

The snapshot flow parses each good response once, lands every field in a
bronze zone partitioned by place, cleans the bronze to one latest typed row
per place in a silver zone and appends those rows to a serving table.
Failed responses are kept in a quarantine with their key, status and error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aguacero.functions import json as J
from aguacero.functions import numbers, times
from aguacero.operators import clean, incremental, latest, profile
from aguacero.plans.common import Batch, cursor_log, store_batch, stored_and_committed, work_folder as _work
from aguacero.sinks import lake
from aguacero.sinks.serving import ServingTable
from aguacero.sources import responses
from aguacero.sources.tables import SCHEMAS, read_table

BRONZE_BODY = T.StructType([f for f in responses.CURRENT_BODY.fields if f.name != "error"])

BRONZE_SCHEMA = (
    "fetch_id bigint, q string, requested_at timestamp, location_name string, "
    "location_region string, location_country string, location_lat double, location_lon double, "
    "location_tz_offset_min bigint, location_localtime_epoch bigint, location_localtime string, "
    "current_last_updated_epoch bigint, current_last_updated timestamp_ntz, current_temp_c double, "
    "current_is_day bigint, current_condition_text string, current_condition_icon string, "
    "current_condition_code bigint, current_wind_kph double, current_pressure_mb double, "
    "current_precip_mm double, current_humidity bigint, current_cloud bigint, "
    "current_feelslike_c double, current_air_quality_co double, current_air_quality_no2 double")

SILVER_SCHEMA = (
    "localidad string, region string, pais string, local_time timestamp_ntz, latitud smallint, "
    "longitud smallint, cond_climatica string")



def columns_of(ddl: str) -> list[str]:
    """Column names of a flat ``name type, ...`` schema."""
    return [part.strip().split(" ")[0] for part in ddl.split(",")]


# Constants the project writes for missing snapshot values.
SNAPSHOT_FILLS = {"local_time": times.MISSING_TIME, "latitud": -1.0, "longitud": -1.0,
                  "cond_climatica": "Nada"}
SNAPSHOT_KEYS = ["localidad", "region", "pais"]


def good_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Good current responses with ``doc`` (declared fields) and ``_v``, copies included.

    Copies of a response are equal in every column, so callers remove them after
    choosing their few columns (with ``fetch_id``) instead of shuffling whole bodies.
    """
    return responses.good_current(read_table(spark, tables, "current_fetches"))


def flatten_snapshot(good: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Bronze columns of good responses: key columns and every body leaf, named by path; then the columns ``also``."""
    leaves = J.flatten_columns(BRONZE_BODY, root="doc")
    flat = good.select("fetch_id", "q", "requested_at", *leaves, *also)
    return flat.withColumn("current_last_updated",
                           times.parse_minute_time("current_last_updated"))


def snapshot_rows(spark: SparkSession, tables: str, columns: list[str] | None = None) -> DataFrame:
    """The given bronze columns (all by default) of each good response, once per fetch."""
    names = columns or columns_of(BRONZE_SCHEMA)
    return (flatten_snapshot(good_responses(spark, tables)).select(*dict.fromkeys(["fetch_id", *names])).distinct()
            .select(*names))


def _land_snapshot(spark: SparkSession, tables: str, work: str) -> DataFrame:
    return land_snapshot(read_table(spark, tables, "current_fetches"), work)


# What a staged response says beside its bronze columns.
_ABOUT = ["status", "error", "_outcome", "_good"]


def _staged_snapshot(fetches: DataFrame) -> DataFrame:
    """Bronze columns of every raw current response, each fetch once, with ``_ABOUT``; kept until the caller unpersists them."""
    # Copies are removed after the parse, so no body is shuffled.  Several steps read the
    # rows; keep them meanwhile.  Lost blocks are recomputed from the scan.
    parsed = responses.with_body(fetches, whole=True)
    return (flatten_snapshot(parsed.withColumns({"_good": F.coalesce(responses.is_good(), F.lit(False)),
                                                 "_outcome": responses.outcome()}), _ABOUT)
            .distinct().persist(StorageLevel.MEMORY_AND_DISK))


def _store_snapshot(staged: DataFrame, work: str) -> DataFrame:
    """Staged responses to snapshot bronze and quarantine; the bronze rows read back."""
    failures = (staged.where(~F.col("_good"))
                .select("fetch_id", "q", "requested_at", "status",
                        F.col("_outcome").alias("outcome"), "error"))
    lake.write_quarantine(failures, f"{work}/quarantine/current_fetches")
    path = f"{work}/bronze/current"
    lake.write_folders(staged.where(F.col("_good")).drop(*_ABOUT), path, ["location_name"])
    return lake.read_folders(staged.sparkSession, path, BRONZE_SCHEMA).select(*columns_of(BRONZE_SCHEMA))


def land_snapshot(fetches: DataFrame, work: str) -> DataFrame:
    """Raw current responses to snapshot bronze, each fetch once; failures go to quarantine."""
    staged = _staged_snapshot(fetches)
    try:
        return _store_snapshot(staged, work)
    finally:
        staged.unpersist()


def snapshot_to_bronze(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Land every good current response in bronze, partitioned by place name.

    Failed responses go to a quarantine table with fetch_id, status and error.
    Returns the bronze rows read back with the declared schema.
    """
    return _land_snapshot(spark, tables, _work(spark, work, "snapshot_to_bronze"))


def bronze_round_trip(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Write snapshot bronze by place name and read it back with types intact."""
    work = _work(spark, work, "bronze_round_trip")
    rows = snapshot_rows(spark, tables, ["fetch_id", "location_name", "current_last_updated", "current_temp_c",
                                         "current_condition_text"])
    path = f"{work}/bronze/current_slim"
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lake.write_folders(rows, path, ["location_name"])
    finally:
        rows.unpersist()
    schema = ("fetch_id bigint, current_last_updated timestamp_ntz, current_temp_c double, "
              "current_condition_text string, location_name string")
    return (lake.read_folders(spark, path, schema)
            .select("fetch_id", "location_name", "current_last_updated", "current_temp_c",
                    "current_condition_text"))


def project_snapshot(flat: DataFrame, keep_fetch_id: bool = False) -> DataFrame:
    """The seven snapshot columns under the project's names (local time as text)."""
    cols = {"localidad": "location_name", "region": "location_region",
            "pais": "location_country",
            "local_time": times.format_time(times.parse_local_time("location_localtime")),
            "latitud": "location_lat", "longitud": "location_lon",
            "cond_climatica": "current_condition_text"}
    if keep_fetch_id:
        cols = {"fetch_id": "fetch_id", **cols}
    return clean.project(flat, cols)


def clean_snapshot(bronze: DataFrame) -> DataFrame:
    """Bronze rows to one typed, imputed, latest row per exact place name."""
    kept = latest.latest_per_key(snapshot_candidates(bronze), ["localidad"],
                                 [F.col("local_time"), F.col("fetch_id")])
    return kept.select(*columns_of(SILVER_SCHEMA))


def snapshot_candidates(bronze: DataFrame) -> DataFrame:
    """Bronze rows projected, filtered, imputed and typed, before the latest-row step."""
    rows = clean.project(bronze, {
        "fetch_id": "fetch_id", "localidad": "location_name", "region": "location_region",
        "pais": "location_country", "local_time": times.parse_local_time("location_localtime"),
        "latitud": "location_lat", "longitud": "location_lon",
        "cond_climatica": "current_condition_text"})
    rows = clean.impute(clean.drop_null_keys(rows, SNAPSHOT_KEYS), SNAPSHOT_FILLS)
    return rows.withColumns({"latitud": numbers.truncate_to_smallint("latitud"),
                             "longitud": numbers.truncate_to_smallint("longitud")})


def _silver(landed: DataFrame, work: str) -> DataFrame:
    """Landed bronze rows to snapshot silver, read back."""
    # Two writes need these few columns; keep them, so that the file of every place is opened once.
    bronze = landed.select(
        "fetch_id", "location_name", "location_region", "location_country", "location_localtime", "location_lat", "location_lon",
        "current_condition_text").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Silver has null for a coordinate that is no SMALLINT; the value itself is set aside.
        _, outside = clean.convert(bronze.select("fetch_id", "location_name", "location_lat", "location_lon"),
                                   {c: numbers.truncate_to_smallint for c in ("location_lat", "location_lon")})
        lake.write_quarantine(outside, f"{work}/quarantine/coordinates")
        lake.write_folders(clean_snapshot(bronze), f"{work}/silver/current", ["localidad"], single=True)
    finally:
        bronze.unpersist()
    return read_silver(landed.sparkSession, work)


def read_silver(spark: SparkSession, work: str) -> DataFrame:
    """Snapshot silver as the latest run in ``work`` left it, one row per place."""
    return lake.read_folders(spark, f"{work}/silver/current", SILVER_SCHEMA).select(*columns_of(SILVER_SCHEMA))


def current_bronze_to_silver(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Clean snapshot bronze to one latest row per place; publish silver by place."""
    work = _work(spark, work, "current_bronze_to_silver")
    return _silver(_land_snapshot(spark, tables, work), work)


def current_conditions_run(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """One full snapshot run: bronze, silver, then append to the serving table.

    Returns the rows appended to the serving table, read back, each with a
    new id.
    """
    work = _work(spark, work, "current_conditions_run")
    # Giving out ids reads the rows twice; keep them, so that the file of every place is opened once.
    silver = _silver(_land_snapshot(spark, tables, work), work).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table = ServingTable(spark, f"{work}/serving/served_current", SCHEMAS["served_current"])
        table.create_if_absent()
        return table.append(silver.withColumn("id", F.lit(None).cast("bigint")), [F.col("localidad").asc()])
    finally:
        silver.unpersist()


def served_current_merge(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Upsert the latest snapshot row per place into the serving table; return the merged table.

    A served place is renewed unless its observation is later than the incoming one; a new
    place gets a new id.  Merging the same responses again changes nothing.
    """
    work = _work(spark, work, "served_current_merge")
    table = ServingTable(spark, f"{work}/serving/served_current", SCHEMAS["served_current"])
    table.create_if_absent(read_table(spark, tables, "served_current"))
    path = f"{work}/incoming/current"
    lake.write_partitioned(clean_snapshot(snapshot_rows(spark, tables)), path, whole=True)
    incoming, served = lake.read_zone(spark, path, SILVER_SCHEMA), table.read()
    new = incoming.select(F.col("localidad").alias("_place"), F.struct("*").alias("_new"))
    renew = F.col("_new").isNotNull() & (F.col("local_time").isNull() | (F.col("local_time") <= F.col("_new.local_time")))
    values = [c for c in columns_of(SILVER_SCHEMA) if c != "localidad"]
    updated = served.join(new, served["localidad"] == new["_place"], "left").select(
        "id", "localidad", *[F.when(renew, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in values])
    inserts = incoming.join(served.select("localidad"), "localidad", "left_anti")
    table.replace(updated.unionByName(table.with_new_ids(inserts.withColumn("id", F.lit(None).cast("bigint")),
                                                         [F.col("localidad").asc()])))
    return table.read()


def fetch_outcome_split(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Classify every distinct current response; store failures in a quarantine."""
    work = _work(spark, work, "fetch_outcome_split")
    path = f"{work}/outcomes/current_fetches"
    lake.write_partitioned(responses.fetch_outcomes(read_table(spark, tables, "current_fetches")), path, whole=True)
    outcomes = lake.read_zone(spark, path, responses.OUTCOME_SCHEMA)
    lake.write_quarantine(outcomes.where(F.col("outcome") != "ok"),
                          f"{work}/quarantine/current_fetches")
    return outcomes


def parse_current_body(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each distinct non-null body; malformed text gives a flagged null document."""
    staged = responses.with_body(read_table(spark, tables, "current_fetches").where(F.col("body").isNotNull()))
    return staged.select(
        "fetch_id", "parsed",
        F.col("doc.location.name").alias("name"),
        F.col("doc.current.last_updated").alias("last_updated"),
        F.col("doc.current.temp_c").alias("temp_c"),
        F.col("doc.error.code").alias("error_code"),
        F.col("doc.error.message").alias("error_message")).distinct()


def document_field_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Every leaf path of the good documents with present and null counts."""
    return J.field_inventory(good_responses(spark, tables), "_v", once="fetch_id")


def project_rename_current(spark: SparkSession, tables: str) -> DataFrame:
    """The seven snapshot columns of each good response, local time as text."""
    return project_snapshot(snapshot_rows(spark, tables, [
        "location_name", "location_region", "location_country", "location_localtime", "location_lat", "location_lon",
        "current_condition_text"]))


def drop_null_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Projected snapshot rows that have place, region and country."""
    return clean.drop_null_keys(project_rename_current(spark, tables), SNAPSHOT_KEYS)


SNAPSHOT_TYPES = {
    "local_time": times.parse_second_time,
    "latitud": numbers.truncate_to_smallint,
    "longitud": numbers.truncate_to_smallint,
}


def cast_by_type_map(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Type the projected snapshot columns; rows that cannot convert go to quarantine."""
    work = _work(spark, work, "cast_by_type_map")
    converted, bad = clean.convert(drop_null_keys(spark, tables), SNAPSHOT_TYPES)
    lake.write_quarantine(bad, f"{work}/quarantine/cast_by_type_map")
    return converted


def truncate_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Coordinates of each good response and their whole degrees."""
    flat = snapshot_rows(spark, tables, ["fetch_id", "location_lat", "location_lon"])
    return flat.select("fetch_id", F.col("location_lat").alias("lat"),
                       F.col("location_lon").alias("lon"),
                       numbers.truncate_to_smallint("location_lat").alias("latitud"),
                       numbers.truncate_to_smallint("location_lon").alias("longitud"))


def parse_local_times(spark: SparkSession, tables: str) -> DataFrame:
    """Place-local time texts of each good response as timestamps."""
    return _timed_responses(spark, tables).select("fetch_id", "local_time", "last_updated")


def _timed_responses(spark: SparkSession, tables: str) -> DataFrame:
    return good_responses(spark, tables).select(
        "fetch_id", F.col("doc.location.name").alias("localidad"),
        times.parse_local_time("doc.location.localtime").alias("local_time"),
        times.parse_minute_time("doc.current.last_updated").alias("last_updated")).distinct()


def stale_response_report(spark: SparkSession, tables: str, limit_minutes: int = 30) -> DataFrame:
    """Good responses whose observation lags the local request time by more than the limit."""
    t = _timed_responses(spark, tables)
    lag = times.minutes_between(F.col("local_time"), F.col("last_updated"))
    return (t.where(F.col("local_time").isNotNull() & F.col("last_updated").isNotNull()
                    & ((F.col("local_time") - F.col("last_updated")) > times.interval(
                        dt.timedelta(minutes=limit_minutes))))
            .select("fetch_id", "localidad", "local_time", "last_updated", lag.alias("lag_minutes")))


def column_profile(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Type, row count and non-null count of each snapshot column before and after cleaning."""
    work = _work(spark, work, "column_profile")
    # The rows before cleaning are those that bronze gets; count them while they are kept, so that each body is parsed once.
    staged = _staged_snapshot(read_table(spark, tables, "current_fetches"))
    try:
        before = profile.column_profile(project_snapshot(staged.where("_good")), "before").collect()
        landed = _store_snapshot(staged, work)
    finally:
        staged.unpersist()
    after = profile.column_profile(_silver(landed, work), "after")
    return spark.createDataFrame(before, after.schema).unionByName(after)


def column_profile_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Non-null count, approximate distinct count and median of every bronze column."""
    return profile.approx_profile(snapshot_rows(spark, tables))


def current_incremental_batch(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Good responses updated after the stored cursor; then advance the cursor.

    The cursor column comes from the log (a dotted path into the body).  The
    delta is stored first, its maximum observed during that write, and the
    new cursor appended only afterwards; an empty delta leaves it.
    """
    return stored_and_committed(land_updates(spark, tables, _work(spark, work, "current_incremental_batch")))


def land_updates(spark: SparkSession, tables: str, work: str) -> Batch:
    """Good responses updated after their cursor, stored; the cursor is still to be committed."""
    log = cursor_log(spark, tables, work)
    cursor = log.current("current_fetches")
    good = good_responses(spark, tables)
    column = cursor.incremental_column
    value = (F.col(column) if column in good.columns else F.col("doc." + column))
    rows = good.select("fetch_id", F.col("doc.location.name").alias("localidad"),
                       times.parse_minute_time(value).alias("last_updated")).distinct()
    delta = rows.where(incremental.past("last_updated", cursor.last_value))
    return store_batch(spark, log, cursor, delta, f"{work}/delta/current_fetches", "last_updated",
                       "fetch_id bigint, localidad string, last_updated timestamp_ntz")
