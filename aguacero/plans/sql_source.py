"""Jobs over the source database: catalog, full and incremental extracts, checks.

The database tables are reached through a *loader*: a function from table
name to ``DataFrame``.  :func:`aguacero.sources.jdbc.jdbc_loader` reads a live
database over JDBC, where column pruning and the cursor predicate are pushed
into the SQL Spark sends; the exported tables in a folder are read with
:func:`lake_loader`, where the same predicates reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.functions import times
from aguacero.operators import clean, incremental, latest, profile
from aguacero.operators.ordinal import dense_ordinal
from aguacero.plans.common import Batch, cursor_log, store_batch, stored_and_committed, work_folder as _work
from aguacero.sinks import lake
from aguacero.sources import catalog
from aguacero.sources.tables import SCHEMAS, read_table

Loader = Callable[[str], DataFrame]


def lake_loader(spark: SparkSession, tables: str) -> Loader:
    return lambda name: read_table(spark, tables, name)


def column_catalog(spark: SparkSession, tables: str) -> DataFrame:
    return catalog.column_catalog(read_table(spark, tables, "db_columns"),
                                  read_table(spark, tables, "db_constraints"))


def column_catalog_export(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Per-column catalog of every source table, written as a table and read back."""
    work = _work(spark, work, "column_catalog_export")
    path = f"{work}/catalog/columns"
    lake.write_partitioned(column_catalog(spark, tables), path, None)
    return lake.read_zone(spark, path, catalog.CATALOG_SCHEMA).select(*catalog.CATALOG_COLUMNS)


def sql_full_extract(spark: SparkSession, tables: str, table: str = "sql_readings") -> DataFrame:
    """Every row of a catalogued table, catalogued columns in catalog order."""
    columns = catalog.columns_of(column_catalog(spark, tables), table)
    return catalog.extract_full(lake_loader(spark, tables), table, columns)


def sql_incremental_extract(spark: SparkSession, tables: str, work: str | None = None,
                            table: str = "sql_readings") -> DataFrame:
    """Rows past the stored cursor, catalogued columns, stored before the cursor advances."""
    return stored_and_committed(land_readings(spark, tables, _work(spark, work, "sql_incremental_extract"), table))


def land_readings(spark: SparkSession, tables: str, work: str, table: str = "sql_readings") -> Batch:
    """Rows of a catalogued table past its cursor, stored; the cursor is still to be committed."""
    log = cursor_log(spark, tables, work)
    columns = catalog.columns_of(column_catalog(spark, tables), table)
    cursor = log.current(table)
    delta = catalog.extract_incremental(lake_loader(spark, tables), table, columns,
                                        cursor.incremental_column, cursor.last_value)
    schema = ", ".join(f"{c} {dict(delta.dtypes)[c]}" for c in columns)
    return store_batch(spark, log, cursor, delta, f"{work}/delta/{table}", cursor.incremental_column, schema)


def delta_cursor_max(spark: SparkSession, tables: str, table: str = "sql_readings") -> DataFrame:
    """The next high-water mark of the source: the largest update time past the cursor."""
    cursor = incremental.lookup(read_table(spark, tables, "cursor_log"), table)
    col = cursor.incremental_column
    delta = read_table(spark, tables, table).where(incremental.past(col, cursor.last_value))
    prev = times.literal(cursor.last_value)
    return delta.agg(F.count(F.lit(1)).alias("rows"), F.max(col).alias("top")).select(
        F.lit(table).alias("table_name"), prev.alias("previous"),
        F.coalesce(F.col("top"), prev).alias("new_value"), "rows")


def cursor_delta_filter(spark: SparkSession, tables: str,
                        last_value: dt.datetime = dt.datetime(2024, 6, 22, 23, 0)) -> DataFrame:
    """Readings strictly past a given high-water mark."""
    return (read_table(spark, tables, "sql_readings")
            .where(incremental.past("time_update", last_value))
            .select("id", "localidad", "time_update"))


def cursor_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Current cursor of every table in the log."""
    return incremental.latest_cursors(read_table(spark, tables, "cursor_log"))


def cursor_advance_check(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every cursor commit: first, accepted or rejected."""
    return incremental.advance_verdicts(read_table(spark, tables, "cursor_log").dropDuplicates(["batch_id"]))


def null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Missing values per column of the readings table (NaN counts as missing)."""
    return profile.null_counts(read_table(spark, tables, "sql_readings"))


def latest_row_per_place(spark: SparkSession, tables: str) -> DataFrame:
    """Latest reading per exact place name; a null time counts as latest, ties by id."""
    readings = read_table(spark, tables, "sql_readings")
    return latest.latest_per_key(readings, ["localidad"],
                                 [*latest.nulls_latest("time_update"), F.col("id")])


def dense_row_ordinal(spark: SparkSession, tables: str) -> DataFrame:
    """Gap-free 0-based ordinal of the readings by update time (nulls last), then id."""
    readings = read_table(spark, tables, "sql_readings").select("id", "time_update")
    return dense_ordinal(readings, [F.col("time_update").asc_nulls_last(), F.col("id").asc()]) \
        .select("id", "ordinal")


def date_hour_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Date and hour of each reading's update time."""
    return read_table(spark, tables, "sql_readings").select(
        "id", times.date_part("time_update").alias("obs_date"),
        times.hour_part("time_update").alias("obs_hour"))


def format_times(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's update time and date as fixed-format text."""
    return read_table(spark, tables, "sql_readings").select(
        "id", times.format_time("time_update").alias("time_text"),
        times.format_date("time_update").alias("date_text"))


# Constants the project writes for missing readings.
READING_FILLS = {"time_update": times.MISSING_TIME, "temperatura": -1.0, "humedad": -1.0,
                 "condicion_climatica": "Nada"}


def gated_null_handling(spark: SparkSession, tables: str) -> DataFrame:
    """Readings cleaned only when some place name is null, as the project does."""
    readings = read_table(spark, tables, "sql_readings").select(
        "id", "localidad", "time_update", "temperatura", "humedad", "condicion_climatica")
    return clean.gated_null_handling(readings, "localidad", ["localidad"], READING_FILLS)
