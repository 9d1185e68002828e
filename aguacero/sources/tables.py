"""Declared schemas of the weather tables and a reader that applies them.

Reading with a declared schema avoids inference passes over the files and
keeps types stable (a place named ``007`` stays text, an hour stays ``INT``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

HOUR_FIELDS = {
    "time_epoch": "bigint", "time": "string", "temp_c": "double", "is_day": "int",
    "condition": "struct<text: string, code: int>", "wind_kph": "double", "pressure_mb": "double",
    "precip_mm": "double", "humidity": "double", "cloud": "int", "feelslike_c": "double", "chance_of_rain": "int"}


def _entry(names: Iterable[str]) -> str:
    return "struct<" + ", ".join(f"{name}: {HOUR_FIELDS[name]}" for name in names) + ">"


HISTORY_DOC_DDL = (
    "struct<location: struct<name: string, region: string, country: string, lat: double, "
    "lon: double, localtime: string>, forecast: struct<forecastday: array<struct<"
    "date: string, date_epoch: bigint, day: struct<maxtemp_c: double, mintemp_c: double, "
    "avgtemp_c: double, condition: struct<text: string>>, hour: array<" + _entry(HOUR_FIELDS) + ">>>>>")

SCHEMAS: dict[str, str] = {
    # request keys
    "places": "place_id bigint, q string, active boolean, added_at timestamp, note string",
    # raw current-conditions responses, body as text
    "current_fetches": ("fetch_id bigint, run_id bigint, q string, requested_at timestamp, "
                        "status int, body string, error string, latency_ms int"),
    # raw day-history responses, document already decoded
    "history_fetches": ("fetch_id bigint, run_id bigint, q string, dt date, requested_at timestamp, "
                        "status int, error string, doc " + HISTORY_DOC_DDL),
    # legacy readings table of the source database
    "sql_readings": ("id bigint, localidad string, time_solicitud timestamp_ntz, "
                     "time_update timestamp_ntz, temperatura double, humedad double, "
                     "condicion_climatica string"),
    # serving table of cleaned hourly rows
    "served_hourly": ("id bigint, localidad string, fecha timestamp_ntz, hora int, temp_c double, "
                      "presion_mb double, precip_mm double, humedad double"),
    # serving table of cleaned current rows
    "served_current": ("id bigint, localidad string, region string, pais string, "
                       "local_time timestamp_ntz, latitud int, longitud int, cond_climatica string"),
    # append-only high-water marks
    "cursor_log": ("table_name string, incremental_column string, last_value timestamp_ntz, "
                   "batch_id bigint, committed_at timestamp"),
    # source database catalog
    "db_columns": ("table_name string, column_name string, ordinal_position int, data_type string, "
                   "character_maximum_length int, is_nullable string, column_default string"),
    "db_constraints": ("constraint_name string, table_name string, column_name string, "
                       "constraint_type string, foreign_table string, foreign_column string"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def history_document(fields: Iterable[str]) -> str:
    """Type of a day-history document with only the place name, the dates, and the time and ``fields`` of each hour."""
    return ("struct<location: struct<name: string>, forecast: struct<forecastday: array<struct<"
            "date: string, hour: array<" + _entry(["time", *fields]) + ">>>>>")


def read_history(spark: SparkSession, folder: str, fields: Iterable[str]) -> DataFrame:
    """``history_fetches`` with documents of the type :func:`history_document` gives.

    Expressions over whole hour entries keep Spark from pruning the document, so the
    declared schema does it: no other field is read from the files.
    """
    schema = SCHEMAS["history_fetches"].replace(HISTORY_DOC_DDL, history_document(fields))
    return spark.read.schema(schema).parquet(table_path(folder, "history_fetches"))
