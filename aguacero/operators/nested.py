"""Unnesting of day-history documents into hourly rows.

Each hour entry stays attached to its own parent row through the explode
(never by position across documents).  Window predicates are applied to the
array with ``filter`` before ``inline``, so only the kept hours become rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aguacero.functions import times

def first_day_hours(doc: str = "doc") -> Column:
    """The ``hour`` array of the first forecast day; later days are ignored."""
    return F.get(F.col(f"{doc}.forecast.forecastday"), 0)["hour"]


def indexed_hours(doc: str = "doc") -> Column:
    """First-day hours as ``struct<hour_pos, time, h>`` with the parsed time."""
    return F.transform(first_day_hours(doc), lambda h, i: F.struct(
        i.alias("hour_pos"), times.parse_minute_time(h["time"]).alias("time"), h.alias("h")))


def explode_hours(df: DataFrame, parent: list[str | Column],
                  keep: "callable[[Column], Column] | None" = None) -> DataFrame:
    """One row per first-day hour entry (optionally only those ``keep`` accepts).

    The result has the ``parent`` columns, ``hour_pos``, ``time`` (parsed,
    ``TIMESTAMP_NTZ``) and ``h`` (the whole entry).
    """
    entries = indexed_hours()
    if keep is not None:
        entries = F.filter(entries, keep)
    return df.select(*parent, F.inline(entries))


def in_window(start: Column, end: Column) -> "callable[[Column], Column]":
    """Entry predicate: parsed time within ``[start, end]``, both inclusive."""
    return lambda e: e["time"].between(start, end)


HOUR_VALUE_COLUMNS = ["temp_c", "pressure_mb", "precip_mm", "humidity"]


def hour_columns(prefix: str = "h") -> list[Column]:
    """The measure columns of an hour entry plus its condition text."""
    return [F.col(f"{prefix}.{c}").alias(c) for c in HOUR_VALUE_COLUMNS] + [
        F.col(f"{prefix}.condition.text").alias("condition_text")]


def all_hour_columns(prefix: str = "h") -> list[Column]:
    """Every field of an hour entry, nested paths joined with ``_``."""
    return [
        F.col(f"{prefix}.time_epoch").alias("time_epoch"),
        F.col(f"{prefix}.temp_c").alias("temp_c"),
        F.col(f"{prefix}.is_day").alias("is_day"),
        F.col(f"{prefix}.condition.text").alias("condition_text"),
        F.col(f"{prefix}.condition.code").alias("condition_code"),
        F.col(f"{prefix}.wind_kph").alias("wind_kph"),
        F.col(f"{prefix}.pressure_mb").alias("pressure_mb"),
        F.col(f"{prefix}.precip_mm").alias("precip_mm"),
        F.col(f"{prefix}.humidity").alias("humidity"),
        F.col(f"{prefix}.cloud").alias("cloud"),
        F.col(f"{prefix}.feelslike_c").alias("feelslike_c"),
        F.col(f"{prefix}.chance_of_rain").alias("chance_of_rain"),
    ]


def with_date_hour(df: DataFrame, ts: str = "time", date_name: str = "update_date",
                   hour_name: str = "update_hour") -> DataFrame:
    """Add the date and hour of a wall-clock time (partition columns)."""
    return df.withColumns({date_name: times.date_part(ts), hour_name: times.hour_part(ts)})
