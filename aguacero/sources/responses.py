"""Raw API responses: de-duplication, body parsing and outcome split.

A response row is *good* when its status is 200 and its body is a JSON object
holding a ``location`` object.  Everything else is kept as a failure with its
key, status and reason rather than dropped, so operators can inspect it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aguacero.functions import json as J

def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, data_type) for name, data_type in fields])


_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()

# Declared schema of a current-conditions body; whole numbers are BIGINT.
CURRENT_BODY = _struct(
    ("location", _struct(("name", _S), ("region", _S), ("country", _S), ("lat", _D), ("lon", _D),
                         ("tz_offset_min", _L), ("localtime_epoch", _L), ("localtime", _S))),
    ("current", _struct(("last_updated_epoch", _L), ("last_updated", _S), ("temp_c", _D), ("is_day", _L),
                        ("condition", _struct(("text", _S), ("icon", _S), ("code", _L))),
                        ("wind_kph", _D), ("pressure_mb", _D), ("precip_mm", _D), ("humidity", _L),
                        ("cloud", _L), ("feelslike_c", _D),
                        ("air_quality", _struct(("co", _D), ("no2", _D))))),
    ("error", _struct(("code", _L), ("message", _S))))


def with_body(df: DataFrame, body: str = "body", schema: T.StructType = CURRENT_BODY, whole: bool = False) -> DataFrame:
    """Add ``_v`` (the body as VARIANT, null when not JSON), ``parsed`` (valid
    JSON object) and ``doc`` (the declared fields; all null unless parsed).

    For jobs that need nearly all fields, ``whole`` reads them in one go instead of one by one."""
    # Generators keep the parse in one place: expressions on their columns
    # cannot be merged into them, so each body is parsed exactly once.
    once = lambda value, name: F.inline(F.array(F.struct(value.alias(name))))
    out = df.select("*", once(J.parse_marked(body), "_marked")).select("*", once(J.only_value("_marked"), "_v")).drop("_marked")
    parsed = F.col("_v").isNotNull() & J.is_object("_v")
    return out.withColumn("parsed", parsed).withColumn("doc", J.value_at("_v", (), schema) if whole else J.extract("_v", schema))


def is_good(status: str = "status") -> Column:
    """Predicate over a frame from :func:`with_body`."""
    return ((F.col(status) == 200) & F.col("parsed")
            & J.is_object("_v", ("location",)))


def good_current(df: DataFrame) -> DataFrame:
    """Good current responses with their parsed ``doc``; copies are left in."""
    return with_body(df).where(is_good())


def outcome() -> Column:
    """Classify a response: no_answer, http_error, bad_body or ok."""
    status = F.col("status")
    return (F.when(status.isNull(), "no_answer")
             .when((status < 200) | (status > 299), "http_error")
             .when(F.coalesce(F.col("parsed") & J.is_object("_v", ("location",)), F.lit(False)), "ok")
             .otherwise("bad_body"))


OUTCOME_SCHEMA = "fetch_id bigint, q string, requested_at timestamp, status int, outcome string, error string"


def fetch_outcomes(df: DataFrame) -> DataFrame:
    """Every distinct fetch with its outcome, key, status and error."""
    return (with_body(df)
            .select("fetch_id", "q", "requested_at", "status", outcome().alias("outcome"), "error").distinct())


def history_failure() -> Column:
    """Why a day-history response is unusable, or null when it is usable."""
    status = F.col("status")
    days = F.col("doc.forecast.forecastday")
    return (F.when(status.isNull(), "no_answer")
             .when((status < 200) | (status > 299), "http_error")
             .when(F.col("doc").isNull(), "no_document")
             .when(days.isNull() | (F.size(days) == 0), "no_days"))
