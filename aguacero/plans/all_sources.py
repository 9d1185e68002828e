"""One run over every incremental source, with a common commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aguacero.plans.common import cursor_log, work_folder
from aguacero.plans.current import land_updates
from aguacero.plans.hourly import land_hourly
from aguacero.plans.sql_source import land_readings

RUN_SCHEMA = "table_name string, incremental_column string, previous timestamp_ntz, rows bigint, new_value timestamp_ntz"


def all_sources_incremental_run(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Store each source's rows past its own cursor, then move all cursors together; return what each source brought.

    A run that stops before the commit has moved no cursor: the next one replaces the
    rows it stored.  Sources without new rows keep their cursor.
    """
    work = work_folder(spark, work, "all_sources_incremental_run")
    batches = [land(spark, tables, work) for land in (land_hourly, land_readings, land_updates)]
    report = spark.createDataFrame([(b.cursor.table_name, b.cursor.incremental_column, b.cursor.last_value, b.count, b.top or b.cursor.last_value)
                                    for b in batches], RUN_SCHEMA)
    cursor_log(spark, tables, work).commit_all(report.where("rows > 0").selectExpr("table_name", "incremental_column", "new_value AS last_value"), ["table_name"])
    return report
