"""Pieces shared by the jobs: run folders and the store-then-commit protocol."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.operators import incremental
from aguacero.session import new_run_folder
from aguacero.sinks import lake
from aguacero.sources.tables import read_table


def work_folder(spark: SparkSession, work: str | None, job: str) -> str:
    """``work`` if given, else a fresh folder for this run of ``job``."""
    return work or new_run_folder(spark, job)


def active_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The distinct request keys in use, exactly as written."""
    return read_table(spark, tables, "places").where(F.col("active")).select("q").distinct()


class Batch(NamedTuple):
    """One run's stored rows past ``cursor``, their number and largest cursor value, and the step that commits it."""
    cursor: incremental.Cursor
    rows: DataFrame
    count: int
    top: dt.datetime | None
    commit: Callable[[], None]

    @property
    def id(self) -> int:
        return self.cursor.batch_id


def cursor_log(spark: SparkSession, tables: str, work: str) -> incremental.CursorLog:
    """The log in the work folder; the first run there copies the exported one."""
    return incremental.CursorLog.open(spark, f"{work}/cursor_log", read_table(spark, tables, "cursor_log"))


def store_batch(spark: SparkSession, log: incremental.CursorLog, cursor: incremental.Cursor, delta: DataFrame,
                path: str, value_col: str, schema: str, partition_by: list[str] | None = None) -> Batch:
    """Write ``delta``, the rows past ``cursor``, as a batch of its own below ``path``.

    The batch is named by the cursor it starts from.  A run that stops before the commit
    leaves the cursor as it was, so the next one replaces the same batch; earlier batches
    stay.  The largest value is observed while the rows are written, so they are not read
    again; the commit leaves the cursor where it is if there are none.
    """
    folder = f"{path}/batch_id={cursor.batch_id}"
    seen = lake.write_partitioned(delta, folder, partition_by, whole=True,
                                  measures={"count": F.count(F.lit(1)), "top": F.max(value_col)})
    stored = lake.read_zone(spark, folder, schema).select(*[c.strip().split(" ")[0] for c in schema.split(",")])

    def commit() -> None:
        if seen["top"] is not None:
            log.commit(cursor.table_name, cursor.incremental_column, seen["top"])

    return Batch(cursor, stored, seen["count"], seen["top"], commit)


def stored_and_committed(batch: Batch) -> DataFrame:
    """For jobs that do nothing else with their rows: commit, then return them."""
    batch.commit()
    return batch.rows
