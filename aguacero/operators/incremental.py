"""High-water marks kept in an append-only cursor log.

The log has one row per commit: ``table_name, incremental_column,
last_value, batch_id, committed_at``.  A table's cursor is its row with the
highest ``batch_id``.  Jobs follow one protocol:

1. read the cursor;
2. select rows strictly past it (nulls and ties never pass);
3. store those rows;
4. only then append their maximum as a new cursor row, and only when rows were stored.

A crash between 3 and 4 leaves the cursor where it was, so the rerun
selects the same rows under the same batch id and replaces its own output.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aguacero.functions.times import literal
from aguacero.operators.ordinal import dense_ordinal
from aguacero.sinks.lake import is_complete
from aguacero.sources.tables import SCHEMAS


class CursorError(ValueError):
    """A cursor lookup or commit that the rules forbid."""


@dataclass(frozen=True)
class Cursor:
    table_name: str
    incremental_column: str
    last_value: dt.datetime | dt.date
    batch_id: int


def latest_cursors(log: DataFrame) -> DataFrame:
    """Current cursor of every table: its row with the highest batch id."""
    row = F.struct("incremental_column", "last_value", "batch_id")
    return (log.groupBy("table_name").agg(F.max_by(row, F.col("batch_id")).alias("c"))
            .select("table_name", "c.incremental_column", "c.last_value", "c.batch_id"))


def lookup(log: DataFrame, table: str) -> Cursor:
    """The cursor of ``table``; a table absent from the log is an error."""
    row = latest_cursors(log.where(F.col("table_name") == table)).first()
    if row is None:
        raise CursorError(f"no cursor for table {table!r}")
    return Cursor(row["table_name"], row["incremental_column"], row["last_value"], row["batch_id"])


def past(c: str | Column, last_value) -> Column:
    """Strictly later than the cursor, compared as typed values."""
    col = F.col(c) if isinstance(c, str) else c
    return col > literal(last_value)


def advance_verdicts(log: DataFrame) -> DataFrame:
    """Validate every commit of the log in batch order, per table.

    ``previous`` is the last accepted value before the row.  Because accepted
    values never decrease and rejected ones lie below the last accepted, it
    equals the running maximum of the earlier non-null values, so the check is
    one windowed max per table.
    """
    w = (Window.partitionBy("table_name").orderBy("batch_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.max("last_value").over(w)
    verdict = (F.when(F.col("last_value").isNull(), "rejected")
                .when(F.col("previous").isNull(), "first")
                .when(F.col("last_value") >= F.col("previous"), "accepted")
                .otherwise("rejected"))
    return (log.select("batch_id", "table_name", "last_value", prev.alias("previous"))
            .withColumn("verdict", verdict))


def check_advance(current, new_value) -> None:
    """Raise unless ``new_value`` is a non-null value not earlier than ``current``."""
    if new_value is None:
        raise CursorError("a cursor cannot be null")
    if not isinstance(new_value, (dt.datetime, dt.date)):
        raise CursorError(f"a cursor must be a date or timestamp, not {type(new_value).__name__}")
    if current is not None:
        if type(new_value) is not type(current):
            raise CursorError("a cursor cannot change type")
        if new_value < current:
            raise CursorError(f"cursor would move back from {current} to {new_value}")


class CursorLog:
    """An append-only cursor log stored as Parquet at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def start(cls, spark: SparkSession, path: str, entries: DataFrame) -> "CursorLog":
        """Create a log at ``path`` holding ``entries`` (for example, an exported log)."""
        entries.select(*[c.split(" ")[0] for c in SCHEMAS["cursor_log"].split(", ")]) \
            .coalesce(1).write.mode("errorifexists").parquet(path)
        return cls(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str, entries: DataFrame) -> "CursorLog":
        """The log at ``path``, first filled with ``entries`` if no complete one is there.

        Entries that a stopped attempt left are kept: repeated ones change no cursor.
        """
        if not is_complete(spark, path):
            entries.select(*[c.split(" ")[0] for c in SCHEMAS["cursor_log"].split(", ")]) \
                .coalesce(1).write.mode("append").parquet(path)
        return cls(spark, path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["cursor_log"]).parquet(self.path)

    def current(self, table: str) -> Cursor:
        return lookup(self.read(), table)

    def next_batch_id(self) -> int:
        top = self.read().agg(F.max("batch_id")).first()[0]
        return (top or 0) + 1

    def commit(self, table: str, column: str, new_value) -> int:
        """Append a new cursor for ``table`` after checking it moves forward."""
        latest = latest_cursors(self.read().where(F.col("table_name") == table)).first()
        check_advance(latest["last_value"] if latest else None, new_value)
        batch_id = self.next_batch_id()
        now = dt.datetime.now(dt.timezone.utc)
        row = [(table, column, new_value, batch_id, now)]
        self.spark.createDataFrame(row, SCHEMAS["cursor_log"]).write.mode("append").parquet(self.path)
        return batch_id

    def commit_all(self, entries: DataFrame, order: list[str]) -> None:
        """Append a cursor for every row of ``entries`` (``table_name, incremental_column, last_value``), all or none.

        Batch ids follow ``order``.  Each value is checked against the largest one its table has had
        before, in the log and among the entries; a null or one that would move back fails the write.
        The entries go into one file, so a stopped commit leaves none of them.
        """
        first = self.next_batch_id()
        new = dense_ordinal(entries, [F.col(c).asc() for c in order], "_place").select(
            "table_name", "incremental_column", "last_value", (F.col("_place") + first).alias("batch_id"), F.current_timestamp().alias("committed_at"))
        if new.isEmpty():
            return
        earlier = Window.partitionBy("table_name").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        rated = self.read().unionByName(new).withColumn("previous", F.max("last_value").over(earlier)).where(F.col("batch_id") >= first)
        forward = F.col("last_value").isNotNull() & (F.col("previous").isNull() | (F.col("last_value") >= F.col("previous")))
        refusal = F.concat(F.lit("the cursor of "), "table_name", F.lit(" would move back or be null: "), F.coalesce(F.col("last_value").cast("string"), F.lit("null")))
        checked = rated.withColumn("last_value", F.when(forward, F.col("last_value")).otherwise(F.raise_error(refusal)))
        checked.select(*new.columns).coalesce(1).write.mode("append").parquet(self.path)
