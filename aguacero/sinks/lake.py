"""Partitioned Parquet zones (bronze, silver, quarantine).

Writes replace only the partitions they touch (dynamic overwrite), so a rerun
rewrites its own partitions and keeps all others.  Before writing, rows are
rebalanced on the partition columns: adaptive execution splits a partition
that one hot place fills and merges small ones, so files stay near the
advisory size instead of one task writing a third of the table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aguacero.functions.times import literal


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | None = None,
                      whole: bool = False, measures: dict[str, Column] | None = None) -> dict:
    """Write ``df`` as Parquet under ``path``, partitioned by ``partition_by``.

    Only the partitions it touches are replaced, or everything below ``path`` if ``whole``.
    Returns the ``measures``, aggregates taken from the rows while they are written.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")
    seen = Observation() if measures else None
    if seen:
        out = out.observe(seen, *[measure.alias(name) for name, measure in measures.items()])
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return seen.get if seen else {}


#: Rows of one partition folder from which on they are shared out to several tasks, each writing a file.
ROWS_PER_FILE = 500_000


def write_folders(df: DataFrame, path: str, partition_by: list[str], single: bool = False) -> None:
    """Write ``df`` like :func:`write_partitioned`, for partition columns with very many values.

    There the folders take the time, not the bytes.  They are dealt evenly to as many tasks as a
    shuffle has partitions, however few bytes they hold, and a folder gets one file unless it has more than
    ``ROWS_PER_FILE`` rows.  These are counted first, so pass persisted rows, or say that each folder
    gets a ``single`` row.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if single:
        out = df.repartition(tasks, *partition_by)
    else:
        busy = (df.groupBy(*[F.col(c).alias(f"_{c}") for c in partition_by]).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE).alias("_files"))
                .where("_files > 1"))
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_by])
        piece = F.when(F.col("_files").isNotNull(), F.pmod(F.xxhash64(*df.columns), "_files"))
        # One busy folder stands for half a million rows, so the table of them stays small.
        out = df.join(F.broadcast(busy), same, "left").repartition(tasks, *partition_by, piece).select(*df.columns)
    if _exists(df.sparkSession, path):
        # Tasks move their own files to the staging folder (version 2); the driver only puts whole folders in place.
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    else:
        # A new table has nothing to replace, so it needs no staging folder: the driver puts the folders of the tasks in place (version 1).
        writer = out.write.mode("error").option("mapreduce.fileoutputcommitter.algorithm.version", "1")
    # Parquet pages hold checksums, so files on a local disk need no second file with theirs.
    (writer.option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem").option("fs.file.impl.disable.cache", "true")
     .partitionBy(*partition_by).parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def read_zone(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a zone with a declared schema; partition values keep their declared types."""
    return spark.read.schema(schema).parquet(path)


def read_folders(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a zone like :func:`read_zone`, where partition columns have very many values.

    Spark lists such folders in tasks of their own, by default one for each folder up to 10,000,
    and starting these takes longer than the listing.  Here it uses as many as a shuffle has partitions.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        return read_zone(spark, path, schema)
    finally:
        spark.conf.set(setting, usual)


def in_hours(rows: DataFrame, start: dt.datetime, end: dt.datetime, time: str = "time",
             date: str = "update_date", hour: str = "update_hour") -> DataFrame:
    """Rows of a zone partitioned by date and hour whose ``time`` lies from ``start`` to ``end``, both included.

    Spark cannot tell from a time which partitions hold it, so their own columns are
    compared as well: folders outside the range are never listed for reading.
    """
    first, last = F.lit(start.date()), F.lit(end.date())
    folders = (F.col(date).between(first, last) & ((F.col(date) > first) | (F.col(hour) >= start.hour))
               & ((F.col(date) < last) | (F.col(hour) <= end.hour)))
    return rows.where(folders & F.col(time).between(literal(start), literal(end)))


def write_quarantine(df: DataFrame, path: str) -> None:
    """Store the rows a job set aside, in place of those of its earlier run on the same input."""
    write_partitioned(df, path, whole=True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished; a folder left by a stopped one does not count."""
    return _exists(spark, f"{path}/_SUCCESS")


def numbered(spark: SparkSession, path: str, name: str) -> list[int]:
    """Numbers of the complete ``<name>=<number>`` folders below ``path``, ascending."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}=") and is_complete(spark, f"{path}/{n}"))


def batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the complete ``batch_id=...`` folders below ``path``, ascending."""
    return numbered(spark, path, "batch_id")
