"""Intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.session import new_run_folder
from aguacero.sources.tables import table_path

#: Largest lookup table, in rows, that is copied to every executor.
BROADCAST_ROWS = 500_000


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Later steps then start from files that survive a lost executor instead of
    recomputing the steps before.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored lookup table for broadcast if it has at most ``limit`` rows.

    A larger table is returned as it is, so Spark shuffles the join and splits
    skewed partitions.  ``df`` is counted here: pass a stored table of narrow rows.
    """
    return F.broadcast(df) if df.count() <= limit else df.hint("merge")
