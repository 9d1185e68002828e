"""Snapshot bronze that keeps every field of the service's documents, declared or not."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.plans.common import work_folder
from aguacero.sinks.growing import GrowingTable, quoted
from aguacero.sources import responses
from aguacero.sources.tables import read_table

ANSWER_KEYS = "fetch_id bigint, q string, requested_at timestamp"


def load_documents(table: GrowingTable, fetches: DataFrame, load: int, belongs: Column | None = None) -> None:
    """Store the good answers among raw ``fetches`` as one load; ``belongs`` may pick some by their parsed body ``_v``."""
    good = responses.good_current(fetches)
    # the fields are found first and the values stored then, both from the parsed bodies
    rows = (good if belongs is None else good.where(belongs)).select(*table.keys.fieldNames(), "_v").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table.load(rows, "_v", load)
    finally:
        rows.unpersist()


def stored_columns(table: GrowingTable) -> DataFrame:
    """``path, type, first_load, non_null`` of every column that holds a value, counted in one pass."""
    columns = list(table.columns().items())
    counts, found = [], []
    for i, (path, (name, data_type)) in enumerate(columns):
        value = F.col(quoted(name))
        counts += [F.count(value).alias(f"n{i}"), F.min(F.when(value.isNotNull(), F.col("load"))).alias(f"first{i}")]
        found.append(F.struct(F.lit(path).alias("path"), F.lit(data_type).alias("type"), F.col(f"first{i}").alias("first_load"), F.col(f"n{i}").alias("non_null")))
    if not found:
        return table.spark.createDataFrame([], "path string, type string, first_load int, non_null bigint")
    return table.read().agg(*counts).select(F.inline(F.array(*found))).where("non_null > 0")


def growing_snapshot_bronze(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Load the answers without air quality, then those that have it, into one table of all fields; return its columns.

    The second load brings fields that the first one lacks: they become columns of the
    table, null in the rows of the first.
    """
    table = GrowingTable(spark, f"{work_folder(spark, work, 'growing_snapshot_bronze')}/bronze/current_all_fields", ANSWER_KEYS)
    has_air = F.try_variant_get("_v", "$.current.air_quality", "variant").isNotNull()
    for load, belongs in enumerate((~has_air, has_air), 1):
        load_documents(table, read_table(spark, tables, "current_fetches"), load, belongs)
    return stored_columns(table)
