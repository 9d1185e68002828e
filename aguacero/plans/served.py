"""Jobs over the hourly serving table: scans, clean-up, ordering and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.operators import combine, latest, sample
from aguacero.operators.ordinal import dense_ordinal
from aguacero.plans.common import work_folder as _work
from aguacero.sinks.serving import ServingTable
from aguacero.sources.tables import SCHEMAS, read_table, table_path

NATURAL_KEY = ["localidad", "fecha", "hora"]


def serving_table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read the whole serving table in one parallel scan.

    Spark splits the files by size.  From a database, ``sources.jdbc.read_in_id_ranges``
    reads the same rows in ranges of ``id``.
    """
    return read_table(spark, tables, "served_hourly")


def dedupe_served(served: DataFrame) -> DataFrame:
    """One row per (place, date, hour), the one with the largest id; null keys group together."""
    return latest.latest_per_key(served, NATURAL_KEY, [F.col("id")])


def served_duplicate_cleanup(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Collapse the serving table to the latest append per key and replace the table."""
    work = _work(spark, work, "served_duplicate_cleanup")
    table = ServingTable(spark, f"{work}/serving/served_hourly", SCHEMAS["served_hourly"])
    table.create_if_absent(read_table(spark, tables, "served_hourly"))
    table.replace(dedupe_served(table.read(batches=True)))
    return table.read()


def sorted_with_position(spark: SparkSession, tables: str) -> DataFrame:
    """Served rows by place and date (nulls last, ties by id) with their 0-based position."""
    served = read_table(spark, tables, "served_hourly").select("id", "localidad", "fecha")
    order = [F.col("localidad").asc_nulls_last(), F.col("fecha").asc_nulls_last(), F.col("id").asc()]
    return dense_ordinal(served, order, "position").select("id", "localidad", "fecha", "position")


def seeded_exact_sample(spark: SparkSession, tables: str, fraction: float = 0.3,
                        seed: int = 1) -> DataFrame:
    """Exactly round(fraction * n) served rows, the same for the same seed."""
    return sample.exact_sample(read_table(spark, tables, "served_hourly"), fraction, seed, ["id"])


def bernoulli_sample(spark: SparkSession, tables: str, probability: float = 0.1,
                     seed: int = 7) -> DataFrame:
    """Each served row kept independently with ``probability``."""
    return sample.bernoulli_sample(read_table(spark, tables, "served_hourly"), probability, seed, ["id"])


def inject_duplicate_rows(spark: SparkSession, tables: str, fraction: float = 0.3,
                          seed: int = 1) -> DataFrame:
    """The serving table plus an exact sample of itself, as duplicate rows."""
    return sample.inject_duplicates(read_table(spark, tables, "served_hourly"), fraction, seed, ["id"])


def inject_null_cells(spark: SparkSession, tables: str, draws: int = 20, seed: int = 1) -> DataFrame:
    """The serving table with up to ``draws`` randomly drawn cells blanked."""
    return sample.inject_nulls(read_table(spark, tables, "served_hourly"), draws, seed, "id")


def union_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """SQL readings and served hours stacked by column name."""
    return combine.union_by_name(read_table(spark, tables, "sql_readings"),
                                 read_table(spark, tables, "served_hourly"))
