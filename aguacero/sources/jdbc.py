"""JDBC access to the source and serving databases.

Spark's JDBC source pushes column pruning and simple predicates (the cursor
filter) into the SQL it sends, and reads one part per condition when given
several.  Writes commit per task, not per table, so
appends are made safe to retry by appending only keys not yet present.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.sources import catalog


def jdbc_loader(spark: SparkSession, url: str, properties: dict, fetchsize: int = 10000,
                split_by: Mapping[str, str] | None = None, ranges: int = 32) -> Callable[[str], DataFrame]:
    """A loader for :mod:`aguacero.sources.catalog` extraction over JDBC.

    ``split_by`` names an id column for each large table; those are read in ``ranges`` parallel parts.
    """
    props = {"fetchsize": str(fetchsize), **properties}
    ids = split_by or {}

    def load(table: str) -> DataFrame:
        if table in ids:
            return read_in_id_ranges(spark, url, table, ids[table], ranges, props)
        return spark.read.jdbc(url, table, properties=props)

    return load


def quantile_bounds(ids: DataFrame, ranges: int) -> list[int]:
    """Up to ``ranges - 1`` ascending values that cut the ids of a one-column sample into equal shares."""
    shares = [i / ranges for i in range(1, ranges)]
    if not shares:
        return []
    found = ids.agg(F.percentile_approx(F.col(ids.columns[0]).cast("bigint"), shares)).first()[0]
    return sorted(set(found or []))


def range_predicates(id_column: str, bounds: list[int]) -> list[str]:
    """SQL conditions of which every id, null included, meets exactly one."""
    if not bounds:
        return ["1 = 1"]
    inner = [f"{id_column} >= {low} AND {id_column} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{id_column} < {bounds[0]} OR {id_column} IS NULL", *inner, f"{id_column} >= {bounds[-1]}"]


def read_in_id_ranges(spark: SparkSession, url: str, table: str, id_column: str, ranges: int,
                      properties: dict, sample_percent: float = 1.0) -> DataFrame:
    """Read ``table`` in up to ``ranges`` parallel parts with about equally many rows each.

    The bounds are quantiles of a sample that the database draws, so gaps in the ids leave no
    part empty.  They only balance the parts: rows outside the sampled ids are read as well.
    """
    sample = spark.read.jdbc(url, f"(SELECT {id_column} FROM {table} TABLESAMPLE SYSTEM ({sample_percent})) s",
                             properties=properties)
    return spark.read.jdbc(url, table, predicates=range_predicates(id_column, quantile_bounds(sample, ranges)),
                           properties=properties)


INFORMATION_SCHEMA_COLUMNS = """(SELECT table_name, column_name, ordinal_position, data_type,
  character_maximum_length, is_nullable, column_default
  FROM information_schema.columns WHERE table_schema = '{schema}') c"""

INFORMATION_SCHEMA_CONSTRAINTS = """(SELECT tc.constraint_name, tc.table_name, kcu.column_name,
  tc.constraint_type, target.table_name AS foreign_table, target.column_name AS foreign_column
  FROM information_schema.table_constraints tc
  JOIN information_schema.key_column_usage kcu
    ON tc.constraint_name = kcu.constraint_name AND tc.table_schema = kcu.table_schema AND tc.table_name = kcu.table_name
  LEFT JOIN information_schema.referential_constraints rc
    ON tc.constraint_type = 'FOREIGN KEY' AND tc.constraint_name = rc.constraint_name AND tc.table_schema = rc.constraint_schema
  LEFT JOIN information_schema.key_column_usage target
    ON rc.unique_constraint_name = target.constraint_name AND rc.unique_constraint_schema = target.constraint_schema
    AND kcu.position_in_unique_constraint = target.ordinal_position
  WHERE tc.table_schema = '{schema}' AND tc.constraint_type IN ('PRIMARY KEY', 'FOREIGN KEY')) k"""


def database_catalog(spark: SparkSession, url: str, properties: dict, schema: str = "public") -> DataFrame:
    """Per-column catalog read from the database's information schema."""
    cols = spark.read.jdbc(url, INFORMATION_SCHEMA_COLUMNS.format(schema=schema), properties=properties)
    cons = spark.read.jdbc(url, INFORMATION_SCHEMA_CONSTRAINTS.format(schema=schema), properties=properties)
    return catalog.column_catalog(cols, cons)


def create_table_if_absent(rows: DataFrame, url: str, table: str, properties: dict,
                           column_types: str | None = None) -> None:
    """Create ``table`` with ``rows``' columns if it does not exist; leave it otherwise."""
    writer = rows.limit(0).write.mode("ignore")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties)


def append(rows: DataFrame, url: str, table: str, properties: dict, batchsize: int = 10000,
           natural_key: list[str] | None = None) -> None:
    """Append ``rows``; with ``natural_key``, only rows whose key is not stored yet."""
    if natural_key:
        existing = spark_of(rows).read.jdbc(url, table, properties=properties).select(*natural_key)
        cond = F.lit(True)
        for k in natural_key:
            cond = cond & rows[k].eqNullSafe(existing[k])
        rows = rows.join(existing, cond, "left_anti")
    rows.write.mode("append").option("batchsize", str(batchsize)).jdbc(url, table, properties=properties)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession
