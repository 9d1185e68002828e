"""The source database's column catalog and catalog-driven extraction.

The catalog is a table with one row per column: type, nullability, default,
primary-key flag and foreign-key targets.  Extraction selects exactly the
catalogued columns in catalog order; a table without entries is an error.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.functions.times import literal

CATALOG_COLUMNS = ["table_name", "column_name", "position", "type", "nullable", "default",
                   "primary_key", "references"]
CATALOG_SCHEMA = ("table_name string, column_name string, position int, type string, "
                  "nullable boolean, `default` string, primary_key boolean, `references` string")


class UnknownTableError(LookupError):
    """A table the catalog does not describe."""


def column_catalog(columns: DataFrame, constraints: DataFrame) -> DataFrame:
    """Join the information-schema style column and constraint tables."""
    cols = columns.dropDuplicates(["table_name", "column_name"])
    cons = constraints.dropDuplicates(["constraint_name", "table_name", "column_name"])
    pk = (cons.where(F.col("constraint_type") == "PRIMARY KEY")
          .select("table_name", "column_name").distinct().withColumn("pk", F.lit(True)))
    fk = (cons.where(F.col("constraint_type") == "FOREIGN KEY")
          .groupBy("table_name", "column_name")
          .agg(F.array_join(F.array_sort(F.collect_set(
              F.concat_ws(".", "foreign_table", "foreign_column"))), ",").alias("refs")))
    type_text = F.upper("data_type")
    type_text = F.when(F.col("character_maximum_length").isNotNull(),
                       F.concat(type_text, F.lit("("), F.col("character_maximum_length").cast("string"),
                                F.lit(")"))).otherwise(type_text)
    return (cols.join(pk, ["table_name", "column_name"], "left")
            .join(fk, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", F.col("ordinal_position").alias("position"),
                    type_text.alias("type"), (F.col("is_nullable") == "YES").alias("nullable"),
                    F.col("column_default").alias("default"),
                    F.coalesce("pk", F.lit(False)).alias("primary_key"),
                    F.coalesce("refs", F.lit("")).alias("references")))


def columns_of(catalog: DataFrame, table: str) -> list[str]:
    """Catalogued column names of ``table`` in catalog order (a small driver-side list)."""
    rows = (catalog.where(F.col("table_name") == table)
            .select("column_name", "position").orderBy("position").collect())
    if not rows:
        raise UnknownTableError(f"table {table!r} is not in the catalog")
    return [r["column_name"] for r in rows]


def extract_full(loader: Callable[[str], DataFrame], table: str, columns: list[str]) -> DataFrame:
    """All rows of ``table``, the catalogued columns only (pruned at the source)."""
    return loader(table).select(*columns)


def extract_incremental(loader: Callable[[str], DataFrame], table: str, columns: list[str],
                        cursor_column: str, last_value) -> DataFrame:
    """Rows strictly past ``last_value``; the predicate is pushed to the source."""
    return loader(table).where(F.col(cursor_column) > literal(last_value)).select(*columns)
