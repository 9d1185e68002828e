"""A table of JSON documents that gains a column with every field the source begins to send.

Each load is stored under ``rows/load=<n>`` with the columns its own documents have, and
its columns are listed under ``fields/load=<n>``.  The table is the union of all loads: where a
load lacks a column its rows are null, and where loads disagree on a type the column has the type that holds
all values.  Loads with equal columns are read in one scan, so the plan grows with
changes of the source and not with the number of loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aguacero.functions import json as J
from aguacero.sinks import lake

FIELDS_SCHEMA = "path string, column_name string, type string, load int"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class GrowingTable:
    """The table at ``path``; ``keys`` declares the columns that every row brings beside its document."""

    def __init__(self, spark: SparkSession, path: str, keys: str):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), T.StructType.fromDDL(keys)

    def fields(self) -> list[T.Row]:
        """``path, column_name, type, load`` for each column of each complete load."""
        loads = lake.numbered(self.spark, f"{self.path}/fields", "load")
        if not loads:
            return []
        folders = [f"{self.path}/fields/load={n}" for n in loads]
        return (self.spark.read.schema(FIELDS_SCHEMA).option("basePath", f"{self.path}/fields").parquet(*folders)
                .orderBy("load", "column_name").collect())

    def _column_names(self, paths: list[str], load: int) -> dict[str, str]:
        """Columns are named by path; one that differs from an earlier name in case alone gets a number."""
        known = {r["path"]: r["column_name"] for r in self.fields() if r["load"] != load}
        taken = {name.lower() for name in [*known.values(), *self.keys.fieldNames(), "load"]}
        for path in sorted(set(paths) - set(known)):
            name, n = path, 1
            while name.lower() in taken:
                n += 1
                name = f"{path}~{n}"
            known[path] = name
            taken.add(name.lower())
        return known

    def load(self, rows: DataFrame, document: str, load: int) -> None:
        """Store ``rows`` (keys and a VARIANT ``document``) as load number ``load``.

        Equal rows are kept once, so answers delivered twice do no harm.  A repeated load replaces
        itself.  ``rows`` is read twice: first for its fields, then for the values.
        """
        leaves = J.leaf_types(rows, document)
        names = self._column_names([".".join(keys) for keys in leaves], load)
        values: dict[str, list] = {}
        for keys, data_type in leaves.items():
            values.setdefault(".".join(keys), []).append((keys, data_type))
        columns, fields = [], []
        for path, sources in values.items():
            data_type = reduce(J.widest_type, [t for _, t in sources])
            columns.append(F.coalesce(*[J.leaf_value(document, keys, data_type) for keys, _ in sources]).alias(names[path]))
            fields.append((path, names[path], data_type))
        lake.write_partitioned(rows.select(*self.keys.fieldNames(), *columns).distinct(), f"{self.path}/rows/load={load}", whole=True)
        self.spark.createDataFrame(fields, "path string, column_name string, type string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/fields/load={load}")

    def columns(self) -> dict[str, tuple[str, str]]:
        """Name and type of the column of each path, over all loads."""
        found: dict[str, tuple[str, str]] = {}
        for r in self.fields():
            before = found.get(r["path"], (None, None))[1]
            found[r["path"]] = (r["column_name"], J.widest_type(before, r["type"]))
        return found

    def read(self) -> DataFrame:
        """All rows with their ``load``, the keys and every column any load has brought."""
        alike: dict[tuple, list[int]] = {}
        loads: dict[int, list[tuple[str, str]]] = {n: [] for n in lake.numbered(self.spark, f"{self.path}/fields", "load")}
        for r in self.fields():
            loads[r["load"]].append((r["column_name"], r["type"]))
        for n, held in loads.items():
            alike.setdefault(tuple(held), []).append(n)
        columns = self.columns().values()
        keys = [T.StructField("load", T.IntegerType()), *self.keys]
        parts = [self.spark.createDataFrame([], T.StructType(keys)).select("*", *[F.lit(None).cast(t).alias(name) for name, t in columns])]
        for held, numbers in alike.items():
            schema = ", ".join([*(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in keys), *(f"{quoted(name)} {t}" for name, t in held)])
            rows = (self.spark.read.schema(schema).option("basePath", f"{self.path}/rows")
                    .parquet(*[f"{self.path}/rows/load={n}" for n in numbers]))
            own = {name for name, _ in held}
            parts.append(rows.select(*[f.name for f in keys], *[
                (F.col(quoted(name)) if name in own else F.lit(None)).cast(t).alias(name) for name, t in columns]))
        return reduce(DataFrame.unionByName, parts)
