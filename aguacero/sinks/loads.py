"""A partitioned table that grows by numbered loads, whose small files can be merged.

Every load is a folder of its own, ``load=<number>``, so loading changes no earlier file and a
repeated load replaces itself.  A compaction writes all loads so far to ``upto=<number>``, with one
file per partition.  Readers take the newest complete compaction and the loads after it, so
a stop at any time neither loses nor doubles a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aguacero.sinks import lake


class LoadedTable:
    """The table at ``path``; its rows have ``schema`` and lie in folders by ``partition_by``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: list[str]):
        self.spark, self.path, self.partition_by = spark, path.rstrip("/"), partition_by
        self.schema = T.StructType.fromDDL(schema)

    def merged(self) -> int | None:
        """Number of the last load that the newest compaction holds."""
        return max(lake.numbered(self.spark, self.path, "upto"), default=None)

    def loads(self) -> list[int]:
        """Numbers of the complete loads that no compaction holds yet."""
        merged = self.merged()
        return [n for n in lake.numbered(self.spark, self.path, "load") if merged is None or n > merged]

    def add(self, rows: DataFrame, number: int) -> bool:
        """Store ``rows`` as load ``number``; one that a compaction already covers is left out."""
        merged = self.merged()
        if merged is not None and number <= merged:
            return False
        lake.write_partitioned(rows.select(*self.schema.fieldNames()), f"{self.path}/load={number}", self.partition_by, whole=True)
        return True

    def read(self, with_file: bool = False) -> DataFrame:
        """All rows, each once; with ``_file``, the data file that holds it, if asked for."""
        merged = self.merged()
        groups = [[] if merged is None else [f"upto={merged}"], [f"load={n}" for n in self.loads()]]
        columns = [*self.schema.fieldNames(), *([F.col("_metadata.file_path").alias("_file")] if with_file else [])]
        # all loads are one scan, however many there are
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        parts = [reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).select(*columns) for folders in groups if folders]
        if not parts:
            empty = self.spark.createDataFrame([], self.schema)
            return empty.withColumn("_file", F.lit(None).cast("string")) if with_file else empty
        return reduce(DataFrame.unionAll, parts)

    def compact(self) -> bool:
        """Merge all loads so far into one file per partition; False if there is nothing new."""
        loads = self.loads()
        if not loads:
            return False
        # One task writes a partition's file; it sorts on disk, so a large partition needs no more memory.
        rows = self.read().repartition(*self.partition_by)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").option("maxRecordsPerFile", 0)
         .partitionBy(*self.partition_by).parquet(f"{self.path}/upto={loads[-1]}"))
        return True
