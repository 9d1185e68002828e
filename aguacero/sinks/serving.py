"""Serving tables with surrogate ids, kept as versioned Parquet folders.

A table lives at ``path`` as ``v000001``, ``v000002``, ... folders; readers
use the highest complete one (it has a ``_SUCCESS`` marker).  Appends add
a batch folder to the current version in one Spark job; a replace writes the
next version, so the previous one stays readable until the new one is complete.
A repeated append of the same batch replaces it, also after a replace: each row
keeps the name of the batch that brought it.
New ids are the current maximum plus a dense ordinal of the appended rows.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aguacero.operators.ordinal import dense_ordinal
from aguacero.sinks.lake import write_partitioned


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit() and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[1:]))
    return sorted(found)


#: Batch of rows that no named append has brought, and the prefix of appends that are never repeated.
FIRST, ONCE = "first", "once-"


class ServingTable:
    """A serving table with an ``id`` surrogate key."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str,
                 id_column: str = "id"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.id_column = id_column

    def _version_path(self, v: int) -> str:
        return f"{self.path}/v{v:06d}"

    def _start_version(self, v: int, rows: DataFrame) -> None:
        batch = F.when(F.col("batch").startswith(ONCE), FIRST).otherwise(F.coalesce("batch", F.lit(FIRST))) if "batch" in rows.columns else F.lit(FIRST)
        write_partitioned(rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema], batch.alias("batch")),
                          self._version_path(v), ["batch"], whole=True)

    def version(self) -> int | None:
        vs = _versions(self.spark, self.path)
        return vs[-1] if vs else None

    def exists(self) -> bool:
        return self.version() is not None

    def create_if_absent(self, initial: DataFrame | None = None) -> bool:
        """Create the table (empty, or holding ``initial``); an existing one is left as is."""
        if self.exists():
            return False
        rows = initial if initial is not None else self.spark.createDataFrame([], self.schema)
        self._start_version(1, rows)
        return True

    def read(self, without: str | None = None, batches: bool = False) -> DataFrame:
        """All rows, or those of all batches but ``without``; with the column ``batch`` if asked for."""
        v = self.version()
        if v is None:
            raise FileNotFoundError(f"serving table {self.path} does not exist")
        fields = T.StructType([*self.schema, T.StructField("batch", T.StringType())])
        rows = self.spark.read.schema(fields).parquet(self._version_path(v))
        return (rows.where(F.col("batch") != without) if without else rows).select(*self.schema.fieldNames(), *(["batch"] if batches else []))

    def max_id(self, without: str | None = None) -> int:
        top = self.read(without).agg(F.max(self.id_column)).first()[0]
        return int(top or 0)

    def with_new_ids(self, rows: DataFrame, order: list[Column], without: str | None = None) -> DataFrame:
        """``rows`` (without ids) with ids above the current maximum, dense in ``order``."""
        start = self.max_id(without)
        numbered = dense_ordinal(rows, order, "_ord")
        cols = [(F.col("_ord") + F.lit(start + 1)).cast(self.schema[self.id_column].dataType)
                .alias(self.id_column) if c == self.id_column else
                F.col(c).cast(self.schema[c].dataType).alias(c) for c in self.schema.fieldNames()]
        return numbered.select(*cols)

    def append(self, rows: DataFrame, order: list[Column], batch: str | None = None) -> DataFrame:
        """Append ``rows`` with new ids and return them, read back.

        A named batch takes the place of an earlier, perhaps unfinished, append of that name.
        """
        name = batch or ONCE + uuid4().hex
        folder = f"{self._version_path(self.version())}/batch={name}"
        seen = write_partitioned(self.with_new_ids(rows, order, name), folder, whole=True, measures={"count": F.count(F.lit(1))})
        # a later run that starts from the same cursor may replace an empty batch before its result is read
        return self.spark.read.schema(self.schema).parquet(folder) if seen["count"] else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` (ids included) as the next version.

        Pass on the ``batch`` column of :meth:`read` for rows that were there before.
        """
        self._start_version((self.version() or 0) + 1, rows)
