"""Dense row ordinals under an explicit order, without a one-partition window.

The frame is range-partitioned on the order, sorted within partitions and
checkpointed (range bounds are sampled, so the layout must be fixed before it
is numbered).  Each row's position inside its partition comes from
``monotonically_increasing_id``; partition offsets are a running sum over one
count per partition, a table whose size is bounded by the partition count and
is therefore safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aguacero.session import checkpoint_root

_LOCAL_BITS = 33


def dense_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in ``order``; ties must be broken by ``order``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .checkpoint(eager=True))
    ids = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ids = ids.withColumns({"_part": F.shiftright("_mid", _LOCAL_BITS),
                           "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))})
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    return (ids.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
            .drop("_mid", "_part", "_local", "_offset"))


def ordinal_full_outer_join(left: DataFrame, left_order: list[Column],
                            right: DataFrame, right_order: list[Column],
                            name: str = "ordinal") -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``.

    The shorter side is padded with nulls; the column sets must not overlap
    except for ``name``.
    """
    a = dense_ordinal(left, left_order, name)
    b = dense_ordinal(right, right_order, name)
    return a.join(b, name, "full_outer")
