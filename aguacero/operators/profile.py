"""Column profiles: null counts, non-null counts, approximate distinct and median.

Each profile is a single aggregation over the table (partial aggregates on
the map side, one row out) followed by an unpivot to one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def _unpivot(row_df: DataFrame, structs: list) -> DataFrame:
    return row_df.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, nulls)`` per column; NaN counts as null in floating columns."""
    types = dict(df.dtypes)
    aggs = []
    for i, c in enumerate(df.columns):
        isnull = F.col(c).isNull()
        if types[c] in ("double", "float"):
            isnull = isnull | F.isnan(c)
        aggs.append(F.count_if(isnull).alias(f"n{i}"))
    one = df.agg(*aggs)
    return _unpivot(one, [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                          for i, c in enumerate(df.columns)])


def column_profile(df: DataFrame, stage: str) -> DataFrame:
    """``(stage, column_name, type, rows, non_null)`` per column."""
    one = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)])
    return _unpivot(one, [
        F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"),
                 F.lit(t).alias("type"), F.col("rows").alias("rows"),
                 F.col(f"n{i}").alias("non_null"))
        for i, (c, t) in enumerate(df.dtypes)])


def approx_profile(df: DataFrame, rsd: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """``(column_name, non_null, approx_distinct, approx_median)`` per column.

    The table is unpivoted to ``(column, value hash, numeric value)`` rows and
    grouped by column, so one HyperLogLog++ sketch (relative error ``rsd``) and
    one quantile sketch (rank error about ``1 / accuracy``) serve every column;
    both are partial aggregates on the map side.  Medians are values present
    in the column, and only numeric columns get one.
    """
    cells = []
    for c, t in df.dtypes:
        ref = F.col(f"`{c}`")
        cells.append(F.struct(
            F.lit(c).alias("column_name"),
            F.when(ref.isNotNull(), F.xxhash64(ref)).alias("h"),
            (ref.cast("double") if t in NUMERIC else F.lit(None).cast("double")).alias("x")))
    long = df.select(F.inline(F.array(*cells)))
    stats = long.groupBy("column_name").agg(
        F.count("h").alias("non_null"),
        F.approx_count_distinct("h", rsd).alias("approx_distinct"),
        F.percentile_approx("x", 0.5, accuracy).alias("approx_median"))
    order = {c: i for i, c in enumerate(df.columns)}
    return stats.select("column_name", "non_null", "approx_distinct", "approx_median")
