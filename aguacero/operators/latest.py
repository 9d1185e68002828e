"""Latest row per key.

Implemented as a grouped ``max_by`` rather than a window: the aggregate is
computed partially on the map side, so every task sends at most one row per
key to the shuffle.  A hot key holding a third of the table therefore costs
no more in the final stage than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column],
                   count_as: str | None = None) -> DataFrame:
    """For each key keep the row whose ``order`` struct is largest.

    ``order`` is compared left to right; add a unique column last so ties
    resolve deterministically.  Null keys form one group.  With ``count_as``
    the number of rows per key is added under that name.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    aggs = [F.max_by(row, F.struct(*order)).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(f"_row.`{c}`").alias(c) for c in df.columns]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def nulls_latest(c: str | Column) -> list[Column]:
    """Order terms making a null value win over every time (``null`` last)."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]
