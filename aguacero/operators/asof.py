"""As-of join: each row with the latest value known at its time.

A window over a whole key would put a busy key into one task.  Keys are therefore cut into
spans of time (days by default): a partial aggregate finds the last value of every span, a window
over these few rows carries it into the later spans, and only rows of one key and span are sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(rows: DataFrame, values: DataFrame, by: str, at: str, value: str, tie: str, span: str = "day") -> DataFrame:
    """``rows`` with ``value``: that of the row in ``values`` with the same ``by`` and the latest ``at`` not after its own.

    Both inputs have ``by`` and ``at``.  Of equal times the largest ``tie`` wins.  Null values are passed over, rows
    without any earlier value get null, and a null key matches null.
    """
    key = [F.col(by).alias("_by"), F.col(at).alias("_at"), F.date_trunc(span, at).alias("_span")]
    known = values.where(F.col(value).isNotNull() & F.col(at).isNotNull()).select(*key, F.lit(1).alias("_turn"), F.col(tie).alias("_tie"), F.col(value).alias("_value"))
    asked = rows.select(*key, F.lit(2).alias("_turn"), F.struct("*").alias("_row"))
    events = known.unionByName(asked, allowMissingColumns=True)
    lasts = events.groupBy("_by", "_span").agg(F.max_by("_value", F.when(F.col("_turn") == 1, F.struct("_at", "_tie"))).alias("_last"))
    earlier = Window.partitionBy("_by").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (lasts.withColumn("_value", F.last("_last", ignorenulls=True).over(earlier)).where("_value IS NOT NULL")
               .select("_by", "_span", F.col("_span").alias("_at"), F.lit(0).alias("_turn"), "_value"))
    so_far = Window.partitionBy("_by", "_span").orderBy("_at", "_turn", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    found = (events.unionByName(carried, allowMissingColumns=True)
             .withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).where("_turn = 2"))
    return found.select("_row.*", F.col("_value").alias(value))
