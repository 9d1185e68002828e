"""Cleaning: projection, null handling, imputation and typed conversion."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aguacero.functions.times import literal


def project(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Keep and rename columns: ``{output name: input column}``.

    A column missing from the input fails analysis, as it should.
    """
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name)
                       for name, src in mapping.items()])


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is null; duplicates stay."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def impute(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace null (and NaN, for floating columns) with a constant per column."""
    types = dict(df.dtypes)
    out = {}
    for name, value in fills.items():
        c = F.col(name)
        if types[name] in ("double", "float"):
            c = F.nanvl(c, F.lit(None).cast(types[name]))
        # A wall-clock fill must not pass through the process's own time zone.
        fill = literal(value) if isinstance(value, dt.date) else F.lit(value)
        out[name] = F.coalesce(c, fill.cast(types[name]))
    return df.withColumns(out)


def has_null(df: DataFrame, column: str) -> bool:
    """True when ``column`` is null in some row (stops at the first one)."""
    return not df.where(F.col(column).isNull()).isEmpty()


def gated_null_handling(df: DataFrame, gate: str, drop_keys: list[str],
                        fills: Mapping[str, object]) -> DataFrame:
    """Clean nulls only when ``gate`` has a null somewhere; else pass through.

    This is the project's original rule.  Pipelines clean unconditionally,
    because a table with a null measure and no null key would otherwise keep
    the null into the typed cast.
    """
    if not has_null(df, gate):
        return df
    return impute(drop_null_keys(df, drop_keys), fills)


Conversion = Callable[[Column], Column]


def convert(df: DataFrame, conversions: Mapping[str, Conversion],
            failed_column: str = "failed_column") -> tuple[DataFrame, DataFrame]:
    """Apply typed conversions; return ``(converted, quarantined)``.

    A row fails when a non-null input turns into null.  The converted frame
    holds the rows where every conversion succeeded; the quarantined frame
    holds the original rows with the name of their first failing column.
    """
    names = list(conversions)
    staged = df.select("*", *[conversions[n](F.col(n)).alias(f"_conv_{n}") for n in names])
    failures = [F.when(F.col(n).isNotNull() & F.col(f"_conv_{n}").isNull(), F.lit(n)) for n in names]
    staged = staged.withColumn(failed_column, F.coalesce(*failures) if failures else F.lit(None))
    converted = (staged.where(F.col(failed_column).isNull())
                 .select(*[F.col(f"_conv_{c}").alias(c) if c in conversions else F.col(c)
                           for c in df.columns]))
    quarantined = staged.where(F.col(failed_column).isNotNull()).select(*df.columns, failed_column)
    return converted, quarantined

