"""Reproducible sampling and fault injection.

Randomness comes from hashing a seed with each row's key, so the same seed
selects the same rows however the input is partitioned or ordered.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aguacero.operators.combine import union_by_name
from aguacero.operators.ordinal import dense_ordinal

_UNIT = float(2 ** 63)


def row_hash(seed: int, keys: list[str], salt: int | None = None) -> Column:
    parts = [F.lit(seed)] + ([F.lit(salt)] if salt is not None else []) + [F.col(k) for k in keys]
    return F.xxhash64(*parts)


def unit_uniform(seed: int, keys: list[str]) -> Column:
    """A value in [0, 1) fixed by the seed and the row key."""
    return row_hash(seed, keys).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(_UNIT)


def round_half_up(fraction: float, n: int) -> int:
    """``round(fraction * n)`` with halves rounded up, computed exactly."""
    exact = Fraction(str(fraction)) * n
    return int((exact + Fraction(1, 2)).__floor__())


def bernoulli_sample(df: DataFrame, probability: float, seed: int, keys: list[str]) -> DataFrame:
    """Keep each row independently with ``probability``."""
    return df.where(unit_uniform(seed, keys) < F.lit(probability))


def exact_sample(df: DataFrame, fraction: float, seed: int, keys: list[str]) -> DataFrame:
    """Exactly ``round(fraction * n)`` distinct rows, fixed by the seed.

    Rows are ranked by ``(hash(seed, key), key)``.  Only the rank columns are
    sorted to find the k-th smallest rank; the rows themselves are then
    selected by one comparison, without a join.
    """
    n = df.count()
    k = round_half_up(fraction, n)
    if k <= 0:
        return df.limit(0)
    if k >= n:
        return df
    rank = F.struct(row_hash(seed, keys).alias("h"), *[F.col(c) for c in keys])
    ranked = df.select(rank.alias("_rank"))
    cut = (dense_ordinal(ranked, [F.col("_rank").asc()], "_pos")
           .where(F.col("_pos") == k - 1).select("_rank").first()["_rank"])
    bound = F.struct(F.lit(cut["h"]).cast("bigint").alias("h"),
                     *[F.lit(cut[c]).alias(c) for c in keys])
    return df.where(rank <= bound)


def inject_duplicates(df: DataFrame, fraction: float, seed: int, keys: list[str]) -> DataFrame:
    """Append an exact sample of the table to itself."""
    return union_by_name(df, exact_sample(df, fraction, seed, keys))


def _draw_column(seed: int, draw: int, width: int) -> int:
    digest = hashlib.sha256(f"{seed}:{draw}".encode()).digest()
    return int.from_bytes(digest[:8], "big") % width


def inject_nulls(df: DataFrame, draws: int, seed: int, key: str,
                 columns: list[str] | None = None) -> DataFrame:
    """Blank ``draws`` cells drawn with replacement: each draw picks a row and a column.

    The row of draw *i* is the one with the smallest ``hash(seed, i, key)``,
    found for all draws in one aggregation; the drawn ``(key, column)`` pairs
    (at most ``draws`` of them) are broadcast and applied in one pass.
    """
    columns = columns or df.columns
    picks = df.agg(*[F.min_by(F.col(key), row_hash(seed, [key], salt=i)).alias(f"d{i}")
                     for i in range(draws)]).first()
    pairs = [(picks[f"d{i}"], _draw_column(seed, i, len(columns))) for i in range(draws)]
    spark = df.sparkSession
    key_type = dict(df.dtypes)[key]
    chosen = (spark.createDataFrame(pairs, f"_key {key_type}, _col int")
              .groupBy("_key").agg(F.collect_set("_col").alias("_cols")))
    joined = df.join(F.broadcast(chosen), df[key] == chosen["_key"], "left")
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in columns:
            hit = F.coalesce(F.array_contains("_cols", F.lit(columns.index(c))), F.lit(False))
            out.append(F.when(hit, F.lit(None).cast(types[c])).otherwise(df[c]).alias(c))
        else:
            out.append(df[c])
    return joined.select(*out)
