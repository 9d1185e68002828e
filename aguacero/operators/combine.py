"""Combining tables: union by name, keyed update, upsert and new-key filter."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aguacero.operators.clean import drop_null_keys


def union_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack two tables by column name; absent columns are null, duplicates stay."""
    return a.unionByName(b, allowMissingColumns=True)


def _match(base: DataFrame, delta: DataFrame, on: Mapping[str, Column]) -> Column:
    cond = F.lit(True)
    for base_col, delta_expr in on.items():
        cond = cond & (base[base_col] == delta_expr)
    return cond


def _one_row_per_key(delta: DataFrame, keys: list[str]) -> DataFrame:
    """``delta`` without null keys, which match nothing; a repeated key raises when the plan runs.

    The rows are grouped by the keys that the join after it uses, so they are shuffled once for both.
    """
    rest = [c for c in delta.columns if c not in keys]
    grouped = drop_null_keys(delta, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in rest])
    refusal = F.concat(F.lit("more than one incoming row for key "), F.to_json(F.struct(*keys)))
    return grouped.where(F.when(F.col("_rows") == 1, True).otherwise(F.raise_error(refusal).cast("boolean"))).drop("_rows")


def keyed_update(base: DataFrame, delta: DataFrame, on: Mapping[str, Column],
                 values: Mapping[str, str]) -> DataFrame:
    """Overwrite ``base`` cells from the matching ``delta`` row where it is non-null.

    ``on`` maps each base key column to a delta expression; plain equality is
    used, so a null key part never matches.  ``values`` maps base value
    columns to delta columns.  No row is added or removed: a key that ``delta``
    holds more than once fails the job, since either row could be meant.
    """
    d = delta.select(*[e.alias(f"_k{i}") for i, e in enumerate(on.values())],
                     *[F.col(v).alias(f"_v_{b}") for b, v in values.items()])
    d = _one_row_per_key(d, [f"_k{i}" for i in range(len(on))])
    keys = {b: d[f"_k{i}"] for i, b in enumerate(on)}
    joined = base.join(d, _match(base, d, keys), "left")
    types = dict(d.dtypes)

    def pick(c: str) -> Column:
        v = F.col(f"_v_{c}")
        if types[f"_v_{c}"] in ("double", "float"):
            v = F.nanvl(v, F.lit(None).cast(types[f"_v_{c}"]))
        return F.coalesce(v, base[c]).alias(c)

    return joined.select(*[pick(c) if c in values else base[c] for c in base.columns])


def new_keys_only(rows: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key matches no existing row; null equals null."""
    ex = existing.select(*[F.col(k).alias(f"_e_{k}") for k in keys]).distinct()
    cond = F.lit(True)
    for k in keys:
        cond = cond & rows[k].eqNullSafe(ex[f"_e_{k}"])
    return rows.join(ex, cond, "left_anti")
