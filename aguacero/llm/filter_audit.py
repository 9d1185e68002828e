"""How much each quality filter removes, in every order that the filters can run in.

A filter removes what it fails and no earlier filter has removed, so its count depends on its
place.  Rows are first counted by the set of filters that they fail, which leaves at most
``2 ** filters`` sets per part.  A matrix with 0 where a set fails a filter, else infinity, is then
combined with the filters' positions in every order: the smallest sum over the filters is the step that
removes the set.  Everything reported is a weighted count over these steps.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm.storage import corpus_table, stored

#: White space between words: the blank and the control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails")


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Step (from 0) at which each order removes each set; the number of filters if it never does.

    ``fails`` is sets x filters, ``positions`` orders x filters.
    """
    steps = np.full((len(fails), len(positions)), positions.shape[1])
    for one in range(positions.shape[1]):
        cost = np.where(fails[:, one], 0.0, np.inf)
        steps = np.minimum(steps, cost[:, None] + positions[None, :, one])
    return steps.astype(int)


def _auditor(names: str, weights: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    orders = list(permutations(range(len(names))))
    positions = np.argsort(orders, axis=1)

    def audit(sets: pd.DataFrame) -> pd.DataFrame:
        fails = (sets["fails"].to_numpy()[:, None] >> np.arange(len(names))) & 1 == 1
        steps, rows = removal_steps(fails, positions), sets["rows"].to_numpy()
        at = np.arange(len(orders))

        def scattered(weight: np.ndarray) -> np.ndarray:
            out = np.zeros((len(orders), len(names) + 1), np.int64)
            np.add.at(out, (at[None, :], steps), weight[:, None])
            return out[:, :-1]

        removed = scattered(rows)
        failing, alone = rows @ fails, rows @ (fails & (fails.sum(axis=1) == 1)[:, None])
        by_filter = np.take_along_axis(removed, positions, axis=1).sum(axis=0)
        out = {"part": sets["part"].iloc[0], "filter_order": np.repeat(["".join(names[f] for f in o) for o in orders], len(names)),
               "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
               "kept": (rows.sum() - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(),
               "redundant": (failing[np.array(orders)] - removed).ravel(), "unique_fails": alone[np.array(orders)].ravel()}
        out |= {f"{name}_lost": scattered(sets[name].to_numpy()).ravel() for name in weights}
        return pd.DataFrame(out | {"shapley": by_filter[np.array(orders)].ravel()})

    return audit


def audit_filters(rows: DataFrame, part: Column, filters: Mapping[str, Column], marks: Mapping[str, Column]) -> DataFrame:
    """One row for each part, order of the filters and step.

    ``filters`` maps one letter each to the condition under which a row fails; ``marks`` names
    kinds of rows whose losses are counted, as ``<name>_lost``.  A null condition or mark is false.
    ``kept`` rows are left after the step, ``removed`` ones go in it, ``redundant`` ones fail its filter
    but went earlier, ``unique_fails`` fail no other filter, and ``shapley`` adds up what its filter
    removes over all orders.  Keep to about seven filters: the orders grow with their factorial.
    An empty table gives no rows; repeated rows all count.
    """
    names, weights = "".join(filters), list(marks)
    bits = [F.when(fails, F.lit(1 << i)).otherwise(0) for i, fails in enumerate(filters.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed + bit
    sets = (rows.select(part.alias("part"), failed.alias("fails"), *[F.when(mark, 1).otherwise(0).alias(name) for name, mark in marks.items()])
            .groupBy("part", "fails").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(name).alias(name) for name in weights]))
    counts = [f"{name} long" for name in (*COUNTS, *(f"{w}_lost" for w in weights), "shapley")]
    return sets.groupBy("part").applyInPandas(_auditor(names, weights), f"part string, filter_order string, step int, {', '.join(counts)}")


def text_measures(text: Column) -> dict[str, Column]:
    """Words, different words, capitals from A to Z, code points and telling symbols of a text; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    return {"words": F.size(words), "distinct_words": F.size(F.array_distinct(words)), "capitals": F.regexp_count(text, F.lit("[A-Z]")),
            "characters": F.char_length(text), "symbols": text.rlike("[#$%&*|]")}


def later_copies(texts: DataFrame) -> DataFrame:
    """``texts`` (``doc_id``, ``digest`` and more) with ``copy``: whether a smaller id has the same digest.

    A row without id is no copy.  The smallest id of each digest comes from partial
    aggregates and is joined by digest and id, so a text with very many copies fills no single task.
    """
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).filter("doc_id IS NOT NULL").withColumn("first", F.lit(True))
    return texts.join(first, ["digest", "doc_id"], "left").withColumn("copy", F.col("doc_id").isNotNull() & F.col("first").isNull()).drop("first")


def audited_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Five filters over all documents, by language, with the good and the toxic documents that each step loses.

    A: short texts, B: repetitive ones, C: many capitals, D: symbols of markup or prices, E: later copies.
    """
    docs, labels = corpus_table(spark, tables, "documents"), corpus_table(spark, tables, "labels")
    measured = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
                                  *[measure.alias(name) for name, measure in text_measures(F.col("text")).items()]), "text_measures")
    marks = labels.filter("quality = 1 OR toxic = 1").groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    rows = later_copies(measured).join(marks, "doc_id", "left")
    filters = {"A": F.col("words") < 200, "B": 100 * F.col("distinct_words") < 50 * F.col("words"),
               "C": 100 * F.col("capitals").cast("long") > 3 * F.col("characters").cast("long"), "D": F.col("symbols"), "E": F.col("copy")}
    return audit_filters(rows, F.col("lang"), filters, {"good": F.col("good"), "toxic": F.col("toxic")})
