"""Mixing sources to target weights by Poisson replication.

A source whose target share asks for ``rate`` passes over its bytes has each of its
documents repeated ``Poisson(rate)`` times.  The count inverts the distribution at a
number hashed from the document, so a rerun draws the same counts, no rows are sorted
or counted per source, and a source of any size stays spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm.sharding import record_bytes
from aguacero.llm.storage import corpus_table, small_side, stored

#: Larger rates are sums of several draws with means up to this one.
MEAN_PER_DRAW = 16.0
#: Counts of one draw whose probabilities are tabulated; beyond, they are under 1e-40.
TERMS = 96
#: Sources whose tables are copied to every executor: about 0.8 KB each, 40 MB at most.
BROADCAST_SOURCES = 50_000


def source_rates(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5,
                 total_bytes: int | None = None) -> DataFrame:
    """``source, n_bytes, share, rate``: how often each source's text is to be repeated on average.

    ``weights`` holds one ``source, weight`` row per source; a source without a row gets
    none of the mix.  By default a source weighs its bytes to the power ``exponent``, which
    lifts small sources.  The mix is as large as the input unless ``total_bytes`` is given.
    A null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(record_bytes(F.col("text"))).alias("n_bytes"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow(F.col("n_bytes").cast("double"), F.lit(exponent)))
    else:
        given = weights.select(F.col("source").alias("given_source"), F.col("weight").cast("double").alias("weight"))
        weighed = (sizes.join(given, sizes["source"].eqNullSafe(given["given_source"]), "left")
                   .select("source", "n_bytes", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    weighed = stored(weighed, "source_sizes")
    sums = weighed.agg(F.sum("weight"), F.sum("n_bytes")).first()
    weight_sum, size = sums[0] or 1.0, total_bytes or sums[1] or 0
    return weighed.select("source", "n_bytes", (F.col("weight") / weight_sum).alias("share"),
                          (F.col("weight") / weight_sum * size / F.col("n_bytes")).alias("rate"))


def poisson_table(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, ... ``TERMS``, the last exactly 1."""
    first = F.exp(-mean)
    sums = F.aggregate(
        F.sequence(F.lit(1), F.lit(TERMS)), F.struct(first.alias("p"), F.array(first).alias("sums")),
        lambda s, k: F.struct((s["p"] * mean / k).alias("p"),
                              F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * mean / k)).alias("sums")),
        lambda s: s["sums"])
    return F.transform(sums, lambda c: c / F.element_at(sums, -1))


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) that only the keys decide."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5,
                total_bytes: int | None = None, seed: int = 17) -> DataFrame:
    """Replicate ``docs`` to the target weights and shuffle the copies globally.

    Returns the columns of ``docs``, each row as often as drawn (not at all for a draw of
    0), in an order fixed by ``seed``.  Equal rows draw equal counts.  Null texts weigh one
    byte; an empty table stays empty.
    """
    rates = source_rates(docs, weights, exponent, total_bytes)
    draws = F.greatest(F.ceil(F.col("rate") / MEAN_PER_DRAW), F.lit(1)).cast("int")
    rates = stored(rates.filter("rate > 0").select(F.col("source").alias("rate_source"), draws.alias("draws"), "rate")
                   .withColumn("sums", poisson_table(F.col("rate") / F.col("draws"))), "source_rates")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("row_source"),
                       F.xxhash64("doc_id", "text").alias("key"))
    rated = rows.join(small_side(rates, BROADCAST_SOURCES), F.col("row_source").eqNullSafe(F.col("rate_source")))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")), F.lit(0),
        lambda n, draw: n + F.size(F.filter("sums", lambda c: c <= uniform(F.col("key"), F.lit(seed), draw))))
    spread = (rated.withColumn("copies", copies).filter("copies > 0")
              .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
              .select("row", F.xxhash64("key", F.lit(seed + 1), "copy").alias("place")))
    return spread.repartition("place").sortWithinPartitions("place").select("row.*")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, repeated so that each source gets a share of the mix that grows with
    the square root of its bytes, in one global random order."""
    return mix_sources(corpus_table(spark, tables, "documents"))
