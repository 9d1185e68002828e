"""Benchmark decontamination with spaced seeds.

Texts are cut into windows of 12 words.  Six fixed masks each ignore six of the twelve
positions (two of the four residue classes modulo 4), so whichever two words of a
benchmark window were replaced, one mask ignores both and its hash still matches.
Matches of hashes are then verified word by word: at least ten of the twelve must agree.
Benchmark items of 6 to 11 words are found where a text holds them whole and unchanged.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm.storage import corpus_table, small_side, stored
from aguacero.llm.words import spaced

WINDOW = 12
LEAST_EQUAL = 10
#: Words of the shortest benchmark items that are searched for; fewer are too common to tell from chance.
SHORTEST = 6
CLASSES = 4
MASKS = [[i for i in range(WINDOW) if i % CLASSES in kept] for kept in combinations(range(CLASSES), 2)]
#: Windows made at once from one text, which bounds the memory that a long text takes.
BLOCK = 2048


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case runs of letters, marks and digits; in scripts without blanks, of every character."""
    words = F.array_remove(F.split(spaced(F.lower(text)), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(words, lambda word: F.hash(word))


def filled(hashes: Column, missing: Column) -> Column:
    """``hashes`` with so many nulls after them (none if ``missing`` is negative)."""
    return F.concat(hashes, F.array_repeat(F.lit(None).cast("int"), missing))


def word_windows(texts: DataFrame, hashes: Column, keep: list[str]) -> DataFrame:
    """One row per window of ``WINDOW`` words, as columns w0, w1, ..., beside ``keep``."""
    hashed = texts.select(*keep, hashes.alias("hashes")).filter(F.size("hashes") >= WINDOW)
    starts = F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1), F.lit(BLOCK))
    blocks = hashed.select(*keep, F.explode(F.transform(
        starts, lambda s: F.slice("hashes", s, F.lit(BLOCK + WINDOW - 1)))).alias("block"))
    n = F.size("block") - (WINDOW - 1)
    shifted = [F.slice("block", F.lit(i + 1), n).alias(f"w{i}") for i in range(WINDOW)]
    return blocks.select(*keep, F.inline(F.arrays_zip(*shifted)))


def seeds(prefix: str = "w") -> Column:
    """The hashes of a window under all masks."""
    return F.array(*(F.xxhash64(F.lit(m), *(F.col(f"{prefix}{i}") for i in mask)) for m, mask in enumerate(MASKS)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, passage, w0, w1, ...`` of every distinct window of each item; equal windows share ``passage``.

    An item of ``SHORTEST`` words or more, but under ``WINDOW``, is one window with nulls at its end.
    """
    words = [f"w{i}" for i in range(WINDOW)]
    hashes = word_hashes(F.col("text"))
    long_enough = F.when(F.size(hashes) >= SHORTEST, filled(hashes, WINDOW - F.size(hashes)))
    return word_windows(benchmark, long_enough, ["item_id"]).distinct().withColumn("passage", F.xxhash64(*words))


def repeated_short_items(docs: DataFrame, short: DataFrame) -> DataFrame:
    """``doc_id, text_hash, passage`` for each place where a document holds one of the short items whole."""
    hashes = filled(word_hashes(F.col("text")), F.lit(WINDOW - SHORTEST))
    windows = word_windows(docs, hashes, ["doc_id", "text_hash"])
    starts = F.array(*(F.when(F.col(f"w{n - 1}").isNotNull(), F.xxhash64(*(f"w{i}" for i in range(n)))) for n in range(SHORTEST, WINDOW)))
    return windows.select("doc_id", "text_hash", F.explode(starts).alias("passage")).join(short, "passage")


def repeated_passages(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id, text_hash, passage, n`` for each document and benchmark window that it repeats.

    A window that many items share is searched for once.
    """
    words = [f"w{i}" for i in range(WINDOW)]
    whole = F.col(words[-1]).isNotNull()
    known = small_side(stored(windows.filter(whole).select("passage", *words).distinct().select(
        F.explode(seeds()).alias("seed"), "passage", *(F.col(w).alias(f"b{i}") for i, w in enumerate(words))), "benchmark_seeds"))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    probes = word_windows(keyed, word_hashes(F.col("text")), ["doc_id", "text_hash"]).select("*", F.explode(seeds()).alias("seed"))
    equal = sum(((F.col(f"w{i}") == F.col(f"b{i}")).cast("int") for i in range(WINDOW)), F.lit(0))
    found = probes.join(known, "seed").filter(equal >= LEAST_EQUAL).select("doc_id", "text_hash", "passage")
    short = stored(windows.filter(~whole).select("passage").distinct(), "short_items")
    if not short.isEmpty():
        found = found.unionByName(repeated_short_items(keyed, small_side(short)))
    return found.groupBy("doc_id", "text_hash", "passage").agg(F.count(F.lit(1)).alias("n"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_hash, item_id, n_matches`` for each document and benchmark item that share a window.

    Items under ``WINDOW`` words match only whole and unchanged, and those under ``SHORTEST``
    words never; null texts have no words.  Repeated rows give one result row.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark_windows")
    items = small_side(windows.select("passage", "item_id"))
    return (repeated_passages(docs, windows).join(items, "passage")
            .groupBy("doc_id", "text_hash", "item_id").agg(F.sum("n").alias("n_matches")))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark, unchanged."""
    windows = stored(benchmark_windows(benchmark), "benchmark_windows")
    found = stored(repeated_passages(docs, windows).select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"))
    same = F.col("row_id").eqNullSafe(F.col("found_id")) & (F.col("row_hash") == F.col("found_hash"))
    return rows.join(small_side(found), same, "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that repeats a benchmark passage, with the items it repeats."""
    docs, benchmark = corpus_table(spark, tables, "documents"), corpus_table(spark, tables, "benchmark")
    return contaminated(docs, benchmark).select("doc_id", "item_id", "n_matches")
