"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams (1 to 4 bytes, each counted once)
that both hold.  Every labelled text is mapped to its kernel values against a few landmark
texts (Nyström), and one ridge regression per language is fitted on them all: each task sums
up its texts, and only these sums, whose size the landmarks set, are brought together.  Since
the kernel is an inner product of presence vectors, landmarks and regressions fold into
one weight per n-gram and language, and texts are scored by products of whole matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aguacero.llm.storage import corpus_table, stored
from aguacero.llm.text_bytes import byte_blocks

LONGEST_GRAM = 4
#: Hash buckets of n-grams.
BUCKETS = 1 << 16
#: From so many texts on, languages count alike, however many more each has.
FULL_WEIGHT = 300
#: Landmarks of each language.
LANDMARKS = 60
#: Landmarks of all languages together, each a quarter of a megabyte; with many languages each gets fewer.
ALL_LANDMARKS = 1024
RIDGE = 1e-3
#: Kernel values are whole multiples of one part in so many, so their sums are exact in any order.
STEPS = 4096
#: Parts of the labelled texts; each is scored by a model learned from the other ones.
PARTS = 2
UNDETERMINED = "und"
#: The score of a text that speaks neither for nor against any language.
NEUTRAL = 0.5
#: Bytes handled at once, which bounds the memory that a long text takes.
SEGMENT = 1 << 20


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # n-gram bucket x language


def letters(text: Column) -> Column:
    """Lower-case letters with single blanks between their runs; empty if the text is null or has none."""
    return F.when(text.rlike(r"\p{L}"), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))).otherwise("")


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts x buckets: 1 where the text holds an n-gram of the bucket."""
    texts = len(offsets) - 1
    found = np.zeros(texts * BUCKETS, np.float32)
    first = np.arange(texts, dtype=np.int64) * BUCKETS
    for start in range(0, len(data), SEGMENT):
        part = data[start:start + SEGMENT + LONGEST_GRAM - 1].astype(np.uint32)
        row = np.repeat(first, np.diff(np.clip(offsets, start, start + len(part))))
        code = np.zeros(len(part), np.uint32)
        for n in range(1, LONGEST_GRAM + 1):
            size = len(part) - n + 1
            if size <= 0:
                break
            code = (code[:size] << np.uint32(8)) | part[n - 1:]
            bucket = (code * np.uint32(0x9E3779B1) + np.uint32(n * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(16)
            inside = row[:size] == row[n - 1:]
            found[(row[:size] + bucket)[inside]] = 1
    return found.reshape(texts, BUCKETS)


def _kernel(found: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Texts x landmarks: how similar they are, in ``STEPS``."""
    sizes = np.sqrt(np.maximum(found.sum(axis=1, dtype=np.float64), 1))[:, None] * np.sqrt(np.maximum(marks.sum(axis=1, dtype=np.float64), 1))
    return np.rint(STEPS * (found @ marks.T).astype(np.float64) / sizes)


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in byte_blocks(batch, "letters", 64, SEGMENT):
            bits = np.packbits(presence(data, offsets) > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").slice(start, end - start), pa.array([row.tobytes() for row in bits])], ["lang", "bits"])


def _part(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(PARTS)).cast("int")


def _sums(bits: np.ndarray, languages: list[str], weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over a task's texts, for each part and landmark: products of its kernel values with those of all landmarks and with the targets."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(bits, axis=1).astype(np.float32)
        total = np.zeros((PARTS, len(marks), len(marks) + len(languages)))
        for batch in batches:
            of = pc.index_in(batch.column("lang"), pa.array(languages)).to_numpy(zero_copy_only=False)
            parts = batch.column("part").to_numpy()
            for start, end, data, offsets in byte_blocks(batch, "letters", 64, SEGMENT):
                values, lang = _kernel(presence(data, offsets), marks), of[start:end]
                both = np.hstack([values, np.where(lang[:, None] == np.arange(len(languages)), 1.0, -1.0)])
                for part in range(PARTS):
                    rows = parts[start:end] == part
                    total[part] += (values[rows] * weights[lang[rows], None]).T @ both[rows]
        rows = total.reshape(-1, total.shape[2])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows), dtype=np.int32)), pa.array([row.tobytes() for row in rows])], ["place", "sums"])
    return add


def _together(table: pa.Table) -> pa.Table:
    values = np.frombuffer(b"".join(table.column("sums").to_pylist())).reshape(table.num_rows, -1)
    return pa.table({"place": table.column("place")[:1], "sums": [values.sum(axis=0).tobytes()]})


def fit(labelled: DataFrame, full_weight: int = FULL_WEIGHT) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows without a language or letters teach nothing.

    Every different text of a language counts once.  Languages with at least ``full_weight`` texts
    count alike, others in proportion to their texts.
    """
    return fit_parts(labelled, full_weight)[0]


def fit_parts(labelled: DataFrame, full_weight: int = FULL_WEIGHT) -> list[LanguageModel]:
    """The model of :func:`fit`, then for each part of the texts the model learned from all other parts."""
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("key"))
    keys = stored(rows.select("lang", "key").distinct(), "language_texts")
    counts = {r.lang: r["count"] for r in keys.groupBy("lang").count().collect()}
    if not counts:
        return [LanguageModel([], np.zeros((BUCKETS, 0), np.float32))] * (1 + PARTS)
    languages = sorted(counts)
    each = max(1, min(LANDMARKS, ALL_LANDMARKS // len(languages)))
    order = Window.partitionBy("lang").orderBy("key")
    chosen = stored(keys.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= each).select("lang", "key"), "language_landmarks")
    texts = lambda some, *also: some.dropDuplicates(["lang", "key"]).select("lang", letters(F.col("text")).alias("letters"), *also)
    found = texts(rows.join(F.broadcast(chosen), ["lang", "key"], "left_semi")).mapInArrow(_bits, "lang string, bits binary").collect()
    bits = np.frombuffer(b"".join(sorted(bytes(r.bits) for r in found)), np.uint8).reshape(len(found), -1)

    texts_of = np.array([counts[lang] for lang in languages], np.float64)
    # Whole numbers keep the sums exact.
    weights = np.maximum(np.rint(16 * texts_of.max() / texts_of * np.minimum(texts_of / full_weight, 1)), 1)
    sums = (texts(rows, _part(F.col("text")).alias("part")).mapInArrow(_sums(bits, languages, weights), "place int, sums binary")
            .groupBy("place").applyInArrow(_together, "place int, sums binary").collect())
    sums = np.frombuffer(b"".join(bytes(r.sums) for r in sorted(sums, key=lambda r: r.place))).reshape(PARTS, len(bits), -1)

    marks = np.unpackbits(bits, axis=1).astype(np.float32)
    marks /= np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    whitening = vectors[:, kept] / np.sqrt(values[kept])

    def solved(sums: np.ndarray, share: float) -> LanguageModel:
        squares = whitening.T @ (sums[:, :len(bits)] / STEPS ** 2) @ whitening
        ridge = RIDGE * share * (weights @ texts_of) * np.eye(len(squares))
        regression = np.linalg.solve(squares + ridge, whitening.T @ (sums[:, len(bits):] / STEPS))
        return LanguageModel(languages, (marks.T @ (whitening @ regression)).astype(np.float32))

    whole = sums.sum(axis=0)
    return [solved(whole, 1), *(solved(whole - part, 1 - 1 / PARTS) for part in sums)]


def _scorer(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNDETERMINED])
        for batch in batches:
            for start, end, data, offsets in byte_blocks(batch, "letters", 64, SEGMENT):
                found = presence(data, offsets)
                values = (found @ model.weights) / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
                known = (np.diff(offsets) > 0) & bool(model.languages)
                best = values.argmax(axis=1) if model.languages else np.zeros(len(values), int)
                top = values[np.arange(len(values)), best] if model.languages else np.zeros(len(values))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, end - start), names.take(pa.array(np.where(known, best, len(names) - 1))),
                     pa.array(np.where(known, np.clip((top + 1) / 2, 0, 1), 0).astype(np.float64))],
                    ["row", "lang_pred", "lang_score"])
    return score


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1); columns of those names are replaced.

    Only ``text`` decides.  A null text or one without letters gets ``und`` and 0.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c.lower() not in ("lang_pred", "lang_score"))).alias("row"),
                       letters(F.col("text")).alias("letters"))
    out = rows.mapInArrow(_scorer(model), f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, lang_score double")
    return out.select("row.*", "lang_pred", "lang_score")


def least_score(labelled: DataFrame, models: list[LanguageModel]) -> float:
    """The score under which a text counts as written in none of the models' languages.

    ``models`` are those that :func:`fit_parts` gives for the parts of ``labelled``, so every text
    with a known ``lang`` is scored by a model that has not learned from it.  The limit lies a
    quarter of the way from ``NEUTRAL`` to the score that 95 % of them exceed: short texts
    stay, and a few wrongly labelled ones do not lower it.
    """
    texts = labelled.filter("lang is not null").select("text")
    scored = reduce(DataFrame.unionByName, [predict(texts.filter(_part(F.col("text")) == part), model) for part, model in enumerate(models)])
    usual = scored.filter(F.col("lang_pred") != UNDETERMINED).agg(F.percentile_approx("lang_score", 0.05)).first()[0]
    return NEUTRAL + max((usual or 0) - NEUTRAL, 0) / 4


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = corpus_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs.filter(~held_out))
    scored = predict(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred",
                         F.col("lang_score").alias("score"))
