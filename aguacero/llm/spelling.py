"""Spelling variants: words of a vocabulary that differ by one letter, and the form they stand for.

Two words that differ by one letter agree in their first or in their last half.  Words are dealt by
their halves into groups of a few thousand, and each group is searched with a bit-sliced index: for every
position and letter, one bit per word of the group.  A searched word is followed letter by letter.  Bitwise
operations keep the set of words that agree so far, and the sets that have one replaced or
one additional letter, for all words of the group at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm.storage import corpus_table, small_side, stored

SHORTEST, OFTEN = 7, 2
#: A word stands for its near word if that is so many times as frequent.
DOMINANCE = 10
#: Words aimed at for a group, the most that one task indexes at once, and words searched together.
GROUP, BLOCK, BATCH = 4096, 16_384, 256
#: A word asks the words of every block of its group, and is indexed for those of every block.
BLOCK_PAIRS = """flatten(transform(sequence(0, blocks - 1), other -> if(other = own,
    array(struct(own AS block, own AS against, true AS asks, true AS indexed)),
    array(struct(own AS block, other AS against, true AS asks, false AS indexed),
          struct(other AS block, own AS against, false AS asks, true AS indexed)))))"""
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _letters(words: pa.Array, length: int) -> np.ndarray:
    """Code points of words of one length, a row per word."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").reshape(-1, length)


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit integers."""
    padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    padded[:, :flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


class PositionIndex:
    """Bitsets over words of ``length`` and of one letter more, by position and letter."""

    def __init__(self, same: np.ndarray, longer: np.ndarray):
        self.length, count = same.shape[1], len(same) + len(longer)
        self.same, self.longer = _bits(np.arange(count)[None, :] < len(same)), _bits(np.arange(count)[None, :] >= len(same))
        self.slices = []
        for position in range(self.length + 1):
            column = longer[:, position]
            column = np.concatenate([same[:, position] if position < self.length else np.zeros(len(same), np.uint32), column])
            found = np.unique(column)
            self.slices.append((found, np.vstack([_bits(column[None, :] == found[:, None]), np.zeros_like(self.same)])))

    def _having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each letter the words that have it at the position."""
        found, sets = self.slices[position]
        at = np.searchsorted(found, letters).clip(max=len(found) - 1)
        return sets[np.where(found[at] == letters, at, len(found))]

    def near(self, words: np.ndarray, head: int, in_head: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``words``, indexed word) one letter apart, with the difference inside or after the first ``head`` letters."""
        equal = np.broadcast_to(self.same | self.longer, (len(words), self.same.shape[1]))
        replaced = added = np.zeros_like(equal)
        for position in range(self.length):
            if position == head:
                equal_head = equal
            here, shifted = (self._having(position + shift, words[:, position]) for shift in (0, 1))
            replaced = (replaced & here) | (equal & ~here)
            added = (added | equal) & shifted
            equal = equal & here
        hits = (replaced & self.same) | ((added | equal) & self.longer)
        hits = hits & (~equal_head if in_head else equal_head)
        row, part = np.nonzero(hits)
        which, bit = np.nonzero(np.unpackbits(hits[row, part].astype("<u8")[:, None].view(np.uint8), axis=1, bitorder="little"))
        return row[which], part[which] * 64 + bit


def _search(group: pa.Table) -> pa.Table:
    """Near pairs between the asked and the indexed words of a group, both ways where one is longer."""
    pairs = [pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string())})]
    group = group.combine_chunks()
    column = {name: group[name].combine_chunks() for name in ("word", "longer", "asks", "indexed")}
    taken = lambda longer, role: column["word"].filter(pc.and_(column[role], pc.equal(column["longer"], longer)))
    same, longer, asked = taken(False, "indexed"), taken(True, "indexed"), taken(False, "asks")
    if len(asked) and len(column["word"]) > 1 and len(same) + len(longer):
        length, in_head = group["length"][0].as_py(), group["in_head"][0].as_py()
        index, known = PositionIndex(_letters(same, length), _letters(longer, length + 1)), pa.concat_arrays([same, longer])
        letters = _letters(asked, length)
        for start in range(0, len(asked), BATCH):
            row, found = index.near(letters[start:start + BATCH], length // 2, in_head)
            left, right, back = asked.take(pa.array(row + start)), known.take(pa.array(found)), pa.array(found >= len(same))
            pairs += [pa.table({"word": left, "near": right}), pa.table({"word": right.filter(back), "near": left.filter(back)})]
    return pa.concat_tables(pairs)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near`` for all pairs of the distinct ``word`` column that differ by one inserted, deleted or replaced letter.

    Each pair comes once in both directions.  Nulls and words under two letters take no part.
    Groups that a common half makes large are cut into blocks, and every two blocks are searched.
    """
    words = words.select("word", F.char_length("word").alias("letters")).filter("letters > 1")
    largest = words.groupBy("letters").count().agg(F.max("count")).first()[0] or 0
    groups = -(-2 * largest // GROUP) or 1
    # a word is compared with those of its own length and, as the longer one, with those of one letter less
    sized = words.withColumn("longer", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("length", F.col("letters") - F.col("longer").cast("int"))
    halves = sized.withColumn("in_head", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("head", F.floor(F.col("length") / 2).cast("int"))
    half = F.when(F.col("in_head"), F.expr("right(word, length - head)")).otherwise(F.expr("left(word, head)"))
    dealt = stored(halves.select("word", "longer", "length", "in_head", F.pmod(F.xxhash64(half), F.lit(groups)).cast("int").alias("deal")), "dealt_words")
    key = ["length", "in_head", "deal"]
    cut = dealt.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).filter("blocks > 1")
    placed = (dealt.join(small_side(stored(cut, "cut_groups")), key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
              .select("word", "longer", *key, F.explode(F.expr(BLOCK_PAIRS)).alias("place")).select("word", "longer", *key, "place.*")
              .filter("indexed OR NOT longer"))
    return placed.groupBy(*key, "block", "against").applyInArrow(_search, "word string, near string")


def word_forms(vocabulary: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a vocabulary of distinct words with their counts ``n``.

    ``form`` is the most frequent near word (ties: the first in code-point order), if it is at least
    ``DOMINANCE`` times as frequent, else null.  ``root`` is reached by following forms to the last one.
    """
    near = near_words(vocabulary).join(vocabulary.withColumnRenamed("word", "near"), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    has_form = -F.col("best.less") >= DOMINANCE * F.col("n")
    forms = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, -F.col("best.less")).alias("form_n")), "word_forms")
    # counts grow tenfold along the forms, so a chain has at most as many steps as the largest count has digits
    steps, reach = len(str(forms.agg(F.max("n")).first()[0] or 0)), 1
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while reach < steps:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word_roots")
        reach *= 2
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def lower_letters(text: Column) -> Column:
    """``text`` with A to Z in lower case; other letters stay as they are."""
    return F.when(text.rlike("[A-Z]"), F.translate(text, UPPER, LOWER)).otherwise(text)


def misspelt(run: Column, doc_id: Column, every: int = 31) -> Column:
    """``run`` without one letter in about one of ``every`` cases; document and run decide."""
    draw = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = F.pmod(draw, F.char_length(run)).cast("int")
    shorter = F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.char_length(run)))
    return F.when(F.pmod(draw, F.lit(every)) == 0, shorter).otherwise(run)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: words of at least ``SHORTEST`` letters that occur ``OFTEN`` or more times in all texts.

    Words are the longest runs of Latin letters, lower-cased, with misspellings put in by
    :func:`misspelt`.  Null and empty texts have none; every repeated row counts.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{SHORTEST},}}"), F.lit(0))).alias("run"))
    words = runs.select("doc_id", lower_letters(F.col("run")).alias("run")).select(misspelt(F.col("run"), F.col("doc_id")).alias("word"))
    counts = words.filter(F.char_length("word") >= SHORTEST).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= OFTEN)


def document_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """The spelling variants among the words of all documents, some of them misspelt on purpose."""
    return word_forms(stored(word_counts(corpus_table(spark, tables, "documents")), "vocabulary"))
