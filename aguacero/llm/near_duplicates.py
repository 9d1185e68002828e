"""Near-duplicate texts by ProbMinHash, banding and exact verification.

A text is the set of its five-word shingles.  Every shingle is the source of a Poisson
process whose arrivals fall into random signature slots; a slot keeps the shingle that
arrives first.  Two texts agree in a slot with their probability Jaccard similarity.  Repeated
shingles weigh slightly more, so little that pairs whose texts repeat unequally are still found.
Arrivals later than everything kept so far can change nothing, so most shingles stop after
one draw.  Texts that agree in a whole band of slots are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from aguacero.llm.components import connected_components
from aguacero.llm.storage import corpus_table, small_side, stored
from aguacero.llm.words import spaced

WIDTH = 5
SIMILARITY = 0.8
#: Weight that repeats add to a shingle at most.  It lowers the chance to agree in a slot by no more than this part.
REPEATS = 0.1
#: A pair of similarity 0.8 agrees in one of 16 bands of 4 slots with probability 0.9998, or 0.994 with the most unequal weights.
BANDS, ROWS = 16, 4
#: Texts of a bucket that all its texts are compared with first.
LEADERS = 4
#: Texts on either side of a block of comparisons in buckets that need all of them.
BLOCK_TEXTS = 512
#: Words handled at once inside a task.
BLOCK_WORDS = 1 << 20


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def shingles(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of consecutive texts: text index, shingle hash and number of occurrences.

    A text of fewer than ``WIDTH`` words is one shingle; one without words has none.
    """
    text = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words))
    first = left == lengths[text]
    at = np.flatnonzero((left >= WIDTH) | first)
    hashes = np.zeros(len(at), np.uint64)
    for k in range(WIDTH):
        word = words[np.minimum(at + k, len(words) - 1)]
        hashes = _mix(hashes + np.where(left[at] > k, word, np.uint64(0)), k + 1)
    text = text[at]
    _, index, counts = np.unique(hashes ^ _mix(text.astype(np.uint64), 99), return_index=True, return_counts=True)
    return text[index], hashes[index], counts


def prob_minhash(text: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """Signatures, one row of element hashes per text; rows of texts without elements are 0."""
    earliest = np.full(texts * slots, np.inf)
    winner = np.zeros(texts * slots, np.uint64)
    time, draw = np.zeros(len(elements)), 0
    while len(elements):
        draw += 1
        random = _mix(elements, 2 * draw)
        time = time - np.log(((random >> np.uint64(11)) + 0.5) / (1 << 53)) / weights
        slot = text * slots + (_mix(elements, 2 * draw + 1) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        winner[slot[won]] = elements[won]
        alive = time < earliest.reshape(texts, slots).max(axis=1)[text]
        text, elements, weights, time = text[alive], elements[alive], weights[alive], time[alive]
    return winner.reshape(texts, slots)


def band_hashes(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``BANDS`` hashes per text."""
    text, elements, counts = shingles(words, lengths)
    signature = prob_minhash(text, elements, 1 + REPEATS * (1 - 1 / counts), len(lengths), BANDS * ROWS)
    hashes = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lengths), 1))
    for row in range(ROWS):
        hashes = _mix(hashes + signature[:, row::ROWS], row + 1)
    return hashes


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of about ``BLOCK_WORDS`` words, with their words end to end and the words per text."""
    for batch in batches:
        lengths = batch.column("words").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // BLOCK_WORDS
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(lengths)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                part = batch.slice(start, end - start)
                words = part.column("words").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                yield part, words, lengths[start:end].astype(np.int64)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values.view(np.int64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, words, lengths in _blocks(batches):
        bands = band_hashes(words, lengths) if len(words) else np.zeros((len(lengths), BANDS), np.uint64)
        used = np.where(lengths > 0, BANDS, 0)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("text_hash"), part.column("digest"), _lists(bands[lengths > 0].ravel(), used)],
            ["doc_id", "text_hash", "digest", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, words, lengths in _blocks(batches):
        text, elements, _ = shingles(words, lengths)
        order = np.argsort(text, kind="stable")
        yield pa.RecordBatch.from_arrays(
            [part.column("digest"), _lists(elements[order], np.bincount(text, minlength=len(lengths)))], ["digest", "shingles"])


def _worded(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, words, digest``; texts with the same lower-case words share a digest.

    In scripts without blanks every character is a word.
    """
    words = F.array_remove(F.split(spaced(F.lower("text")), r"\s+"), "")
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         F.transform(words, lambda word: F.xxhash64(word)).alias("words"))
    return hashed.withColumn("digest", F.when(F.col("words").isNotNull(), F.xxhash64("words")))


def _pairs(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose shingle sets have a Jaccard similarity of ``SIMILARITY`` or more."""
    one = sets.select(F.col("digest").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("digest").alias("b"), F.col("shingles").alias("y"))
    small, large = F.least(F.size("x"), F.size("y")), F.greatest(F.size("x"), F.size("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.filter("a != b").distinct().join(one, "a").join(two, "b").filter(small >= SIMILARITY * large)
            .filter(common >= SIMILARITY * (F.size("x") + F.size("y") - common)).select("a", "b"))


def bucket_members(signed: DataFrame) -> DataFrame:
    """``band, digest, centre`` for texts that share a band with another one.

    ``centre`` adds up the sizes of a text's buckets: the text that the copies of a group
    stem from shares more bands with them than they do with each other.
    """
    members = signed.select("digest", F.explode("bands").alias("band"))
    buckets = stored(members.groupBy("band").agg(F.min("digest").alias("low"), F.max("digest").alias("high"), F.count(F.lit(1)).alias("n"))
                     .filter("low < high").select("band", "n"), "buckets")
    members = stored(members.join(small_side(buckets), "band").distinct(), "bucket_members")
    centres = stored(members.groupBy("digest").agg(F.sum("n").alias("centre")), "bucket_centres")
    return members.drop("n").join(small_side(centres), "digest")


def _compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Similar pairs between two blocks of texts (or within one) that are in different components."""
    side = table["block"].to_numpy()
    sets = table["shingles"].combine_chunks()
    lengths, flat = sets.value_lengths().to_numpy(zero_copy_only=False), np.unique(sets.flatten(), return_inverse=True)[1]
    ends = np.cumsum(lengths)
    component, digest = table["component"].to_numpy(), table["digest"].to_numpy()
    found, present = [], np.zeros(flat.max(initial=0) + 1, bool)
    for i in np.flatnonzero(side == key[1].as_py()):
        mine = flat[ends[i] - lengths[i]:ends[i]]
        present[mine] = True
        common = np.add.reduceat(present[flat], ends - lengths)
        present[mine] = False
        alike = common >= SIMILARITY * (lengths + lengths[i] - common)
        found += [(digest[i], digest[j]) for j in np.flatnonzero(alike & (component != component[i]) & (side == key[2].as_py()))]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def rare_buckets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``band, digest, component``: texts that share one of their rarest shingles and are in different components.

    Two sets of similarity ``SIMILARITY`` have a shingle in common among the rarest fifth of either (and one more), so
    no similar pair is lost.  Pages filled in from one template have their common text left out that way, and
    meet only where they share what sets them apart.  Shingles held by exactly the same texts give one bucket.
    """
    held = sets.join(members.select("digest", "component").distinct(), "digest").select("digest", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    # most shingles are in one text only: they are its rarest, and can be left out once they are counted
    common = stored(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).filter("n > 1"), "common_shingles")
    of_text = Window.partitionBy("digest")
    own = F.col("size") - F.count(F.lit(1)).over(of_text)
    place = own + F.row_number().over(of_text.orderBy("n", "shingle"))
    rarest = held.join(common, "shingle").withColumn("place", place).filter(F.col("place") <= F.col("size") - F.ceil(SIMILARITY * F.col("size") - 1e-9) + 1)
    shared = stored(rarest.filter("low < high").select("shingle", "digest", "component"), "shared_rare_shingles")
    buckets = shared.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("digest").cast("decimal(38,0)")).alias("of"), F.min("component").alias("low"), F.max("component").alias("high"))
    once = buckets.filter("low < high").groupBy("n", "of").agg(F.min("shingle").alias("shingle")).select("shingle")
    return shared.join(once, "shingle").withColumnRenamed("shingle", "band")


def _compared_in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Similar pairs across the components in each bucket, every pair compared."""
    buckets = members.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).cast("int").alias("blocks"))
    placed = members.join(buckets, "band").join(sets, "digest").withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keyed = met.select("band", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                       "digest", "component", "block", "shingles")
    return keyed.groupBy("band", "one", "two").applyInArrow(_compare, "a long, b long").distinct()


def similar_texts(signed: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, component`` over the digests that have a similar partner.

    In a bucket (texts equal in one band) all texts are first compared with its most central
    ones, which joins nearly every group at the cost of a few pairs per text.  Where the other
    texts of a bucket are still in different components, they are compared inside one task if they
    fit into a block; those of larger buckets meet where they share a rare shingle.  Either way no
    candidate link between components is lost.
    """
    members = stored(bucket_members(signed), "centred_members")
    wanted = small_side(stored(members.select("digest").distinct(), "bucket_digests"))
    sets = stored(_worded(docs).select("digest", "words").join(wanted, "digest", "left_semi").dropDuplicates(["digest"])
                  .mapInArrow(_sets, "digest long, shingles array<long>"), "shingle_sets")
    order = Window.partitionBy("band").orderBy(F.desc("centre"), "digest")
    leaders = stored(members.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= LEADERS)
                     .select("band", F.col("digest").alias("leader")), "bucket_leaders")
    pairs = members.join(leaders, "band").select(*_pairs(F.col("leader"), F.col("digest")))
    links = stored(_verified(pairs, sets), "similar_pairs")
    groups = stored(connected_components(links), "similar_groups")

    rest = members.join(leaders.withColumnRenamed("leader", "digest"), ["band", "digest"], "left_anti").join(
        groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    mixed = rest.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")).filter("low < high")
    rest = stored(rest.select("band", "digest", "component").join(mixed.select("band", "n"), "band"), "mixed_buckets")
    buckets, large = rest.filter(F.col("n") <= BLOCK_TEXTS).drop("n"), rest.filter(F.col("n") > BLOCK_TEXTS)
    if not large.isEmpty():
        buckets = buckets.unionByName(stored(rare_buckets(large, sets), "rare_buckets"))
    more = stored(_compared_in_blocks(buckets, sets), "more_similar_pairs")
    return groups if more.isEmpty() else stored(connected_components(links.union(more)), "similar_groups")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, class_id, class_hash, class_size`` for every row of ``docs``.

    A class is all texts linked by a similarity of ``SIMILARITY`` or more, directly or over
    others; its name is its smallest ``doc_id`` (``class_hash``: that row's text).  Texts
    equal but for case and white space are copies, texts without any word among them; a
    null text is a class of its own.
    """
    signed = stored(_worded(docs).mapInArrow(
        _sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, digest long, bands array<long>"),
        "signatures")
    groups = similar_texts(signed, docs)
    rows = signed.select("doc_id", "text_hash", "digest").join(
        groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    rows = stored(rows.select("doc_id", "text_hash", "component", key.alias("key")), "grouped_documents")
    firsts = rows.filter("component is not null").groupBy("component").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
    return rows.join(firsts, "component", "left").select(
        "doc_id", "text_hash", F.coalesce("first.doc_id", "doc_id").alias("class_id"),
        F.coalesce("first.text_hash", "text_hash").alias("class_hash"), F.coalesce("n", F.lit(1)).alias("class_size"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of every duplicate class, that with the smallest ``doc_id``, unchanged.

    Repeated rows count as copies; rows with a null text all stay.
    """
    classes = stored(duplicate_classes(docs), "duplicate_classes")
    same = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_hash") == F.col("class_hash"))
    named = [F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")]
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"))
    on = F.col("row_id").eqNullSafe(F.col("found_id")) & (F.col("row_hash") == F.col("found_hash"))
    copies = stored(classes.filter(~same).select(*named).distinct(), "duplicate_rows")
    kept = rows.join(small_side(copies), on, "left_anti")
    repeated = stored(classes.filter(same & (F.col("class_size") > 1)).groupBy(*named).agg(F.count(F.lit(1)).alias("n"))
                      .filter("n > 1").drop("n"), "repeated_rows")
    if not repeated.isEmpty():
        again = small_side(repeated)
        kept = kept.join(again, on, "left_anti").unionByName(
            kept.join(again, on, "left_semi").dropDuplicates(["row_id", "row_hash"]))
    return kept.select("row.*")


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The duplicate class of every document, named by its smallest ``doc_id``."""
    return duplicate_classes(corpus_table(spark, tables, "documents")).select("doc_id", "class_id", "class_size")
