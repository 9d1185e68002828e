"""Exact search for the largest inner products of integer vectors.

Vectors are taken from the longest to the shortest, in blocks.  No inner product exceeds the product of both
lengths, so a query is done once its k-th best score is above what the next block can reach.
Inside a block, vectors are rotated so that the first coordinates hold most of their length (by the singular
vectors of a sample).  Sums over the first coordinates plus the product of the remaining lengths bound a
score from above; only pairs that can still enter the best are scored in full, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aguacero.llm.storage import corpus_table, stored
from aguacero.operators.ordinal import dense_ordinal

NEAREST = 5
#: Vectors that the rotation is fitted on; it affects speed alone, never a result.
SAMPLE = 20_000
#: Vectors and queries that one task compares, and vectors compared at once.
BLOCK_VECTORS, BLOCK_QUERIES, STRIP = 16_384, 2048, 1024
#: Blocks in the first round of the search; each later round has so many times as many as the one before.
GROWTH = 8
#: Coordinates added to the partial sums at a time, and the allowance for rounding errors in bounds.
SLICE, SLACK = 16, 1e-9
#: Squared lengths up to which sums of doubles are exact, and over which scores would not fit a long.
EXACT, LARGEST = 2.0 ** 53, 2.0 ** 62


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Components times ``steps``, rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def rotation(sample: np.ndarray) -> np.ndarray:
    """Right singular vectors, the direction with the most length first."""
    return np.linalg.svd(sample.T @ sample, hermitian=True)[0]


def best_of(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Flags of up to ``k`` largest allowed scores in each row; of equal ones the first."""
    least = np.iinfo(np.int64).min
    scores = np.where(allowed, scores, least)
    last = np.partition(scores, max(scores.shape[1] - k, 0), axis=1)[:, max(scores.shape[1] - k, 0)][:, None]
    above, ties = scores > last, allowed & (scores == last)
    return above | (ties & (ties.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)))


class Queries:
    """Queries of one task with the best candidates found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.vectors, self.turned, self.k = ids, vectors, vectors @ turn, k
        self.rest, self.least = remaining(self.turned), least.astype(float)
        self.row, self.found, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def compare(self, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray) -> None:
        """Take in one strip of candidates, sorted by id."""
        turned = vectors @ turn
        rest = remaining(turned)
        allowance = SLACK * rest[:, 0].max() * self.rest[:, 0]
        rows = np.nonzero(self.rest[:, 0] * rest[:, 0].max() + allowance >= self.least)[0]
        columns, sums = np.arange(len(ids)), np.zeros((len(rows), len(ids)))
        for start in range(0, turned.shape[1], SLICE):
            end = min(start + SLICE, turned.shape[1])
            sums += self.turned[rows, start:end] @ turned[columns, start:end].T
            open_pairs = sums + self.rest[rows, end, None] * rest[None, columns, end] >= (self.least - allowance)[rows, None]
            some_row, some_column = open_pairs.any(axis=1), open_pairs.any(axis=0)
            rows, columns, sums = rows[some_row], columns[some_column], sums[np.ix_(some_row, some_column)]
        if not sums.size:
            return
        exact = np.float64 if self.rest[rows, 0].max() * rest[columns, 0].max() < EXACT else np.int64
        scores = (self.vectors[rows].astype(exact) @ vectors[columns].astype(exact).T).astype(np.int64)
        row, column = np.nonzero(best_of(scores, self.ids[rows, None] != ids[None, columns], self.k))
        self._keep(rows[row], ids[columns[column]], scores[row, column])

    def _keep(self, row: np.ndarray, found: np.ndarray, scores: np.ndarray) -> None:
        row, found, scores = (np.concatenate(pair) for pair in ((self.row, row), (self.found, found), (self.scores, scores)))
        order = np.lexsort((found, -scores, row))
        row, found, scores = row[order], found[order], scores[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        full = place == self.k - 1
        self.least[row[full]] = np.maximum(self.least[row[full]], scores[full])
        self.row, self.found, self.scores = (values[place < self.k] for values in (row, found, scores))


def remaining(turned: np.ndarray) -> np.ndarray:
    """Length of each row from every coordinate on; the last column is zero."""
    squares = np.zeros((len(turned), turned.shape[1] + 1))
    squares[:, :-1] = np.cumsum(turned[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(squares)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(turn: np.ndarray, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(asked: pa.Table, vectors: pa.Table) -> pa.Table:
        if not (asked.num_rows and vectors.num_rows):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        vectors = vectors.sort_by([("place", "ascending")])
        queries = Queries(asked["query_id"].to_numpy(), _matrix(asked["vector"]), turn, asked["least"].to_numpy(), k)
        for start in range(0, vectors.num_rows, STRIP):
            strip = vectors.slice(start, STRIP).sort_by([("vec_id", "ascending")])
            queries.compare(strip["vec_id"].to_numpy(), _matrix(strip["vector"]), turn)
        return pa.table({"query_id": queries.ids[queries.row], "vec_id": queries.found, "score": queries.scores})
    return search


def _router(reach: np.ndarray, first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeats each query for the blocks whose longest vector, ``reach``, can still give it a better score."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least, length = (batch.column(name).to_numpy(zero_copy_only=False).astype(float) for name in ("least", "length"))
            for block, longest in enumerate(reach, first):
                wanted = batch.filter(pa.array(length * longest * (1 + SLACK) >= least))
                if not wanted.num_rows:
                    break
                yield pa.RecordBatch.from_arrays([*wanted.columns, pa.array(np.full(wanted.num_rows, block, np.int32))], [*batch.schema.names, "block"])
    return route


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query, ties to the smaller id.

    Both inputs hold ``vec_id`` and ``vector``, an array of longs.  Null vectors take no part, nor do those of a
    length other than the most common one, or so long that scores would not fit a long.  Zero vectors
    do.  A row is no candidate of the query with its own id; with fewer than ``k`` others, all are returned.
    """
    spark = vectors.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size = vectors.agg(F.mode(F.size("vector"), True)).first()[0]
    fitting = lambda df: (df.filter("vector IS NOT NULL").filter(F.size("vector") == F.lit(size))
                          .select(F.col("vec_id").cast("long"), "vector", F.sqrt(square).alias("length")).filter(F.col("length") ** 2 < LARGEST))
    if not size or size < 1:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # of equal vectors only the first few ids can be among anyone's best
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = fitting(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    placed = stored(dense_ordinal(distinct, [F.desc("length"), F.asc("vec_id")], "place")
                    .withColumn("block", F.floor(F.col("place") / BLOCK_VECTORS).cast("int")), "vectors_by_length")
    count = placed.count()
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(min(1, SAMPLE / max(count, 1)) * (1 << 30))
    sample = placed.filter(part).select("vector").limit(2 * SAMPLE).toArrow()["vector"]
    turn = rotation(_matrix(sample).astype(float)) if len(sample) else np.eye(size)
    reach = np.array([r.reach for r in placed.groupBy("block").agg(F.max("length").alias("reach")).orderBy("block").collect()])

    asked = stored(fitting(queries).withColumnRenamed("vec_id", "query_id"), "queries")
    blocks_of_queries = -(-asked.count() // BLOCK_QUERIES) or 1
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(blocks_of_queries)).cast("int"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.createDataFrame([], "query_id long, vec_id long, score long, rank int")
    first, width = 0, 1
    while first < len(reach):
        last = min(first + width, len(reach))
        full = found.filter(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
        open_queries = asked.join(full, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(-(1 << 63))))
        routed = open_queries.mapInArrow(_router(reach[first:last], first), "query_id long, vector array<long>, length double, query_block int, least long, block int")
        strips = placed.filter(F.col("block").between(first, last - 1)).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(blocks_of_queries - 1))))
        keys = ["block", "query_block"]
        new = routed.groupBy(*keys).cogroup(strips.groupBy(*keys)).applyInArrow(_search(turn, k), "query_id long, vec_id long, score long")
        found = stored(found.drop("rank").unionByName(new).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k), "best_products")
        first, width = last, width * GROWTH
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, tables: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in steps of 1/256, among all."""
    vectors = corpus_table(spark, tables, "embeddings").select("vec_id", whole_steps(F.col("embedding")).alias("vector"))
    return largest_products(vectors, vectors.filter("vec_id % 50 = 0"))
