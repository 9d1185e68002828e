"""Approximate nearest neighbours by inner product, over a hierarchical k-means tree.

The tree is fitted on a bounded sample; then every vector is put into a leaf.  A query walks
the tree best bin first: a priority queue holds the nodes seen so far, by the largest inner
product their vectors can be expected to reach, and the best is opened next.  How many
leaves a query visits is widened on sample queries until their recall is high enough.
Leaves are searched exactly, in double precision, by matrix products.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aguacero.llm.storage import corpus_table, stored

NEAREST = 20
#: Vectors that the tree is fitted on, and sample queries that set the number of visits.
SAMPLE, CALIBRATION = 20_000, 200
RECALL = 0.97
BRANCHES, LEAF = 8, 1000
#: Vectors and queries that one task compares at once.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 2048


class Tree(NamedTuple):
    """Nodes from the root on; ``children`` is empty for leaves, which ``leaf`` numbers."""
    centres: np.ndarray
    radii: np.ndarray
    children: list[list[int]]
    leaf: list[int]


def _cluster(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = rows[rng.choice(len(rows), k, replace=False)]
    for _ in range(10):
        of = (rows @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        centres = np.stack([rows[of == j].mean(axis=0) if (of == j).any() else centres[j] for j in range(k)])
    return (rows @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)


def fit_tree(sample: np.ndarray, leaves: int, seed: int = 3) -> Tree:
    """Split the largest group of the sample by k-means until there are about ``leaves`` groups."""
    rng = np.random.default_rng(seed)
    groups, children, heap = [np.arange(len(sample))], [[]], [(-len(sample), 0)]
    while len(heap) < leaves and heap[0][0] <= -2:
        _, node = heapq.heappop(heap)
        rows = groups[node]
        of = _cluster(sample[rows], min(BRANCHES, leaves - len(heap), len(rows)), rng)
        parts = [rows[of == j] for j in np.unique(of)]
        if len(parts) == 1:
            heapq.heappush(heap, (0, node))
            continue
        for part in parts:
            children[node].append(len(groups))
            heapq.heappush(heap, (-len(part), len(groups)))
            groups.append(part)
            children.append([])
    centres = np.stack([sample[g].mean(axis=0) for g in groups])
    radii = np.array([np.sqrt(((sample[g] - c) ** 2).sum(axis=1).mean()) for g, c in zip(groups, centres)])
    numbers = iter(range(len(groups)))
    return Tree(centres, radii, children, [-1 if c else next(numbers) for c in children])


def leaf_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector reaches by going to the nearest centre at every node."""
    out, open_nodes = np.zeros(len(vectors), np.int32), [(0, np.arange(len(vectors)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        if not tree.children[node]:
            out[rows] = tree.leaf[node]
            continue
        centres = tree.centres[tree.children[node]]
        of = (vectors[rows] @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        open_nodes += [(child, rows[of == j]) for j, child in enumerate(tree.children[node]) if (of == j).any()]
    return out


def best_bins(tree: Tree, query: np.ndarray) -> Iterator[int]:
    """Leaves in the order in which a query visits them."""
    reach = tree.centres @ query + tree.radii * np.sqrt(query @ query)
    queue = [(-reach[0], 0)]
    while queue:
        _, node = heapq.heappop(queue)
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(queue, (-reach[child], child))
        else:
            yield tree.leaf[node]


def visits_needed(tree: Tree, sample: np.ndarray, recall: float = RECALL) -> int:
    """Leaves to visit so that sample queries find this share of their true neighbours in the sample."""
    leaves, needed = leaf_of(tree, sample), []
    for i in range(min(CALIBRATION, len(sample))):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        place = {leaf: n + 1 for n, leaf in enumerate(best_bins(tree, sample[i]))}
        needed += [place[leaf] for leaf in leaves[np.argsort(-scores)[:NEAREST]]]
    return int(np.quantile(needed, recall, method="higher"))


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _placer(tree: Tree) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf_of(tree, _matrix(batch.column("vector"))))],
                                                 ["vec_id", "vector", "leaf"])
    return place


def _router(tree: Tree, visits: int, region: list[int], sizes: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, regions, leaves = [], [], []
            for i, query in enumerate(_matrix(batch.column("vector")) if batch.num_rows else ()):
                by_region: dict[int, list[int]] = {}
                seen = 0
                for n, leaf in enumerate(best_bins(tree, query)):
                    if n >= visits and seen > NEAREST:
                        break
                    seen += sizes[leaf]
                    by_region.setdefault(region[leaf], []).append(leaf)
                rows += [i] * len(by_region)
                regions += by_region
                leaves += by_region.values()
            taken = batch.take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(regions, pa.int32()), pa.array(leaves, pa.list_(pa.int32()))],
                                             ["query_id", "vector", "region", "leaves"])
    return route


def nearest_in(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, vector id and score of each query's nearest; ties at the end are all kept.

    Candidates are picked by a matrix product and scored again one by one, since its sums
    may differ in the last bits for equal vectors.
    """
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    k = min(NEAREST, len(ids))
    least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
    row, column = np.nonzero((scores >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & np.isfinite(scores))
    return row, ids[column], (queries[row] * vectors[column]).sum(axis=1)


def _search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if queries.num_rows and vectors.num_rows:
        query_ids, ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
        asked, rows, leaf = _matrix(queries["vector"]), _matrix(vectors["vector"]), vectors["leaf"].to_numpy()
        wanted = queries["leaves"].combine_chunks()
        by = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False))
        into = wanted.flatten().to_numpy(zero_copy_only=False)
        for one in np.intersect1d(leaf, into):
            who, where = by[into == one], leaf == one
            row, vec, score = nearest_in(query_ids[who], asked[who], ids[where], rows[where])
            found.append((query_ids[who][row], vec, score))
    query, vec, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return pa.table({"query_id": query[place < NEAREST], "vec_id": vec[place < NEAREST], "score": score[place < NEAREST]})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``NEAREST`` vectors with the largest inner product, ties to the smaller id.

    Both inputs hold ``vec_id`` and ``vector``.  Rows that are not ``usable``, or whose length is
    not the most common one, take no part.  A row is no neighbour of the query with its own id.
    """
    spark = vectors.sparkSession
    good = vectors.filter(usable(F.col("vector")))
    length = good.agg(F.mode(F.size("vector"), True)).first()[0]
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = F.size("vector") == length
    # of equal vectors only the first few ids can be among anyone's nearest
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stored(good.filter(same).select(F.col("vec_id").cast("long"), "vector").withColumn("copy", F.row_number().over(copies))
                      .filter(F.col("copy") <= NEAREST + 1).drop("copy"), "vectors")
    count = distinct.count()
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1, 1.1 * SAMPLE / count) * (1 << 30))
    sample = _matrix(distinct.filter(part).select("vector").limit(SAMPLE).toArrow()["vector"]) if count else np.zeros((0, length))
    sample = sample if len(sample) else _matrix(distinct.select("vector").limit(SAMPLE).toArrow()["vector"])
    tree = fit_tree(sample, max(1, min(count // LEAF, len(sample) // NEAREST)))
    visits = visits_needed(tree, sample)

    placed = stored(distinct.mapInArrow(_placer(tree), f"vec_id long, vector {distinct.schema['vector'].dataType.simpleString()}, leaf int"),
                    "placed_vectors")
    counts = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}
    sizes = [counts.get(leaf, 0) for leaf in range(max(tree.leaf) + 1)]
    # neighbouring leaves share a region of about one block; a larger leaf is one cut into blocks
    region = [int(before // BLOCK_VECTORS) for before in np.cumsum([0, *sizes[:-1]])]
    blocks = np.ceil(np.bincount(region, sizes) / BLOCK_VECTORS).astype(int).clip(1).tolist()
    routed = stored(queries.filter(usable(F.col("vector")) & same).select(F.col("vec_id").cast("long"), "vector").mapInArrow(
        _router(tree, visits, region, sizes), f"query_id long, vector {queries.schema['vector'].dataType.simpleString()}, region int, leaves array<int>"),
        "routed_queries")
    asked = {r.region: -(-r["count"] // BLOCK_QUERIES) for r in routed.groupBy("region").count().collect()}

    at = lambda values, index: F.element_at(F.array(*map(F.lit, values)), index + 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    n_blocks, n_asked = at(blocks, F.col("region")), at([asked.get(r, 1) for r in range(len(blocks))], F.col("region"))
    left = routed.withColumn("query_block", F.pmod(F.xxhash64("query_id"), n_asked).cast("int")).withColumn("block", every(n_blocks))
    right = (placed.withColumn("region", at(region, F.col("leaf"))).withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int"))
             .withColumn("query_block", every(n_asked)))
    keys = ["region", "block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = corpus_table(spark, tables, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
