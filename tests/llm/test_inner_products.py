"""Exact inner product search against all scores."""

import numpy as np
import pytest

from aguacero.llm import inner_products


def best(ids, vectors, query, k=5):
    scores = vectors @ vectors[query]
    return [(int(ids[j]), int(scores[j])) for j in np.lexsort((ids, -scores)) if ids[j] != ids[query]][:k]


@pytest.mark.parametrize("kind", ["long tail", "equal lengths", "small numbers", "beyond doubles"])
def test_results_equal_all_scores(spark, monkeypatch, kind):
    monkeypatch.setattr(inner_products, "BLOCK_VECTORS", 256)
    monkeypatch.setattr(inner_products, "BLOCK_QUERIES", 16)
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((3000, 20)) * np.linspace(1, 40, 20)
    if kind == "long tail":
        rows *= rng.pareto(2, (3000, 1)) + 1
    elif kind == "equal lengths":
        rows *= 500 / np.linalg.norm(rows, axis=1)[:, None]
    elif kind == "small numbers":
        rows = rng.integers(-1, 2, (3000, 20))
    else:
        rows *= 1e6
    rows = np.floor(rows).astype(np.int64)
    rows[100:1000] = rows[50]
    rows[2000:2010] = 0
    ids = rng.permutation(3000)
    df = spark.createDataFrame([(int(i), r.tolist()) for i, r in zip(ids, rows)], "vec_id long, vector array<long>")
    found: dict[int, list] = {}
    for r in inner_products.largest_products(df, df.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    assert found == {int(ids[q]): best(ids, rows, q) for q in range(3000) if ids[q] % 50 == 0}


def test_embeddings_in_whole_steps(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, -0.001]), (1, [0.0, 0.0]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (50, [0.5, 0.5]), (6, [1.0]), (7, []), (-50, [0.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS score").write.parquet(f"{tmp_path}/embeddings.parquet")
    out = [tuple(r) for r in inner_products.embedding_products(spark, str(tmp_path)).orderBy("query_id", "rank").collect()]
    assert out == [(-50, 1, 0, 0), (-50, 2, 1, 0), (-50, 3, 50, 0), (0, 1, 50, 256 * 128 - 128), (0, 2, -50, 0), (0, 3, 1, 0),
                   (50, 1, 0, 256 * 128 - 128), (50, 2, -50, 0), (50, 3, 1, 0)]


def test_no_vectors_or_no_queries(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, None)], "vec_id long, vector array<long>")
    for vectors, queries in ((df.filter("vec_id > 1"), df), (df, df.filter("vec_id > 1")), (df, df)):
        assert inner_products.largest_products(vectors, queries).count() == 0
