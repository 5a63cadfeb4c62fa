import numpy as np
from pyspark.sql import functions as F

from tallyspark.llm import vector_search


def test_against_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", 300 * 64)
    monkeypatch.setattr(vector_search, "SCORED", 70)
    monkeypatch.setattr(vector_search, "QUERIES", 20)
    draw = np.random.default_rng(5)
    vectors = draw.integers(-3, 4, (1000, 8)).astype(float)
    vectors[::4] = vectors[0]  # one vector on a quarter of the rows: many ties
    vectors[7] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, []), (2002, [1.0, None] * 4), (2003, [float("nan")] * 8), (None, [9.0] * 8), (2004, [1.0, 2.0]), (14, vectors[14].tolist())]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in vector_search.top_k(df, F.col("vec_id") % 7 == 0, k=4).collect()]
    expected = []
    ids = np.array([*range(1000), 14])
    full = np.vstack([vectors, vectors[14]])
    for i in range(0, 1000, 7):
        score = full @ vectors[i]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:4]
        expected += [(i, n, int(ids[j]), score[j]) for n, j in enumerate(order, 1)]
    assert sorted(got) == sorted(expected)
    assert vector_search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_search_stops_early_with_the_same_results(monkeypatch):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(20_000, 3)) ** 3
    own, scored = np.arange(0, 20_000, 1000), []
    keep = vector_search._keep_best
    monkeypatch.setattr(vector_search, "_keep_best", lambda *a: (scored.append(len(a[4])), keep(*a)))
    got = vector_search.threshold_search(own, vectors[own], np.arange(20_000), vectors, 5)
    assert sum(scored) < 10_000
    for q, best in zip(own, got):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        assert [i for _, i in best] == np.argsort(-score, kind="stable")[:5].tolist()
