"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from grapheval.llm.neighbours import nearest_vectors


def test_recall_ties_and_odd_rows(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(6, 16))
    vectors = (centres[rnd.integers(0, 6, 1500)] + 0.7 * rnd.normal(size=(1500, 16))).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:160] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(9000, None, "x"), (9020, [0.0] * 16, "x"), (9040, [float("nan")] * 16, "x"), (9060, [1.0] * 15 + [None], "x"), rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string").repartition(6)
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r)
    assert sorted(found) == list(range(0, 1500, 20))
    exact, hits = vectors.astype(float), 0
    for q, best in found.items():
        scores = exact @ exact[q]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        hits += len({r.vec_id for r in best} & set(order))
        assert [r["rank"] for r in best] == list(range(1, 21))
        assert np.allclose([r.score for r in best], scores[[r.vec_id for r in best]], atol=1e-9)
    assert hits / (20 * len(found)) > 0.95
    assert [r.vec_id for r in found[100]] == list(range(101, 121))


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    asks = F.col("vec_id") == 0
    assert [tuple(r) for r in nearest_vectors(table, asks).orderBy("rank").collect()] == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]
    assert nearest_vectors(table.limit(0), asks).collect() == []
    assert nearest_vectors(table.limit(1), asks).collect() == []


def test_recall_where_many_dimensions_matter(spark):
    vectors = np.random.default_rng(5).normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 40 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = sum(len(best & set(np.argsort(-(vectors @ vectors[q]))[1:21])) for q, best in found.items())
    assert hits / (20 * 100) >= 0.9


def test_small_groups_do_not_shorten_the_answer(spark):
    rnd = np.random.default_rng(6)
    near = lambda groups, size: np.repeat(rnd.normal(size=(groups, 16)), size, axis=0) + 0.001 * rnd.normal(size=(groups * size, 16))
    for vectors, rows in ((near(40, 18), 20), (near(2, 6), 11)):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        counts = nearest_vectors(table, F.col("vec_id") % 6 == 0).groupBy("query_id").count().collect()
        assert [r["count"] for r in counts] == [rows] * len(range(0, len(vectors), 6))
