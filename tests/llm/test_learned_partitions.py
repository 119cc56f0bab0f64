"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quire.llm.learned_partitions import Fit, balanced_parts, learned, nearest, nearest_embeddings, neighbour_graph


def _brute(rows, asked, count=5):
    usable = {}
    for key, vector in rows:
        if vector is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            x = np.array(vector, float) / np.abs(vector).max()
            usable[key] = x / np.sqrt((x**2).sum())
    keys = sorted(usable)
    matrix = np.array([usable[k] for k in keys])
    found = {}
    for query in filter(asked, keys):
        near = (matrix * usable[query]).sum(axis=1)
        found[query] = sorted((-s, k) for s, k in zip(near.tolist(), keys) if k != query)[:count]
    return found


def _result(df):
    found = {}
    for row in df.collect():
        found.setdefault(row.query_id, []).append((row.rank, -row.score, row.vec_id))
    for own in found.values():
        own.sort()
        assert [r for r, _, _ in own] == list(range(1, len(own) + 1))
    return {query: [(s, k) for _, s, k in own] for query, own in found.items()}


def test_small_tables_are_exact(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, got = _brute(rows, lambda k: k % 50 == 0), _result(nearest_embeddings(spark, odd))
    assert {q: [k for _, k in own] for q, own in got.items()} == {q: [k for _, k in own] for q, own in want.items()}
    assert np.allclose([s for q in want for s, _ in got[q]], [s for q in want for s, _ in want[q]], atol=1e-15, rtol=0)


def test_copies_odd_vectors_and_few_rows(spark):
    copies = [(k, [1.0, 2.0]) for k in range(30)]
    other = [(50, [2.0, 4.0]), (51, None), (52, [0.0, 0.0]), (53, [1.0, None]), (54, [float("nan"), 1.0]), (55, [1.0]), (56, [-1e30, 3e30])]
    table = spark.createDataFrame(copies * 2 + other, "vec_id long, embedding array<double>").selectExpr("*", "1 AS node", "2 AS a")
    got = _result(nearest(table, F.col("vec_id") % 10 == 0))
    assert set(got) == {0, 10, 20, 50}
    assert [k for _, k in got[0]] == [1, 2, 3, 4, 5] and [k for _, k in got[20]] == [0, 1, 2, 3, 4]
    assert len(_result(nearest(table.where("vec_id IN (0, 50, 56)"), F.lit(True)))[0]) == 2
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_recall_and_routes_on_clustered_vectors(spark):
    """Made-up vectors in 60 clouds: routes stay short, and nearly all neighbours are found."""
    rng = np.random.default_rng(4)
    cloud = rng.standard_normal((60, 24))
    vectors = cloud[rng.integers(0, 60, 6000)] + 0.35 * rng.standard_normal((6000, 24))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    how = Fit(sample=2048, part_rows=400, steps=200, block_rows=150, block_queries=20)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want, got = _brute(rows, lambda k: k % 50 == 0), _result(nearest(table, F.col("vec_id") % 50 == 0, how=how))
    hits = sum(len({k for _, k in want[q]} & {k for _, k in got[q]}) for q in want)
    assert hits >= 0.95 * 5 * len(want) and all(len(own) == 5 for own in got.values())
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    label = balanced_parts(graph := neighbour_graph(unit[:2048], 10), 16)
    assert set(np.bincount(label)) == {128} and (label[graph] == label[:, None]).mean() > 0.8
    router, mass = learned(unit[:2048], 16, how)
    ranked = np.sort(router.probabilities(unit), axis=1)[:, ::-1]
    assert (np.cumsum(ranked, axis=1) - ranked <= mass).sum(axis=1).mean() < 6
