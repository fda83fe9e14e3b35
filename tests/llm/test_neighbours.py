"""Nearest neighbours against all products."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from lakedock.llm.neighbours import Forest, nearest, nearest_embeddings
from lakedock.session import table_path


def everything(rows, queries, k=20):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for q in queries:
        scores = (x * x[ids == q][0]).sum(axis=1)
        out[q] = sorted((-s, i) for s, i in zip(scores, ids) if i != q)[:k]
    return out


def test_recall(spark, data_root):
    base_dir = os.path.join(data_root, "sf0.1")
    rows = [tuple(r) for r in spark.read.parquet(table_path(base_dir, "embeddings")).select("vec_id", "embedding").collect()]
    best = everything(rows, [i for i, _ in rows if i % 20 == 0])
    got = nearest_embeddings(spark, base_dir).collect()
    found = {(r.query_id, r.vec_id): r.score for r in got}
    wanted = {(q, i): -s for q, own in best.items() for s, i in own}
    assert len(found) == len(got) == len(wanted) and np.mean([p in found for p in wanted]) >= 0.93
    assert all(np.isclose(found[p], wanted[p], rtol=0, atol=1e-12) for p in wanted if p in found)


def test_recall_among_near_copies():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(8000, 64))
    at = 0
    for size in [12, 13, 15, 17, 20] * 20:
        vectors[at:at + size] = vectors[at] + rng.normal(size=(size, 64)) * 1e-3
        at += size
    queries = vectors[:at:7]
    rows, _ = Forest(vectors, trees=80, symbols=3).search(queries, 21, 1000)
    best = np.argsort(-(queries @ vectors.T), axis=1)[:, :21]
    assert (rows >= 0).all() and np.mean([np.isin(b, r).mean() for b, r in zip(best, rows)]) >= 0.93


def test_recall_with_vectors_of_many_lengths():
    rng = np.random.default_rng(1)
    for spread in (0.3, 1.0):
        vectors = rng.normal(size=(8000, 64)) * rng.lognormal(0, spread, (8000, 1))
        rows, _ = Forest(vectors, trees=80, symbols=3).search(vectors[::40], 21, 1000)
        best = np.argsort(-(vectors[::40] @ vectors.T), axis=1)[:, :21]
        assert np.mean([np.isin(b, r).mean() for b, r in zip(best, rows)]) >= 0.93


def test_vectors_of_different_widths_are_not_compared(spark):
    rows = [(i, [1.0 + i] * (2 + i % 3)) for i in range(12)] + [(12, [1.0] * 7)]
    got = nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.lit(True)).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(a, b) for a in range(12) for b in range(12) if a != b and a % 3 == b % 3}
    assert all(r.score == (1 + r.query_id) * (1 + r.vec_id) * (2 + r.vec_id % 3) for r in got)


def test_copies_odd_vectors_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(60, [3.0, 0.5]), (61, None), (62, [0.0, 0.0]), (63, [1.0, None]), (64, [nan, 1.0]), (65, [inf, 1.0]), (80, [-1.0, 0.0])]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<float>, rank int")
    got = nearest(frame, F.col("vec_id") % 20 == 0, shard_rows=2).orderBy("query_id", "rank").collect()
    best = everything([r for r in rows if r[0] <= 60 or r[0] == 80], [0, 20, 40, 60, 80])
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(q, i, -s) for q, own in best.items() for s, i in own]
    few = nearest(frame.where("vec_id >= 59"), F.col("vec_id") == 60).collect()
    assert [(r.rank, r.vec_id) for r in few] == [(1, 59), (2, 80)]
    assert nearest(frame.limit(0), F.lit(True)).collect() == []
