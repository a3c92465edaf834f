from __future__ import annotations

import math

import numpy as np
from larkspur.llm.neighbours import balanced_parts, embedding_neighbours, nearest, neighbour_graph
from pyspark.sql import functions as F


def brute_force(rows, queries, k=10):
    rows = [(i, np.array(x, "float64")) for i, x in rows
            if x and all(v is not None and math.isfinite(v) for v in x) and any(x)]
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for i, q in rows:
        if queries(i):
            far = np.sqrt(((x - q) ** 2).sum(1))
            out[i] = sorted({(d, int(j)) for d, j in zip(far, ids) if j != i})[:k]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_embeddings(spark, mid_dir):
    path = mid_dir.replace("sf0.01", "sf0.1")
    table = spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()
    want, got = brute_force(table, lambda i: i % 100 == 0), found(embedding_neighbours(spark, path))
    assert want.keys() == got.keys()
    hits = sum(len({i for _, i in want[q]} & {i for _, i in got[q]}) for q in want)
    assert hits >= 0.93 * sum(map(len, want.values()))


def test_small_table_with_odd_vectors_is_exact(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]),
            (6, [None, 1.0]), (7, [2.0, 0.0]), (8, [0.0, 1.0]), (0, [1.0, 0.0]), (9, [])]
    rows += [(i, [1.0, 0.0]) for i in range(20, 60)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, part string")
    assert found(nearest(df, F.col("vec_id") % 4 == 0)) == brute_force(rows, lambda i: i % 4 == 0)
    assert nearest(df.limit(0), F.col("vec_id") % 4 == 0).count() == 0


def test_parts_are_balanced_and_follow_the_graph():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(8, 16))[rng.integers(0, 8, 2000)] * 4 + rng.normal(size=(2000, 16))
    graph = neighbour_graph(x)
    part = balanced_parts(x, graph, 8)
    assert np.bincount(part).max() <= 1.1 * 2000 / 8 + 1
    assert (part[graph] == part[:, None]).mean() > 0.7
