"""Approximate neighbours against a full search."""

import numpy as np
from pyspark.sql import functions as F

from ludoteca.llm import posting_lists
from ludoteca.llm.posting_lists import CentroidGraph, balanced_centroids, near_vectors, squared_distances


def vectors(spark, rows, step=4):
    frame = spark.createDataFrame([(k, v) for k, v in rows], "vec_id long, embedding array<double>")
    return frame.withColumn("id", F.lit("clashes")).withColumn("list", F.lit(1))


def exact(points, ids, query, k):
    distance = np.sqrt(((points - points[query]) ** 2).sum(1))
    order = [at for at in np.lexsort((ids, distance)) if at != query][:k]
    return [(int(ids[at]), float(distance[at])) for at in order]


def test_most_true_neighbours_are_found_and_exactly_measured(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "BLOCK", 50)  # so that lists are dealt into blocks
    random = np.random.default_rng(3)
    points = random.normal(size=(1500, 12)) + 4 * random.normal(size=(1, 12)) * random.integers(0, 5, (1500, 1))
    points[:200] = points[0]  # many equal vectors share one list
    ids = random.permutation(1500)
    found = near_vectors(vectors(spark, zip(ids.tolist(), points.tolist())), F.col("vec_id") % 20 == 0, k=10).collect()
    by_query = {}
    for row in sorted(found, key=lambda row: (row.query_id, row.rank)):
        by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
    hits = 0
    for query in np.flatnonzero(ids % 20 == 0):
        got, want = by_query[ids[query]], exact(points, ids, query, 10)
        true = dict(exact(points, ids, query, 1500))
        assert len(got) == 10 and all(true[vec] == score for vec, score in got)
        assert got == sorted(got, key=lambda pair: (pair[1], pair[0]))
        hits += len({vec for vec, _ in got} & {vec for vec, _ in want})
    assert hits / (10 * len(by_query)) >= 0.9


def test_graph_finds_the_centroids_within_the_ratio():
    random = np.random.default_rng(1)
    points = random.normal(size=(4000, 8))
    graph = CentroidGraph(balanced_centroids(points, 10))
    apart = np.sqrt(squared_distances(points[:100], graph.centroids))
    found = wanted = 0
    for row, (lists, _) in zip(apart, graph.within(points[:100], 1.5)):
        inside = set(np.flatnonzero(row <= 1.5 * row.min()))
        assert set(lists) <= inside
        found, wanted = found + len(lists), wanted + len(inside)
    assert found >= 0.97 * wanted


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, []), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [0.0, 0.0]), (6, [float("inf"), 0.0]),
            (7, [1.0, 1.0]), (8, [1.0]), (8, [1.0]), (9, [1.0, -1.0]), (None, [1.0, 0.0])]
    got = [tuple(row) for row in near_vectors(vectors(spark, rows), F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 8, 0.0), (0, 2, 7, 1.0), (0, 3, 9, 1.0)]
    assert near_vectors(vectors(spark, rows[1:3]), F.lit(True)).collect() == []
    assert near_vectors(vectors(spark, rows[:1]), F.lit(True)).collect() == []
    assert near_vectors(vectors(spark, rows), F.lit(False)).collect() == []
