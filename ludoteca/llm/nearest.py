"""Exact search for the highest inner products with a pivot table.

Distances from every vector to a number of pivots are worked out once. For a query and a vector,
the largest difference between their distances to a pivot is a lower bound of the distance between
them, hence an upper bound of their inner product. Vectors are evaluated in the order of
their bounds until no bound is left that could still enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludoteca.session import checkpointed

PIVOTS = 32
#: Vectors that the pivots are chosen from.
PIVOT_SAMPLE = 1_000
#: Queries and vectors that meet in one task.
QUERY_BLOCK, VECTOR_BLOCK = 4_096, 8_192
#: Vectors evaluated at a time, after which the bounds are looked at again, and queries that share a step.
STEP, TOGETHER = 1_024, 128


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those before."""
    chosen = [0]
    nearest = ((vectors - vectors[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
    return vectors[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A (pivots, vectors) table."""
    squares = (pivots**2).sum(1)[:, None] + (vectors**2).sum(1) - 2 * pivots @ vectors.T
    return np.sqrt(np.maximum(squares, 0)).astype(np.float32)


def best_matches(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, inner product) of the k best vectors for each query but itself, ties to the smaller id.

    Queries with the same nearest pivot have similar bounds, so they go through the vectors together.
    """
    table, to_pivots = pivot_distances(vectors, pivots), pivot_distances(queries, pivots)
    squares, nearest = (vectors**2).sum(1), to_pivots.argmin(0)
    together = np.argsort(nearest, kind="stable")
    groups = [part[at : at + TOGETHER] for part in np.split(together, np.flatnonzero(np.diff(nearest[together])) + 1)
              for at in range(0, len(part), TOGETHER)]
    results = []
    for group in groups:
        apart = np.zeros((len(group), len(vectors)), np.float32)
        for distances, ours in zip(table, to_pivots[:, group]):
            np.maximum(apart, np.abs(distances - ours[:, None]), out=apart)
        sizes = (squares + (queries[group] ** 2).sum(1)[:, None]).astype(np.float32)
        # The margin covers the rounding of distances.
        bounds = (sizes - apart**2) / 2 + 1 + np.float32(1e-5) * sizes
        highest = bounds.max(0)
        order = np.argsort(-highest)
        top = np.full((len(group), k), -np.inf)
        found = []
        for at in range(0, len(order), STEP):
            now, limit = order[at : at + STEP], top.min(1)
            if highest[now[0]] < limit.min():
                break  # no vector that is left can enter any result
            asking = np.flatnonzero(bounds[:, now].max(1) >= limit)
            scores = queries[group[asking]] @ vectors[now].T
            scores[own[group[asking]][:, None] == ids[now]] = -np.inf
            at_query, at_vector = np.nonzero((scores >= limit[asking][:, None]) & (scores > -np.inf))
            found.append((asking[at_query], ids[now[at_vector]], scores[at_query, at_vector]))
            top[asking] = np.partition(np.concatenate([top[asking], scores], 1), -k, 1)[:, -k:]
        query, vector, score = map(np.concatenate, zip(*found))
        enough = score >= top.min(1)[query]
        query, vector, score = query[enough], vector[enough], score[enough]
        best = np.lexsort((vector, -score, query))
        query, vector, score = query[best], vector[best], score[best]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        results.append((own[group[query[first]]], vector[first], score[first].astype(np.int64)))
    return tuple(map(np.concatenate, zip(*results)))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, width)


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with all other rows.

    Components are floor(scale * x), so scores are whole numbers; they are exact up to 2**53. Ties
    go to the smaller id. Vectors that are NULL, empty or hold NULL or non-finite components take no
    part; of vectors of different lengths, the missing components count as 0. Rows
    repeated under one id count once. `is_query` picks the queries among the rows.
    """
    x = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & (F.size(x) > 0) & F.forall(
        x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = (embeddings.filter(usable).select(F.col(id_col).alias("id"), x.cast("array<double>").alias("vector"), is_query.alias("query"))
            .dropDuplicates(["id"]))
    count, queries, width = rows.agg(F.count("*"), F.count_if("query"), F.max(F.size("vector"))).first()
    schema = "query_id long, vec_id long, score long"
    if not queries:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.floor(scale * np.array(v, np.float64)) for v in batch["vector"].to_pylist()]
            packed = pa.array([np.pad(v, (0, width - len(v))).tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"].cast(pa.int64()), packed, batch["query"]], names=["id", "vector", "query"])

    rows = checkpointed(rows.mapInArrow(whole, "id long, vector binary, query boolean"))
    sample = rows.orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE).select("vector").toPandas()["vector"]
    pivots = choose_pivots(np.frombuffer(b"".join(map(bytes, sample)), np.float64).reshape(-1, width))
    query_blocks, vector_blocks = -(-queries // QUERY_BLOCK), -(-count // VECTOR_BLOCK)

    def blocks(own: str, own_count: int, other: str, other_count: int) -> list[Column]:
        """A block for the row, and a copy of it for each block of the other side."""
        return [F.pmod(F.xxhash64("id"), F.lit(own_count)).alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other)]

    asked = rows.filter("query").select("id", "vector", *blocks("q", query_blocks, "v", vector_blocks))
    given = rows.select("id", "vector", *blocks("v", vector_blocks, "q", query_blocks))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        columns = (np.zeros(0, np.int64),) * 3
        if len(asked) and len(given):
            columns = best_matches(_matrix(asked["vector"], width), asked["id"].to_numpy(),
                                   _matrix(given["vector"], width), given["id"].to_numpy(), pivots, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = (asked.select(F.col("q").cast("long"), F.col("v").cast("long"), "id", "vector").groupBy("q", "v")
             .cogroup(given.select(F.col("q").cast("long"), F.col("v").cast("long"), "id", "vector").groupBy("q", "v"))
             .applyInArrow(search, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
