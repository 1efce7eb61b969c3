"""Approximate nearest neighbours from balanced posting lists.

Clusters of equal size are fitted on a sample by halving it again and again; each centroid owns one
posting list. Every vector goes to the list of its nearest centroid and, near a boundary, to those
almost as near. A graph over the centroids, held in memory by each task, finds the lists to
search: a query reads those whose distance is within a ratio of its nearest list's. The ratio is measured
on the sample, so that it covers a wanted share of true neighbours whatever the data look like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludoteca.session import checkpointed

#: Vectors that the clusters, the graph and the ratio are fitted on.
SAMPLE = 20_000
#: Vectors of the sample per cluster, and the most vectors of a list that one task searches.
CLUSTER, BLOCK = 40, 20_000
#: Pairs of a query and a vector measured at once.
PAIRS = 1 << 18
#: A vector is copied to lists up to this much farther than its nearest one, and to at most so many.
BOUNDARY, COPIES = 1.02, 4
#: Share of true neighbours that the searched lists should hold.
COVERED = 0.98
#: Links of each centroid in the graph, centroids kept in sight while searching it, and those followed at a time.
LINKS, WIDTH, TOGETHER = 16, 24, 6


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def balanced_centroids(vectors: np.ndarray, size: int = CLUSTER) -> np.ndarray:
    """Centres of clusters of equal size, made by halving along the line between two far vectors."""
    parts, centroids = [np.arange(len(vectors))], []
    while parts:
        part = parts.pop()
        own = vectors[part]
        centre = own.mean(0)
        if len(part) <= size:
            centroids.append(centre)
            continue
        one = own[((own - centre) ** 2).sum(1).argmax()]
        other = own[((own - one) ** 2).sum(1).argmax()]
        order = np.argsort(own @ (other - one), kind="stable")
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return np.unique(np.array(centroids), axis=0)


class CentroidGraph:
    """Centroids linked to near ones, searched from one centroid to the next."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        count = len(centroids)
        near = [np.argpartition(squared_distances(centroids[at : at + 1024], centroids), min(LINKS, count - 1), 1)[:, : LINKS + 1]
                for at in range(0, count, 1024)]
        # A ring through all centroids keeps every one of them in reach, distant links shorten the way.
        ring, number = np.arange(count), np.random.default_rng(5)
        extra = [(ring + 1) % count, (ring - 1) % count, *number.integers(0, count, (4, count))]
        self.links = np.concatenate([np.concatenate(near), np.stack(extra, 1)], 1)

    def _walk(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The `width` nearest centroids found from each point, nearest first, and their squared distances."""
        rows, count = np.arange(len(points)), len(self.centroids)
        seen = np.zeros((len(points), count), bool)
        pool = np.tile(np.unique(np.linspace(0, count - 1, min(width, 8)).astype(int)), (len(points), 1))
        seen[rows[:, None], pool] = True
        far = ((self.centroids[pool] - points[:, None]) ** 2).sum(2)
        done = np.zeros(pool.shape, bool)
        take = min(TOGETHER, pool.shape[1])
        while True:
            waiting = np.where(done, np.inf, far)
            best = np.argpartition(waiting, take - 1, 1)[:, :take]
            active = np.flatnonzero(np.isfinite(np.take_along_axis(waiting, best, 1)).any(1))
            if not len(active):
                order = np.argsort(far, 1, kind="stable")
                return np.take_along_axis(pool, order, 1), np.take_along_axis(far, order, 1)
            np.put_along_axis(done, best, True, 1)
            found = np.sort(self.links[pool[active[:, None], best[active]]].reshape(len(active), -1), 1)
            new = ~seen[active[:, None], found]
            new[:, 1:] &= found[:, 1:] != found[:, :-1]
            seen[active[:, None], found] = True
            distance = np.full((len(points), found.shape[1]), np.inf)
            row, link = np.nonzero(new)
            distance[active[row], link] = ((self.centroids[found[row, link]] - points[active[row]]) ** 2).sum(1)
            more = np.zeros(distance.shape, int)
            more[active] = found
            pool, far = np.concatenate([pool, more], 1), np.concatenate([far, distance], 1)
            done = np.concatenate([done, np.isinf(distance)], 1)
            keep = np.argpartition(far, min(width, far.shape[1]) - 1, 1)[:, :width]
            pool, far, done = (np.take_along_axis(x, keep, 1) for x in (pool, far, done))

    def within(self, points: np.ndarray, ratio: float, most: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each point, the centroids up to `ratio` times as far as its nearest one, and how far they are.

        The search is widened until half of what it sees lies beyond the ratio; `most` keeps only so many of the nearest.
        """
        results: list = [None] * len(points)
        left, width = np.arange(len(points)), min(max(WIDTH, most or 0), len(self.centroids))
        while len(left):
            # Bounds the centroids compared at once, and the table of those seen.
            step = max(1, min((PAIRS >> 2) // (TOGETHER * self.links.shape[1]), (1 << 22) // (width + len(self.centroids))))
            again = []
            for at in range(0, len(left), step):
                part = left[at : at + step]
                for row, near, far in zip(part, *self._walk(points[part], width)):
                    inside = far <= ratio**2 * far[0]
                    if 2 * inside.sum() > width and width < len(self.centroids) and not most:
                        again.append(row)
                    else:
                        inside &= np.isfinite(far)
                        results[row] = near[inside][:most], np.sqrt(far[inside][:most])
            left, width = np.array(again, int), min(width * 4, len(self.centroids))
        yield from results


def covering_ratio(sample: np.ndarray, graph: CentroidGraph, k: int, covered: float = COVERED) -> float:
    """How much farther than its nearest list a query must look to meet a share of its k nearest neighbours."""
    asked = sample[:: max(1, len(sample) // 500)]
    needed: list[float] = []
    for part in np.array_split(asked, -(-len(asked) // 50)):
        apart, to_lists = squared_distances(part, sample), np.sqrt(squared_distances(part, graph.centroids))
        near = np.argpartition(apart, min(k, len(sample) - 1), 1)[:, : k + 1]
        others = np.unique(near)
        lists = dict(zip(others.tolist(), graph.within(sample[others], BOUNDARY, COPIES)))
        needed += [to_lists[row, lists[other][0]].min() / max(to_lists[row].min(), 1e-12)
                   for row, found in enumerate(near.tolist()) for other in found if apart[row, other] > 0]
    if not needed:
        return 1.0
    return max(1.0, float(np.quantile(needed, covered))) * (1 + 1e-9)


def _best(asked: pa.Table, posted: pa.Table, width: int, k: int) -> pa.Table:
    """(query_id, vec_id, score): the k nearest posted vectors of each query but itself, exactly measured."""
    queries, vectors = (np.frombuffer(b"".join(t["vector"].to_pylist()), np.float64).reshape(-1, width) for t in (asked, posted))
    own, ids = asked["id"].to_numpy(), posted["id"].to_numpy()
    centre, k, found = vectors.mean(0), min(k, len(vectors)), []
    step = max(1, PAIRS // len(vectors))
    for at in range(0, len(queries), step):
        part, numbers = queries[at : at + step], own[at : at + step]
        rough = squared_distances(part - centre, vectors - centre)
        rough[numbers[:, None] == ids] = np.inf
        limit = np.partition(rough, k - 1, 1)[:, k - 1]
        # The margin covers the rounding of the first measure.
        limit += 1e-9 * (1 + limit + ((part - centre) ** 2).sum(1))
        query, near = np.nonzero((rough <= limit[:, None]) & np.isfinite(rough))
        exact = np.sqrt(((vectors[near] - part[query]) ** 2).sum(1))
        order = np.lexsort((ids[near], exact, query))
        query, near, exact = query[order], near[order], exact[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((numbers[query[first]], ids[near[first]], exact[first]))
    columns = map(np.concatenate, zip(*found))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def near_vectors(embeddings: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                 vector_col: str = "embedding", sample_size: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query, itself left out.

    score is the Euclidean distance of the whole vectors; ties go to the smaller id. About COVERED of the
    true neighbours are found; a vector is never left out of the index. Vectors that are NULL, empty, all zero or hold
    NULL or non-finite components take no part; missing components of shorter ones count as 0. Rows
    repeated under one id count once. `is_query` picks the queries among the rows.
    The number of lists grows with `sample_size`, which a larger corpus should raise.
    """
    x = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & F.exists(x, lambda c: c != 0) & F.forall(
        x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = (embeddings.filter(usable).select(F.col(id_col).cast("long").alias("id"), x.cast("array<double>").alias("vector"),
                                             F.coalesce(is_query, F.lit(False)).alias("query")).dropDuplicates(["id"]))
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.pad(np.array(v), (0, width - len(v))).tobytes() for v in batch["vector"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(vectors, pa.binary()), batch["query"]], names=["id", "vector", "query"])

    rows = checkpointed(rows.mapInArrow(packed, "id long, vector binary, query boolean"))
    drawn = rows.orderBy(F.xxhash64("id")).limit(sample_size).select("vector").toPandas()["vector"]
    sample = np.frombuffer(b"".join(map(bytes, drawn)), np.float64).reshape(-1, width)
    graph = CentroidGraph(balanced_centroids(sample))
    ratio = covering_ratio(sample, graph, k)
    shared = embeddings.sparkSession.sparkContext.broadcast(graph)

    def listed(reach: float, most: int | None):
        """A copy of each row for every list within `reach`."""

        def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 2_000):
                    part = batch.slice(at, 2_000)
                    points = np.frombuffer(b"".join(part["vector"].to_pylist()), np.float64).reshape(-1, width)
                    near = [lists for lists, _ in shared.value.within(points, reach, most)]
                    # The copies of a vector are made a few hundred rows at a time.
                    for row in range(0, len(near), 200):
                        some = near[row : row + 200]
                        copies = part.take(pa.array(np.repeat(np.arange(row, row + len(some)), [len(n) for n in some])))
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(some), pa.int64()), copies["id"], copies["vector"]],
                                                         names=["list", "id", "vector"])

        return lists

    schema = "list long, id long, vector binary"
    posted = checkpointed(rows.select("id", "vector").mapInArrow(listed(BOUNDARY, COPIES), schema))
    # Lists that many equal vectors share are searched in blocks, each with a copy of the query.
    blocks = F.ceil(F.count("*") / BLOCK).alias("blocks")
    sizes = F.broadcast(posted.groupBy("list").agg(blocks))
    dealt = posted.join(sizes, "list").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks")
    asked = (rows.filter("query").select("id", "vector").mapInArrow(listed(ratio, None), schema).join(sizes, "list")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks"))

    def search(asked: pa.Table, posted: pa.Table) -> pa.Table:
        if not len(asked) or not len(posted):
            return pa.table({"query_id": np.zeros(0, int), "vec_id": np.zeros(0, int), "score": np.zeros(0)})
        return _best(asked, posted, width, k)

    found = (asked.groupBy("list", "block").cogroup(dealt.groupBy("list", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"]))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
