"""Approximate nearest neighbours by balanced posting lists.

Centroids are fitted on a bounded sample.  Every vector goes to the posting
list of its nearest centroid, and one near a boundary also to the lists of
other centroids that are almost as near.  A query finds its nearest centroids
by walking a neighbour graph of them in memory, and reads the lists whose
centroid is not much farther than the nearest one.

Nearness is the inner product.  To pick lists by distance, every vector gets one
more number that makes all of them as long as the longest, and queries get a
zero there; then the nearest vector is the one with the largest product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .vectors import best_per_query, first_places, usable

#: Vectors that centroids are fitted on at most, how many of them share a centroid, and the most centroids.
SAMPLE_ROWS = 40_000
PER_CENTROID = 512
MOST_CENTROIDS = 4_096
#: A vector joins further lists, and a query reads further lists, while their distance is at most this many times the nearest.
JOINED_RATIO, READ_RATIO = 1.03, 1.25
WALKED_RATIO = 1.2
MOST_JOINED = 4
#: Lists that one task reads, at most 63, and the vectors and the queries that it compares; larger shards are cut.
SHARD = 16
SHARD_ROWS = 16_384
NEIGHBOURS = 24


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-30)


def directions(vectors: pd.Series, longest: float | None = None) -> np.ndarray:
    """Unit vectors for queries, or for vectors of at most the length ``longest``."""
    rows = np.stack(vectors.to_numpy()).astype(np.float32)
    if longest is None:
        return np.pad(_unit(rows), ((0, 0), (0, 1)))
    rows = rows / np.float32(longest)
    return _unit(np.hstack([rows, np.sqrt(np.maximum(1 - (rows**2).sum(axis=1, keepdims=True), 0))]))


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    """``count`` centroids by k-means on unit vectors.  A centroid that has no
    vectors takes over part of the largest cluster, so the lists stay balanced."""
    rng = np.random.default_rng(seed)
    rows = sample
    centres = rows[rng.choice(len(rows), count, replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(rows[i : i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(rows), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=count)
        for empty in np.flatnonzero(sizes == 0):
            largest = sizes.argmax()
            sums[empty] = rows[rng.choice(np.flatnonzero(nearest == largest))]
            sizes[largest] //= 2
        centres = _unit(sums)
    return centres


class CentroidGraph:
    """Centroids, each linked to its nearest ones, searched best first."""

    def __init__(self, centres: np.ndarray) -> None:
        self.centres = centres
        near = centres @ centres.T
        np.fill_diagonal(near, -np.inf)
        links = min(NEIGHBOURS, len(centres) - 1)
        self.links = np.argsort(-near, axis=1, kind="stable")[:, :links]
        step = max(1, len(centres) // 64)
        self.starts = np.arange(0, len(centres), step)

    def search(self, rows: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """For each direction the centroids found within ``ratio`` times the
        smallest distance, as a mask, and all distances found.  All rows walk
        the graph in step, on from every centroid within ``WALKED_RATIO``."""
        n, k = len(rows), len(self.centres)
        if np.isinf(ratio):
            return np.ones((n, k), bool), np.zeros((n, k), np.float32)
        distance = np.full((n, k), np.inf, np.float32)
        distance[:, self.starts] = _distance(rows @ self.centres[self.starts].T)
        walked = np.zeros((n, k), bool)
        while True:
            least = np.maximum(distance.min(axis=1, keepdims=True), 1e-3)
            who, which = np.nonzero((distance <= least * max(ratio, WALKED_RATIO)) & ~walked)
            if not len(who):
                return distance <= least * ratio, distance
            walked[who, which] = True
            seen = np.zeros((n, k), bool)
            for link in self.links[which].T:
                seen[who, link] = True
            r, c = np.nonzero(seen & (distance == np.inf))
            for at in range(0, len(r), 1 << 16):
                part = slice(at, at + (1 << 16))
                distance[r[part], c[part]] = _distance(np.einsum("ij,ij->i", rows[r[part]], self.centres[c[part]]))


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _lists(graph: CentroidGraph, ratio: float, most: int | None = None, longest: float | None = None,
           sizes: np.ndarray | None = None, least: int = 0):
    """A function that deals (id, vector) rows to shards of ``SHARD`` lists.
    The bits of ``lists`` say which of a shard's lists a row is in: those
    within ``ratio``, ``most`` at most, and the nearest whose ``sizes`` add up
    to ``least``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at : at + 512]
                within, distance = graph.search(directions(part["vector"], longest), ratio)
                if most is not None and most < distance.shape[1]:
                    within &= distance <= np.partition(distance, most - 1, axis=1)[:, most - 1 : most]
                if sizes is not None:
                    order = np.argsort(distance, axis=1, kind="stable")
                    met = np.cumsum(sizes[order], axis=1) - sizes[order]
                    np.put_along_axis(within, order, np.take_along_axis(within, order, axis=1) | (met < least), axis=1)
                bits = np.pad(within, ((0, 0), (0, -within.shape[1] % SHARD))).reshape(len(part), -1, SHARD) @ (1 << np.arange(SHARD))
                row, shard = np.nonzero(bits)
                yield pd.DataFrame({"id": part["id"].to_numpy()[row], "vector": part["vector"].to_numpy()[row], "shard": shard, "lists": bits[row, shard]})

    return run


def _compare(k: int):
    """A function from a shard's queries and vectors to each query's best.  A
    query is compared with the vectors of the lists that it reads."""

    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(queries) and len(rows):
            rows = rows.drop_duplicates("id").sort_values("id")
            ids, matrix = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(float)
            asked, asked_ids = np.stack(queries["vector"].to_numpy()).astype(float), queries["id"].to_numpy()
            members = [np.flatnonzero(rows["lists"].to_numpy() >> i & 1) for i in range(SHARD)]
            for at in range(0, len(queries), 256):
                part, reads = asked[at : at + 256], queries["lists"].to_numpy()[at : at + 256]
                scores = np.full((len(part), len(ids)), -np.inf)
                for i, inside in enumerate(members):
                    readers = np.flatnonzero(reads >> i & 1)
                    if len(readers) and len(inside):
                        scores[np.ix_(readers, inside)] = part[readers] @ matrix[inside].T
                scores[asked_ids[at : at + 256, None] == ids] = -np.inf
                most = min(k, len(ids))
                least = np.partition(scores, -most, axis=1)[:, -most, None]
                least = np.where(least == -np.inf, least, least - 1e-9 * np.abs(least))
                q, r = np.nonzero((scores > -np.inf) & (scores >= least))
                # Summed row by row, so that equal vectors get equal scores wherever they lie.
                exact = (part[q] * matrix[r]).sum(axis=1)
                best = first_places(q, exact, r, k)
                found.append(pd.DataFrame({"query_id": asked_ids[at + q[best]], "vec_id": ids[r[best]], "score": exact[best]}))
        return pd.concat(found)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            read_ratio: float = READ_RATIO) -> DataFrame:
    """The ``k`` nearest other vectors found for each query.

    A query reads the posting lists whose centroid is at most ``read_ratio``
    times as far as the nearest one.  More finds more and costs more; infinity
    reads all lists and gives the exact answer.

    ``vectors`` and ``queries`` share the two named columns (ids are whole
    numbers); others are left out.  Vectors that are null, empty or all zero,
    or hold a null or non-finite number, take no part, nor do those of another
    length than most.  A query is no neighbour of vectors with its own id, and
    repeated rows count once.  Returns ``query_id``, ``rank`` (from 1, nearest
    first, ties to the smaller id), ``vec_id`` and ``score`` (the inner product
    in double precision).
    """
    kind = vectors.schema[vector_col].dataType.simpleString()

    def ready(df: DataFrame) -> DataFrame:
        some = F.exists(vector_col, lambda x: x != 0)
        return df.where(usable(vector_col) & some & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))

    squares = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") ** 2)
    lengths = ready(vectors).groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("count"), F.max(F.sqrt(squares)))
    lengths = lengths.orderBy(F.desc("count"), "size").take(1)
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, rows, longest = lengths[0]
    base, asked = (ready(df).where(F.size("vector") == size) for df in (vectors, queries))

    sample = base.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    sample = directions(sample, longest)
    count = min(MOST_CENTROIDS, max(1, rows // PER_CENTROID), len(sample))
    graph = CentroidGraph(fit_centroids(sample, count))

    schema = f"id long, vector {kind}, shard int, lists long"
    listed = stage(base.mapInPandas(_lists(graph, JOINED_RATIO, MOST_JOINED, longest), schema), "posting-lists")
    in_list = [F.sum(F.shiftright("lists", i).bitwiseAND(F.lit(1))) for i in range(SHARD)]
    sizes = np.zeros((-(-count // SHARD), SHARD), np.int64)
    for shard, *own in listed.groupBy("shard").agg(*in_list).collect():
        sizes[shard] = own
    # Each vector is in MOST_JOINED lists at most, so these hold k others for certain.
    reading = _lists(graph, read_ratio, sizes=sizes.ravel()[:count], least=MOST_JOINED * (k + 1))
    sides = [listed, stage(asked.mapInPandas(reading, schema), "posting-lists")]
    # A large shard, or one that many queries read, is cut into a grid; there are fewer counts than centroids.
    cuts = []
    for side in sides:
        rows = dict(side.groupBy("shard").count().collect())
        cuts.append(F.element_at(F.lit([-(-rows.get(i, 0) // SHARD_ROWS) for i in range(len(sizes))]), F.col("shard") + 1).cast("int"))
    grid = []
    for side, own, other, names in ((sides[0], cuts[0], cuts[1], ("row", "column")), (sides[1], cuts[1], cuts[0], ("column", "row"))):
        dealt = side.where(other > 0).withColumn(names[0], F.pmod(F.xxhash64("id"), own).cast("int"))
        grid.append(dealt.withColumn(names[1], F.explode(F.sequence(F.lit(0), other - 1))).groupBy("shard", "row", "column"))
    found = grid[1].cogroup(grid[0]).applyInPandas(_compare(k), "query_id long, vec_id long, score double")
    return best_per_query(found.distinct(), k)
