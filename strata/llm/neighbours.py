"""Nearest neighbours by inner product, searched in one vantage-point tree per shard of the vectors.

Vectors are indexed in bands of similar length.  One more component makes all vectors of a band equally long,
and queries are scaled to that length, after which the largest inner product is the
smallest distance, so the triangle inequality holds.  A tree splits its points at the median distance
from a vantage point, and the distances of a query to the vantage points bound how near any point of a
leaf can be.  Leaves are visited by this bound until it exceeds the distance of the last neighbour kept,
after multiplying the bound by ``relax``: 1 is exact search, larger factors skip more leaves.

Vectors are dealt to shards by a hash of their ids, and queries go to every shard in blocks, so memory
depends on the size of a shard alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF_POINTS = 512
SHARD_VECTORS = 20_000
QUERIES_AT_ONCE = 4096
#: The longest vector of a band is at most so many times as long as the shortest.
BAND = 1.25
#: Finds over 95 % of the neighbours of clustered embeddings of 64 components.
RELAX = 1.3


class VantageTree:
    """Leaves of a balanced vantage-point tree and the distance ranges that bound them."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF_POINTS, seed: int = 0) -> None:
        self.points = points
        self.leaves: list[np.ndarray] = []
        self.vantages: list[np.ndarray] = []
        #: Per leaf, (vantage point, nearest, farthest) for each split above it.
        self.bounds: list[list[tuple[int, float, float]]] = []
        self._split(np.arange(len(points)), leaf, [], np.random.default_rng(seed))

    def _split(self, own: np.ndarray, leaf: int, above: list, rng: np.random.Generator) -> None:
        if len(own) <= leaf:
            self.leaves.append(own)
            self.bounds.append(above)
            return
        vantage = self.points[rng.choice(own)]
        distances = np.sqrt(((self.points[own] - vantage) ** 2).sum(1))
        order = np.argpartition(distances, len(own) // 2)
        self.vantages.append(vantage)
        number = len(self.vantages) - 1
        for part in (order[: len(own) // 2], order[len(own) // 2 :]):
            near, far = float(distances[part].min()), float(distances[part].max())
            self._split(own[part], leaf, [*above, (number, near, far)], rng)

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Indices and squared distances of the ``k`` nearest points found for each query, in any order; -1 and infinity where there are fewer."""
        bounds = np.zeros((len(queries), len(self.leaves)))
        if self.vantages:
            away = np.sqrt(_squares(queries, np.array(self.vantages)))
            for i, splits in enumerate(self.bounds):
                for number, near, far in splits:
                    np.maximum(bounds[:, i], np.maximum(near - away[:, number], away[:, number] - far), out=bounds[:, i])
        visits = np.argsort(bounds, axis=1, kind="stable")
        found = np.full((len(queries), k), -1, np.int64)
        best = np.full((len(queries), k), np.inf)
        active = np.arange(len(queries))
        for turn in range(len(self.leaves)):
            leaves = visits[active, turn]
            # Rounding of distances must not exclude a point that is as near as the last one kept.
            open_ = (bounds[active, leaves] * relax) ** 2 <= best[active].max(1) * (1 + 1e-9) + 1e-9
            active, leaves = active[open_], leaves[open_]
            if not len(active):
                break
            for leaf in np.unique(leaves):
                rows, points = active[leaves == leaf], self.leaves[leaf]
                distances = np.concatenate([best[rows], _squares(queries[rows], self.points[points])], axis=1)
                ids = np.concatenate([found[rows], np.broadcast_to(points, (len(rows), len(points)))], axis=1)
                nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
                best[rows] = np.take_along_axis(distances, nearest, 1)
                found[rows] = np.take_along_axis(ids, nearest, 1)
        return found, best


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T), 0)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt((vectors**2).sum(1)), np.finfo(float).tiny)


class ShardIndex:
    """A shard's vectors: equal ones are indexed once, with their ids in order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], np.ascontiguousarray(vectors[order]) + 0.0
        keys = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
        _, first, place, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        self.vectors = vectors[first]
        self.members = np.split(np.argsort(place, kind="stable"), np.cumsum(counts)[:-1])
        lengths = _lengths(self.vectors)
        bands = np.floor(np.log(np.maximum(longest / lengths, 1)) / np.log(BAND))
        #: The vectors of each band, their common length and their tree.
        self.bands: list[tuple[np.ndarray, float, VantageTree]] = []
        for band in np.unique(bands):
            own = np.flatnonzero(bands == band)
            length = float(lengths[own].max())
            rest = np.sqrt(np.maximum(length**2 - lengths[own] ** 2, 0))
            self.bands.append((own, length, VantageTree(np.column_stack([self.vectors[own], rest]))))

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> Iterator[tuple[int, int, float]]:
        """(query, vector, inner product) of up to ``k`` neighbours of each query, itself left out."""
        parts = []
        for own, length, tree in self.bands:
            scaled = queries * (length / _lengths(queries))[:, None]
            near, _ = tree.search(np.column_stack([scaled, np.zeros(len(queries))]), k + 1, relax)
            parts.append(np.where(near >= 0, own[near], -1))
        found = np.concatenate(parts, axis=1)
        for own, query, points in zip(ids.tolist(), queries, found, strict=True):
            points = points[points >= 0]
            scores = (self.vectors[points] * query).sum(1)
            # Of equal vectors no more than the first k + 1 can be among the k nearest others.
            hits = [(-s, i) for s, p in zip(scores.tolist(), points, strict=True) for i in self.ids[self.members[p][: k + 1]].tolist()]
            for score, other in sorted(h for h in hits if h[1] != own)[:k]:
                yield own, other, -score


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 20, relax: float = RELAX, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``queries`` holds, the row itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (in double precision), nearest first with
    ties to the smaller id.  Rows with a null key take no part, nor do vectors that are null, zero or hold a
    null or non-finite component; vectors are compared with those of their own length.
    """
    rows = vectors.where(F.col(key).isNotNull() & _usable(vector)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asks")
    )
    length = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    total, longest = rows.agg(F.count(F.lit(1)), F.max(F.sqrt(length))).first()
    shards = max(1, -(-total // SHARD_VECTORS))
    base = F.size("v") * shards
    points = rows.select((base + F.pmod(F.xxhash64("id"), F.lit(shards))).cast("long").alias("shard"), F.lit(0).alias("kind"), "id", "v")
    every = F.sequence(base.cast("long"), (base + shards - 1).cast("long"))
    asked = rows.where("asks").select(F.explode(every).alias("shard"), F.lit(1).alias("kind"), "id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, index, held = None, None, []
        for batch in batches:
            groups = batch.column("shard").to_numpy() * 2 + batch.column("kind").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if a == b:
                    continue
                ids = batch.column("id").slice(a, b - a).to_numpy()
                own = batch.column("v").slice(a, b - a).flatten().to_numpy().reshape(len(ids), -1)
                if groups[a] // 2 != shard:
                    shard, index, held = groups[a] // 2, None, []
                if groups[a] % 2 == 0:
                    held.append((ids, own))
                    continue
                if index is None and held:
                    index = ShardIndex(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]), longest)
                    held = []
                for at in range(0, len(ids) if index else 0, QUERIES_AT_ONCE):
                    hits = list(index.nearest(ids[at : at + QUERIES_AT_ONCE], own[at : at + QUERIES_AT_ONCE], k, relax))
                    columns = [pa.array([h[i] for h in hits], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    together = points.unionByName(asked).repartition("shard").sortWithinPartitions("shard", "kind")
    found = together.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
