"""Clustering vectors around centroids, with lower bounds from Ptolemy's inequality.

Distances of every vector to a few fixed pivots are computed once and stored.
For pivots p and q, Ptolemy's inequality bounds the distance of a vector x to a
centroid c from below by |xp * cq - xq * cp| / pq, so most centroids that are
farther than the best one so far need no exact distance. All distances are
exact integers; the bounds are rounded down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodal.llm.storage import stored

SCALE = 64
#: Larger components are brought down to this, so that squared distances of up to 256 components fit into 64 bits.
LARGEST = (1 << 26) - 1
_LONGEST = (1 << 63) - 1
PIVOT_SAMPLE = 256
PIVOT_PAIRS = 6


def whole_vectors(embeddings: DataFrame, components: int) -> DataFrame:
    """``vec_id`` and ``vector`` (array<int>, floor(64 x) of each component) of the usable rows.

    Rows are left out whose vector is null, has another number of components,
    or holds a null, infinite or undefined one.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return embeddings.filter((F.size("embedding") == components) & usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("vector"))


def _smallest(vectors: DataFrame, salt: str, n: int) -> np.ndarray:
    """The ``n`` vectors whose ids have the smallest salted SHA-256 hashes, in the order of the hashes."""
    mark: Column = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = vectors.orderBy(mark, "vec_id", "vector").select("vector").limit(n).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of all ``vectors`` to all ``points``."""
    return np.stack([np.einsum("ij,ij->i", d, d) for d in (vectors - p for p in points)], axis=1) if len(points) else np.zeros((len(vectors), 0), np.int64)


def choose_pivots(sample: np.ndarray, pairs: int = PIVOT_PAIRS) -> np.ndarray:
    """Different points of the sample that lie far from each other: two rows for each pair."""
    chosen = sample[:1]
    while 0 < len(chosen) < 2 * pairs:
        nearest = squared_distances(sample, chosen).min(axis=1)
        if not nearest.any():
            break
        chosen = np.vstack([chosen, sample[nearest.argmax()]])
    return chosen[: len(chosen) // 2 * 2]


def lower_bounds(to_pivots: np.ndarray, centroid_to_pivots: np.ndarray, between: np.ndarray) -> np.ndarray:
    """Lower bounds of the distances of vectors to one centroid, over all pivot pairs.

    The first two arguments hold plain distances, ``between`` those of the two
    pivots of each pair. A bound is lowered by more than the rounding errors
    of its products can add.
    """
    first, second = to_pivots[:, ::2] * centroid_to_pivots[1::2], to_pivots[:, 1::2] * centroid_to_pivots[::2]
    bounds = (np.abs(first - second) - 1e-14 * (first + second)) / between
    return bounds.max(axis=1, initial=0.0) * (1 - 1e-14)


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and exact squared distance of each vector's nearest centroid (the smaller number on ties).

    ``to_pivots`` holds squared distances. Also returns how many exact
    distances were computed.
    """
    rows = np.arange(len(vectors))
    between = np.sqrt(((pivots[::2] - pivots[1::2]) ** 2).sum(axis=1))
    known, of_centroids = np.sqrt(to_pivots), np.sqrt(squared_distances(centroids, pivots))
    bounds = np.stack([lower_bounds(known, c, between) for c in of_centroids], axis=1)
    # The centroid whose distances to the pivots are most alike is probably near: a good first guess.
    guess = ((known[:, None, :] - of_centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    difference = vectors - centroids[guess]
    cluster, best = guess, np.einsum("ij,ij->i", difference, difference)
    computed = len(vectors)
    for number, centroid in enumerate(centroids):
        open_rows = rows[(guess != number) & (bounds[:, number] <= np.sqrt(best) * (1 + 1e-14))]
        difference = vectors[open_rows] - centroid
        distance = np.einsum("ij,ij->i", difference, difference)
        better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (number < cluster[open_rows]))
        cluster[open_rows[better]], best[open_rows[better]] = number, distance[better]
        computed += len(open_rows)
    return cluster, best, computed


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = squared_distances(_matrix(batch.column("vector")), pivots)
                column = pa.array(list(found), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], ["vec_id", "vector", "to_pivots"])

    return vectors.mapInArrow(run, "vec_id bigint, vector array<int>, to_pivots array<bigint>")


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(batch.column("vector"))
    to_pivots = _matrix(batch.column("to_pivots")) if len(pivots) else np.zeros((len(vectors), 0), np.int64)
    return vectors, *nearest_centroids(vectors, to_pivots, centroids, pivots)[:2]


def _moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids at the rounded-down means of the vectors nearest to them; one without vectors stays.

    Each batch gives one row of sums per cluster, which Spark adds up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values, cluster, _ = _assigned(batch, centroids, pivots)
                present = np.unique(cluster)
                sums = [values[cluster == c].sum(axis=0) for c in present]
                counts = np.bincount(cluster)[present]
                columns = [pa.array(present, pa.int32()), pa.array(counts, pa.int64()), pa.array(sums, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    parts = vectors.mapInArrow(run, "cluster int, n bigint, sums array<bigint>")
    total = [F.sum(F.col("sums")[i].cast("decimal(20,0)")).alias(f"s{i}") for i in range(centroids.shape[1])]
    out = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *total).collect():
        out[row["cluster"]] = [int(s) // row["n"] for s in row[2:]]
    return out


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, salt: str = "1") -> DataFrame:
    """Assign each usable vector to the nearest of ``clusters`` centroids after ``rounds`` of moving them.

    ``embeddings`` has ``vec_id`` and ``embedding``; see ``whole_vectors`` for
    the rows that are left out. The first centroids are the vectors whose ids
    have the smallest salted hashes; with fewer vectors there are fewer
    centroids, and equal ones keep only the first in use. Repeated rows count
    each time. Returns ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256``, the digest of the final centroid's
    components. Sums beyond 64 bits are given as the largest 64-bit number.
    Without usable vectors there are no rows.
    """
    vectors = stored(whole_vectors(embeddings, components), "vectors")
    centroids = _smallest(vectors, salt, clusters).reshape(-1, components)
    pivots = choose_pivots(_smallest(vectors, f"pivot-{salt}", PIVOT_SAMPLE).reshape(-1, components))
    placed = stored(_with_pivot_distances(vectors, pivots), "pivot_distances")
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(placed, centroids, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = _assigned(batch, centroids, pivots)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"]
                )

    found = stored(placed.mapInArrow(run, "vec_id bigint, cluster int, distance bigint"), "clusters")
    sums = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    inertia = min(sum(sums.values()), _LONGEST)
    named = [(c, min(sums[c], _LONGEST), inertia, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c in sums]
    about = found.sparkSession.createDataFrame(named, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
