"""Centroid clustering against a plain version that computes every distance."""

import hashlib
import math
import random

import numpy as np

from nodal.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, vector int"


def plain_clusters(rows, clusters, rounds, components):
    kept = []
    for vec_id, vector, *_ in rows:
        if vector is not None and len(vector) == components and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(64 * float(np.float32(x))) for x in vector]))
    mark = lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest()
    points = [v for _, v in sorted(kept, key=lambda row: (mark(row), row))[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(points))
    for _ in range(rounds):
        members = [[] for _ in points]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        points = [[sum(x) // len(m) for x in zip(*m)] if m else p for m, p in zip(members, points)]
    found = [(vec_id, *nearest(v)[::-1]) for vec_id, v in kept]
    inertia = [sum(d for _, c, d in found if c == k) for k in range(len(points))]
    digest = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    return sorted((v, c, d, inertia[c], sum(inertia), digest[c]) for v, c, d in found)


def made_up(seed, n, components=64, middles=7):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(components)] for _ in range(middles)]
    return [(i, [rng.gauss(m, 0.1) for m in rng.choice(centres)], "x", 1) for i in range(n)]


def test_clusters_equal_brute_force(spark):
    rows = made_up(1, 400)
    rows += [(i + 400, rows[3][1], None, None) for i in range(60)] + rows[:5]
    rows += [(900, None, None, None), (901, [1.0], None, None), (902, [None] * 64, None, None), (903, [float("nan")] * 64, None, None)]
    rows += [(904, [float("inf")] + [0.0] * 63, None, None), (905, [1.0] * 65, None, None), (906, [0.0] * 64, None, None)]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 16, 3, 64)


def test_few_equal_and_no_vectors(spark):
    for rows in ([], made_up(2, 3), [(i, [0.5] * 64, None, None) for i in range(40)], [(None, [0.25] * 64, None, None)]):
        found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
        assert len(found) == len(rows)
        if rows and rows[0][0] is not None:
            assert sorted(map(tuple, found)) == plain_clusters(rows, 16, 3, 64)


def test_huge_components_are_brought_down(spark):
    rows = [(i, [3e38 * (-1) ** (i % 2)] * 64, None, None) for i in range(20)]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["vec_id"] % 2, r["distance"]) for r in found} == {(0, 0), (1, 0)}


def test_bounds_never_exceed_distances_and_save_work():
    rng = np.random.default_rng(3)
    middles = rng.integers(-60, 60, (12, 16))
    vectors = middles[rng.integers(0, 12, 3000)] + rng.integers(-3, 4, (3000, 16))
    pivots = centroids.choose_pivots(vectors[:200])
    to_pivots = centroids.squared_distances(vectors, pivots)
    exact = centroids.squared_distances(vectors, middles)
    between = np.sqrt(((pivots[::2] - pivots[1::2]) ** 2).sum(axis=1))
    for number, to_centroid in enumerate(np.sqrt(centroids.squared_distances(middles, pivots))):
        assert (centroids.lower_bounds(np.sqrt(to_pivots), to_centroid, between) <= np.sqrt(exact[:, number])).all()
    cluster, distance, computed = centroids.nearest_centroids(vectors, to_pivots, middles, pivots)
    assert (distance == exact.min(axis=1)).all() and (cluster == exact.argmin(axis=1)).all()
    assert computed < exact.size / 3
