"""Centroid clustering against a plain-Python version."""

import hashlib
import math

import numpy as np
import pytest

from tessera.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def brute(rows, clusters, rounds, width, scale=256):
    kept = [
        (i, [math.floor(x * scale) for x in v]) for i, v, _ in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    first = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    middle = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(middle))

    for _ in range(rounds):
        near = [nearest(v)[1] for _, v in kept]
        for k in range(len(middle)):
            own = [v for (_, v), n in zip(kept, near) if n == k]
            if own:
                middle[k] = [sum(c) // len(own) for c in zip(*own)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return sorted(
        (i or -1, k, d, sum(e for _, e, n in found if n == k), total, middle[k]) for i, d, k in found
    )


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    out = [(i, [float(np.float32(x)) for x in rng.normal(size=4) * (1 + i % 3)], "own") for i in range(300)]
    odd = [None, [], [1.0], [None, 1.0, 1.0, 1.0], [math.nan] * 4, [math.inf] * 4, [0.0] * 4, [-0.5] * 4, [3000.0] * 4]
    return [*out, *((1000 + i, v, None) for i, v in enumerate(odd)), out[0], out[0], (None, [0.25] * 4, None)]


@pytest.mark.parametrize("clusters,rounds", [(7, 3), (1, 1), (400, 2)])
def test_clusters_equal_brute_force(spark, rows, clusters, rounds):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = centroids.clustered(table, clusters, rounds, width=4).collect()
    found = sorted((r.vec_id or -1, *r[1:]) for r in found)
    assert [tuple(r) for r in found] == brute(rows, clusters, rounds, 4)


def test_without_usable_vectors(spark):
    for rows in ([], [(1, [1.0], ""), (2, None, "")], [(1, [1e30] * 4, "")]):
        assert centroids.clustered(spark.createDataFrame(rows, SCHEMA), width=4).count() == 0


def test_table_distances():
    rng = np.random.default_rng(2)
    vectors, middle = rng.integers(-500, 500, (50, 6)), rng.integers(-500, 500, (5, 6))
    assert (centroids.distances(vectors, middle) == ((vectors[:, None] - middle) ** 2).sum(2)).all()
