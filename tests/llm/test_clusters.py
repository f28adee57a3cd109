import hashlib
import math

import numpy as np

from tradelens.llm import clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, k, rounds, size):
    """The same k-means with Python's integers, from full vectors only."""
    kept = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    digest = lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:k]]
    distance = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    near = lambda v: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[near(v)].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return sorted((i, near(v), distance(v, centroids[near(v)])) for i, v in kept), centroids


def check(spark, rows, **options):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    found, centroids = clusters.cluster_vectors(table, size=5, **options)
    expected, means = plain_clusters(rows, 8, options.get("rounds", 10), 5)
    assert sorted(map(tuple, found.collect())) == expected
    assert centroids == means


def test_equal_to_plain_kmeans(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(12, 5))[rng.integers(0, 12, 400)] + 0.3 * rng.normal(size=(400, 5)), 2)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, []), (502, [1.0] * 4), (503, [None] * 5), (504, [math.nan] * 5), (505, [math.inf] * 5)]
    check(spark, rows + rows[:50] * 3 + odd + [(506, [0.0] * 5), (507, [60.0, 0.0, -60.0, 0.0, 1.0])])
    check(spark, rows, bits=3, rounds=3)


def test_few_equal_and_no_vectors(spark):
    check(spark, [(1, [0.5] * 5), (2, [-0.5] * 5), (3, [0.5] * 5)])
    check(spark, [(i, [0.25] * 5) for i in range(20)])
    empty = clusters.cluster_report(spark.createDataFrame([], SCHEMA), size=5)
    assert empty.count() == 0 and empty.columns[1:3] == ["cluster", "distance"]


def test_few_vectors_are_read_in_full():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 64)) * 128
    vectors = np.floor(vectors).astype(np.int64)
    cells = clusters.Cells(vectors.min(axis=0), vectors.max(axis=0), 8)
    centroids = np.array([vectors[i::4].mean(axis=0) + 20 * i for i in range(4)]).astype(np.int64)
    found = clusters.settled(cells.of(vectors), cells.tables(centroids))
    sure = found >= 0
    assert (found[sure] == clusters.nearest(vectors[sure], centroids)).all() and sure.mean() > 0.7


def test_report(spark):
    rows = [(i, [float(i % 3)] * 4 + [0.0]) for i in range(30)]
    found = clusters.cluster_report(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA), size=5).collect()
    total = sum(r.distance for r in found)
    for row in found:
        assert row.inertia == total
        assert row.cluster_inertia == sum(r.distance for r in found if r.cluster == row.cluster)
