"""Exact k-means on integer vectors that mostly reads few-bit approximations of them.

Every vector is compressed once: each component to the number of its cell, at most
8 bits.  For a round's centroids, a lookup table gives for each dimension and cell
the least and greatest distance that a component there adds.  Summed over the
dimensions, these give an interval for each centroid.  Where one lies below all
others, the vector is assigned without being read.  Full vectors are fetched only
where intervals overlap, and to carry a vector's components from one cluster's sum
to another's.

Distances are compared less the distance to a point amid the centroids.  That
changes no comparison, but the square of the vector falls out, so intervals get
much narrower than those of whole distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.session import read_table

#: Largest whole component; squares of larger ones could exceed 64 bits when summed up.
LARGEST = 1 << 26
STATE = "node long, cells binary, cluster int, moved array<long>, gained long"


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``node`` (a row number), ``vec_id`` and ``vector``: ``floor(scale * x)`` of each component.

    Left out are vectors of another length than ``size``, and those with a component
    that is null, not finite or beyond the largest whole one.
    """
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    usable = vectors.where(F.coalesce((F.size("embedding") == size) & fits, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return stored(usable.select(F.monotonically_increasing_id().alias("node"), "vec_id", whole.alias("vector")), "vectors")


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors of the ``k`` smallest SHA-256 digests of seed and id; equal ids by their vectors."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(k).collect()
    return np.array([row.vector for row in rows], dtype=np.int64)


class Cells:
    """Equal cells that split each dimension from its least to its greatest component."""

    def __init__(self, low: np.ndarray, high: np.ndarray, bits: int) -> None:
        self.low, self.count = low, 1 << bits
        self.width = (high - low) // self.count + 1

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.low) // self.width).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> np.ndarray:
        """Least and greatest distance for each dimension, cell and centroid, less that to the centroids' middle."""
        middle = centroids.sum(axis=0) // len(centroids)
        first = self.low[:, None] + self.width[:, None] * np.arange(self.count)
        ends = np.stack([first, first + self.width[:, None] - 1])[..., None]
        c, m = centroids.T[None, :, None], middle[None, :, None, None]
        added = (m - c) * (2 * ends - c - m)
        return np.stack([added.min(axis=0), added.max(axis=0)])


def settled(cells: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Nearest centroid of each compressed vector, or -1 where intervals overlap."""
    low, high = (sum(table[d][cells[:, d]] for d in range(len(table))) for table in tables)
    near = low <= high.min(axis=1, keepdims=True)
    return np.where(near.sum(axis=1) == 1, near.argmax(axis=1), -1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Nearest centroid of each full vector, the first of equals."""
    return np.column_stack([((vectors - c) ** 2).sum(axis=1) for c in centroids]).argmin(axis=1)


def assigned(batch: pd.DataFrame, cells: Cells, centroids: np.ndarray) -> pd.DataFrame:
    """A batch of full vectors with the clusters they move to, then what each cluster gains by that.

    Clusters that they leave, if any, are in ``cluster``.
    """
    vectors = np.stack(batch["vector"].to_list())
    new = nearest(vectors, centroids)
    rows = pd.DataFrame({"node": batch["node"], "cells": [row.tobytes() for row in cells.of(vectors)], "cluster": new})
    old = batch["cluster"].fillna(-1).to_numpy(dtype=np.int64)
    gains = []
    for k in range(len(centroids)):
        moved = vectors[(new == k) & (old != k)].sum(axis=0) - vectors[(old == k) & (new != k)].sum(axis=0)
        gains.append((k, moved.tolist(), int((new == k).sum() - (old == k).sum())))
    rows = pd.concat([rows.assign(moved=None, gained=None), pd.DataFrame(gains, columns=["cluster", "moved", "gained"])])
    return rows[["node", "cells", "cluster", "moved", "gained"]].astype({"node": "Int64", "gained": "Int64"})


def gains(state: DataFrame, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Components and vectors that each cluster gained, as exact Python integers: one row for each cluster."""
    sums, counts = np.zeros(shape, dtype=object), np.zeros(shape[0], dtype=object)
    exact = lambda c: F.sum(c.cast("decimal(38,0)"))
    columns = [exact(F.col("moved")[d]) for d in range(shape[1])]
    for row in state.where("gained is not null").groupBy("cluster").agg(exact(F.col("gained")), F.array(*columns)).collect():
        sums[row[0]], counts[row[0]] = [int(x) for x in row[2]], int(row[1])
    return sums, counts


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, *, size: int = 64, scale: int = 1024, bits: int = 8, seed: int = 3
) -> tuple[DataFrame, list[list[int]]]:
    """Clusters of ``vectors`` (``vec_id, embedding``) after ``rounds`` rounds of k-means, and their centroids.

    Components are taken as ``floor(scale * x)``, so all sums are exact and the result
    doesn't depend on how the table is split.  Returned are ``vec_id, cluster,
    distance`` (squared) of each usable vector; see ``whole_vectors`` for those left
    out.  Ties go to the smaller cluster number, and a cluster that loses all its
    vectors keeps its centroid.  Repeated rows are vectors of their own.  With fewer
    than ``k`` vectors there are as many clusters; an empty table gives none.
    """
    full = whole_vectors(vectors, size, scale)
    centroids = first_centroids(full, k, seed)
    if not len(centroids):
        return full.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    ends = full.agg(*[f(F.col("vector")[d]) for f in (F.min, F.max) for d in range(size)]).first()
    cells = Cells(np.array(ends[:size], dtype=np.int64), np.array(ends[size:], dtype=np.int64), bits)

    def assign(table: DataFrame, centroids: np.ndarray) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield assigned(batch, cells, centroids)

        return stored(table.select("node", "vector", "cluster").mapInPandas(run, STATE), "clusters")

    def settle(state: DataFrame, centroids: np.ndarray) -> DataFrame:
        tables = cells.tables(centroids)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    found = settled(np.frombuffer(b"".join(batch["cells"]), dtype=np.uint8).reshape(len(batch), -1), tables)
                    yield batch.assign(found=found)

        return stored(state.mapInPandas(run, "node long, cells binary, cluster int, found int"), "settled")

    changed = assign(full.withColumn("cluster", F.lit(None).cast("int")), centroids)
    sums, counts = gains(changed, centroids.shape)
    state = changed.where("node is not null").select("node", "cells", "cluster")
    for _ in range(rounds):
        moved = np.array([[s // n for s in row] if n else list(old) for row, n, old in zip(sums, counts, centroids)], dtype=np.int64)
        if np.array_equal(moved, centroids):
            break
        centroids = moved
        known = settle(state, centroids)
        changed = assign(known.where("found != cluster").select("node", "cluster").join(full, "node"), centroids)
        more, joined = gains(changed, centroids.shape)
        sums, counts = sums + more, counts + joined
        same = known.where("found = cluster").select("node", "cells", "cluster")
        state = same.unionByName(changed.where("node is not null").select("node", "cells", "cluster"))
    centre = F.array(*[F.array(*[F.lit(int(x)).cast("long") for x in c]) for c in centroids])
    apart = F.zip_with("vector", F.get(centre, "cluster"), lambda x, c: (x - c) * (x - c))
    distance = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x)
    found = full.join(state.select("node", "cluster"), "node").select("vec_id", "cluster", distance.alias("distance"))
    return found, centroids.tolist()


def by_cluster(values: dict[int, object], kind: str) -> Column:
    """The value that belongs to the row's ``cluster``; there are as many as clusters."""
    pairs = [x for cluster, value in values.items() for x in (F.lit(cluster), F.lit(value).cast(kind))]
    return F.create_map(*pairs)[F.col("cluster")] if pairs else F.lit(None).cast(kind)


def cluster_report(vectors: DataFrame, **options) -> DataFrame:
    """Clusters of ``vectors`` with their inertia and a digest of their centroids.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia`` (sums of squared
    distances over the cluster and over all) and ``centroid_sha256``.
    """
    found, centroids = cluster_vectors(vectors, **options)
    found = stored(found, "clustered-vectors")
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = {i: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for i, c in enumerate(centroids)}
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        by_cluster(inertia, "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        by_cluster(digests, "string").alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the usable vectors of ``embeddings``, after ten rounds."""
    return cluster_report(read_table(spark, root, "embeddings"))
