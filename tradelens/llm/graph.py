"""Connected components: inside one task with NumPy, and over a whole table with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import stored


def local_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Component of each node after adding links ``left[i] - right[i]``: the smallest node index in it.

    ``labels`` holds the components so far (``arange(n)`` at the start), so that
    links can be added a batch at a time.
    """
    while True:
        low = np.minimum(labels[left], labels[right])
        merged = labels.copy()
        np.minimum.at(merged, labels[left], low)
        np.minimum.at(merged, labels[right], low)
        merged = merged[merged]
        if np.array_equal(merged, labels):
            return labels
        labels = merged


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph: ``node, component`` (the smallest node reachable).

    ``edges`` has two columns of one orderable type without nulls; repeated
    edges and self-links do no harm.  Only nodes with a link to another node are
    returned.  An empty table gives an empty result.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour; the rounds end when the edges are stars, usually
    after a few.  Every round is a written table, so a lost executor costs one
    round.  Minima are pre-aggregated before they are shuffled, and the joins
    are ones that Spark can split at a node with very many links.
    """
    a, b = edges.columns
    links = _stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct())
    seen = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v")
        links = _stored(small.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct())
        now = _digest(links)
        if now == seen:
            break
        seen = now
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _stored(links: DataFrame) -> DataFrame:
    return stored(links, "component-links")


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free hash of all rows."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
