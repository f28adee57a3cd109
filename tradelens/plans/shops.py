"""Shop segmentation: k-means over each shop's sales volume and average price, and its sweeps.

A shop's features are its total units and its amount-weighted average price
(shops whose units sum to 0 have no price and are left out), standardised
over the shops.  The segmentation picks the best of five ``pyspark.ml``
fits run side by side; the sweeps use ``tradelens.ml.kmeans``, where all runs
of a sweep share each pass over the shops.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.ml import features, kmeans, metrics, tuning
from tradelens.operators import retail
from tradelens.session import job_dir, read_table
from tradelens.sources.generic import write_text_lines

# Start methods: "default" spreads the starts out (k-means||), "random" picks k rows at random.
INIT_NAMES = ("default", "random")


def shop_features(spark: SparkSession, root: str) -> DataFrame:
    """shop, quantity, avg_price and ``v``, the two standardised features as a vector."""
    shops = retail.shop_avg_price(read_table(spark, root, "shop_sales")).where(F.col("avg_price").isNotNull())
    shops = shops.withColumn("raw", F.array("quantity", "avg_price"))
    scaled = features.standardize_array(shops, "raw", "scaled")
    return scaled.withColumn("v", array_to_vector("scaled")).drop("raw")


def _kmeans(k: int, seed: int, max_iter: int, init: str = "k-means||") -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=max_iter, initMode=init, featuresCol="v", predictionCol="cluster")


def segment_shops(shops: DataFrame, k: int = 3, max_iter: int = 15, runs: int = 5):
    """Best of ``runs`` seeded k-means fits by within-cluster sum of squares."""
    models = tuning.fit_many([_kmeans(k, seed, max_iter) for seed in range(1, runs + 1)], shops)
    return min(models, key=lambda m: m.summary.trainingCost)


def shop_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each shop's segment among three, also written as comma-joined text lines."""
    shops = shop_features(spark, root).persist()
    model = segment_shops(shops)
    segments = model.transform(shops).select(
        "shop", "quantity", "avg_price", F.col("cluster").cast("int").alias("cluster")
    )
    write_text_lines(segments, ["shop", "quantity", "avg_price", "cluster"], job_dir(spark, "shop-segments"))
    return segments


def shop_kmeans_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster cost of shop k-means for k from 2 to 9, capped at the number of shops; one pass per iteration serves every k."""
    shops = shop_features(spark, root)
    n = shops.count()
    ks = [k for k in range(2, 10) if k <= n]
    fits = kmeans.fit_runs(shops, "scaled", 2, [kmeans.Run(k, 1) for k in ks], max_iter=20)
    return metrics.rows_to_df(spark, [{"k": k, "cost": f.cost} for k, f in zip(ks, fits)], "k int, cost double")


ITERATION_LIMITS = (5, 10, 15, 20, 30, 50, 100)


def shop_kmeans_iteration_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster cost of three-segment k-means after several iteration limits, all from one start.

    One run goes to the largest limit; the cost after each smaller limit is
    read from its per-iteration history, so the start is shared exactly.
    """
    shops = shop_features(spark, root)
    (fit,) = kmeans.fit_runs(shops, "scaled", 2, [kmeans.Run(3, 1)], max_iter=max(ITERATION_LIMITS))
    history = fit.costs_by_iteration
    return metrics.rows_to_df(
        spark,
        [{"max_iterations": lim, "cost": history[min(lim, len(history) - 1)]} for lim in ITERATION_LIMITS],
        "max_iterations int, cost double",
    )


RESTART_COUNTS = (5, 10, 15, 20, 30, 50)


def shop_kmeans_restart_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Lowest three-segment cost over the first n seeds of one seed list, per start method and n.

    All 2 x 50 runs advance together, one pass over the shops per iteration.
    """
    shops = shop_features(spark, root)
    seeds = list(range(1, max(RESTART_COUNTS) + 1))
    runs = [kmeans.Run(3, seed, init) for init in INIT_NAMES for seed in seeds]
    fits = kmeans.fit_runs(shops, "scaled", 2, runs, max_iter=20)
    rows = []
    for i, init in enumerate(INIT_NAMES):
        costs = [f.cost for f in fits[i * len(seeds) : (i + 1) * len(seeds)]]
        for n in RESTART_COUNTS:
            rows.append({"init": init, "runs": n, "cost": min(costs[:n])})
    return metrics.rows_to_df(spark, rows, "init string, runs int, cost double")
