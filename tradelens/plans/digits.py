"""Pen-digit jobs: nearest-mean classification, clustering, purity, classifier comparison, sparse files."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    OneVsRest,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.ml import kmeans, metrics, tuning
from tradelens.operators.tables import split_by_hash
from tradelens.session import checkpointed, job_dir, read_table
from tradelens.sources import libsvm

N_PIXELS = 16
CLASSES = 10


def _digits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "digit_samples")


def class_means(df: DataFrame, x: str = "pixels", label: str = "label") -> tuple[list[int], list[list[float]]]:
    """Mean pixel vector per class, from one grouped aggregate (model-sized: classes x pixels)."""
    rows = (
        df.groupBy(label)
        .agg(*[F.avg(F.get(F.col(x), j)).alias(f"m{j}") for j in range(N_PIXELS)])
        .orderBy(label)
        .collect()
    )
    return [int(r[label]) for r in rows], [[float(r[f"m{j}"]) for j in range(N_PIXELS)] for r in rows]


def _grid(spark: SparkSession, a: str, b: str) -> DataFrame:
    """All (a, b) pairs over 0..9 x 0..9: the fixed 100-cell frame a confusion table is reported on."""
    cells = spark.range(CLASSES * CLASSES)
    return cells.select((F.col("id") / CLASSES).cast("int").alias(a), (F.col("id") % CLASSES).cast("int").alias(b))


def _contingency(scored: DataFrame, a: str, b: str, extra=()) -> DataFrame:
    counts = scored.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"), *extra)
    grid = _grid(scored.sparkSession, a, b)
    return grid.join(counts, [a, b], "left").na.fill(0, ["n"])


def digit_centroid_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and per-class precision, recall and F1 of the nearest-class-mean classifier."""
    digits = _digits(spark, root)
    ids, centres = class_means(digits)
    scored = metrics.assign_nearest(digits, "pixels", centres, ids, "predicted", "d2").select(
        F.col("label").cast("int").alias("label"), "predicted"
    )
    table = _contingency(scored, "label", "predicted")
    diag = F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0)
    per_class_actual = F.sum("n").over(Window.partitionBy("label"))
    tp = F.sum(diag).over(Window.partitionBy("label"))
    predicted_as = table.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("predicted_n"))
    out = table.join(predicted_as, "label", "left").select(
        "label",
        "predicted",
        F.col("n").cast("bigint").alias("n"),
        F.try_divide(tp, F.col("predicted_n")).alias("precision"),
        F.try_divide(tp, per_class_actual).alias("recall"),
        (F.sum(diag).over(Window.partitionBy()) / F.sum("n").over(Window.partitionBy())).alias("accuracy"),
    )
    f1 = F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select("label", "predicted", "n", "precision", "recall", f1.alias("f1"), "accuracy")


def cluster_summary(df: DataFrame, centres: list[list[float]], ids: list[int]) -> tuple[DataFrame, dict]:
    """Samples assigned to their nearest centre (ties to the lower id), and cost, rms, purity, textbook purity."""
    scored = metrics.assign_nearest(df, "pixels", centres, ids, "cluster", "d2").select(
        F.col("label").cast("int").alias("label"), "cluster", "d2"
    )
    counts = scored.groupBy("label", "cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("d2").alias("cost"))
    row = metrics.purity_from_contingency(
        counts, extra=[F.sum("cost").alias("cost"), F.sum("n").alias("samples")]
    ).first()
    rms = (row.cost / row.samples) ** 0.5 if row.samples else None
    return scored, {"cost": row.cost, "rms": rms, "purity": row.purity, "textbook_purity": row.textbook_purity}


def cluster_report(df: DataFrame, centres: list[list[float]], ids: list[int]) -> DataFrame:
    """(label, cluster) counts over the 0..9 grid with cost, rms, purity and textbook purity repeated."""
    scored, summary = cluster_summary(df, centres, ids)
    grid = _contingency(scored, "label", "cluster")
    return grid.select(
        "label",
        "cluster",
        F.col("n").cast("bigint").alias("n"),
        *[F.lit(summary[k]).cast("double").alias(k) for k in ("cost", "rms", "purity", "textbook_purity")],
    )


def digit_cluster_purity(spark: SparkSession, root: str) -> DataFrame:
    """Cost, RMS distance, purity and textbook purity of digits grouped around the class means."""
    digits = _digits(spark, root)
    ids, centres = class_means(digits)
    _, summary = cluster_summary(digits, centres, ids)
    return metrics.rows_to_df(spark, [summary], "cost double, rms double, purity double, textbook_purity double")


def digit_cluster_study(spark: SparkSession, root: str) -> DataFrame:
    """k-means with ten clusters (best of 20 seeded runs, all advancing in the same passes) against the classes."""
    digits = _digits(spark, root)
    fits = kmeans.fit_runs(digits, "pixels", N_PIXELS, [kmeans.Run(10, seed) for seed in range(1, 21)], max_iter=5000)
    best = min(fits, key=lambda f: f.cost)
    centres = [[float(x) for x in c] for c in best.centres]
    return cluster_report(digits, centres, list(range(len(centres))))


def digit_kmeans_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster cost of digit k-means for k from 2 to 20; one pass per iteration serves every k."""
    ks = list(range(2, 21))
    fits = kmeans.fit_runs(_digits(spark, root), "pixels", N_PIXELS, [kmeans.Run(k, 1) for k in ks], max_iter=100)
    return metrics.rows_to_df(spark, [{"k": k, "cost": f.cost} for k, f in zip(ks, fits)], "k int, cost double")


def _classifiers(tag_label: str = "label_d"):
    lr = LogisticRegression(regParam=0.01, maxIter=100, featuresCol="v", labelCol=tag_label)
    return {
        "one_vs_rest": OneVsRest(
            classifier=lr, featuresCol="v", labelCol=tag_label, predictionCol="pred_one_vs_rest", parallelism=8
        ),
        "tree": DecisionTreeClassifier(
            maxDepth=20, featuresCol="v", labelCol=tag_label, predictionCol="pred_tree",
            rawPredictionCol="raw_tree", probabilityCol="prob_tree", seed=7,
        ),
        "forest": RandomForestClassifier(
            maxDepth=20, featuresCol="v", labelCol=tag_label, predictionCol="pred_forest",
            rawPredictionCol="raw_forest", probabilityCol="prob_forest", seed=7,
        ),
    }


def digit_classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out accuracy and weighted F1 of one-vs-rest logistic, tree and forest digit classifiers."""
    digits = _digits(spark, root).select(
        "sample_id", F.col("label").cast("double").alias("label_d"), array_to_vector("pixels").alias("v")
    )
    parts = split_by_hash(digits, ["sample_id"], [0.8, 0.2], ["train", "test"], 2024)
    train = parts.where(F.col("split") == "train")
    test = parts.where(F.col("split") == "test")
    classifiers = _classifiers()
    models = tuning.fit_many(list(classifiers.values()), train)
    scored = tuning.transform_all(test, models).persist()
    try:
        rows = []
        for name in classifiers:
            pred = f"pred_{name}"
            ev = MulticlassClassificationEvaluator(labelCol="label_d", predictionCol=pred)
            counts = scored.agg(
                F.count(F.lit(1)).alias("n"), F.count_if(F.col(pred) == F.col("label_d")).alias("correct")
            ).first()
            rows.append(
                {
                    "model": name,
                    "test_rows": counts.n,
                    "correct": counts.correct,
                    "accuracy": counts.correct / counts.n if counts.n else None,
                    "weighted_f1": ev.setMetricName("f1").evaluate(scored) if counts.n else None,
                }
            )
    finally:
        scored.unpersist()
    return metrics.rows_to_df(
        spark, rows, "model string, test_rows bigint, correct bigint, accuracy double, weighted_f1 double"
    )


DIGIT_LIBSVM_ROUND_TRIP_SQL = "SELECT CAST(label AS DOUBLE) AS label, pixels AS features FROM digit_samples"


def digit_libsvm_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digit samples written as sparse labelled text and read back as dense 16-value arrays."""
    digits = _digits(spark, root).select(F.col("label").cast("double").alias("label"), "pixels")
    path = job_dir(spark, "digits-libsvm")
    libsvm.write_libsvm(digits, "label", "pixels", path)
    return libsvm.read_libsvm(spark, path, N_PIXELS).select("label", "features")


def tree_holdout_error(sparse: DataFrame, seed: int = 11) -> DataFrame:
    """Gini tree (depth 5, 32 bins) trained on a 70% split of sparse labelled rows; test error on the rest."""
    parts = _holdout(sparse, seed)
    model = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, featuresCol="v", labelCol="label").fit(
        parts.where(F.col("split") == "train")
    )
    test = model.transform(parts.where(F.col("split") == "test"))
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("prediction") != F.col("label")).alias("wrong"),
    ).select("test_rows", "wrong", F.try_divide(F.col("wrong"), F.col("test_rows")).alias("test_error"))


def tree_holdout_mse(sparse: DataFrame, seed: int = 11) -> DataFrame:
    """Variance regression tree (depth 5, 32 bins) on a 70% split; mean squared test error."""
    parts = _holdout(sparse, seed)
    model = DecisionTreeRegressor(impurity="variance", maxDepth=5, maxBins=32, featuresCol="v", labelCol="label").fit(
        parts.where(F.col("split") == "train")
    )
    test = model.transform(parts.where(F.col("split") == "test"))
    err = F.col("label") - F.col("prediction")
    return test.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(err * err).alias("test_mse"))


def _holdout(sparse: DataFrame, seed: int) -> DataFrame:
    """A 70/30 split by a seeded hash of the label and feature values (identical rows land together)."""
    keyed = sparse.withColumn("v", array_to_vector(F.col("features")))
    key: list[Column | str] = ["label", F.col("features")]
    return split_by_hash(keyed, key, [0.7, 0.3], ["train", "test"], seed)


def forest_nodes(model: RandomForestClassificationModel, path: str) -> DataFrame:
    """All trees of a fitted forest as one node table, read from the model saved to the new folder ``path``.

    Columns: ``tree, node`` (the root is 0), ``feature`` and ``threshold`` of the split (go
    left when the feature is at most it), ``left_node, right_node``, and ``prediction``.
    In a leaf all but the first two and the last are null.
    """
    model.save(path)
    saved = SparkSession.active().read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    split = lambda c, kind: F.when(F.col("leftChild") >= 0, c).cast(kind)
    return saved.select(
        F.col("treeID").alias("tree"),
        F.col("id").alias("node"),
        split(F.col("split.featureIndex"), "int").alias("feature"),
        split(F.get("split.leftCategoriesOrThreshold", F.lit(0)), "double").alias("threshold"),
        split(F.col("leftChild"), "int").alias("left_node"),
        split(F.col("rightChild"), "int").alias("right_node"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def digit_forest_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Nodes of a forest of 20 trees, at most 20 splits deep, fitted to all digit samples."""
    digits = checkpointed(_digits(spark, root).select(F.col("label").cast("double").alias("label"), array_to_vector("pixels").alias("v")))
    forest = RandomForestClassifier(numTrees=20, maxDepth=20, featuresCol="v", labelCol="label", seed=7)
    return forest_nodes(forest.fit(digits), job_dir(spark, "digit-forest"))
