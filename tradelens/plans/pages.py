"""Web page classification jobs: features, metrics, linear, Bayes and tree models, sweeps.

Each page has a category, 22 numeric features (null elements read as 0) and
a 0/1 evergreen label.  Functions of (spark, root) return result tables;
models are fitted with ``pyspark.ml`` or with the full-batch gradient job in
``tradelens.ml.gd``.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier, NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import clamp_negative_array, null_zero_array, one_hot_array, strip_quotes
from tradelens.ml import features, gd, metrics, tuning
from tradelens.operators.tables import split_by_hash
from tradelens.session import job_dir, read_table

N_FEATURES = 22


def page_rows(spark: SparkSession, root: str) -> DataFrame:
    """page_id, label, category (quotes removed) and x, the 22 features with nulls as 0."""
    return read_table(spark, root, "page_features").select(
        "page_id",
        "label",
        strip_quotes("category").alias("category"),
        null_zero_array("metrics").alias("x"),
    )


def category_index(pages: DataFrame) -> DataFrame:
    """Distinct categories numbered from 0 in ascending binary text order, with page counts and k."""
    counts = pages.groupBy("category").agg(F.count(F.lit(1)).alias("pages"))
    return counts.select(
        "category",
        (F.row_number().over(Window.orderBy("category")) - 1).cast("int").alias("idx"),
        "pages",
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("k"),
    )


def with_category_features(pages: DataFrame) -> DataFrame:
    """Pages with ``cat`` (k category indicators) and ``features`` (indicators then the 22 numbers)."""
    idx = category_index(pages).select("category", "idx", "k")
    joined = pages.join(idx, "category", "left")
    cat = one_hot_array("idx", F.col("k"))
    return joined.withColumn("cat", cat).withColumn("features", F.concat(F.col("cat"), F.col("x")))


PAGE_CATEGORY_INDEX_SQL = """
SELECT category, CAST(ROW_NUMBER() OVER (ORDER BY category) - 1 AS INTEGER) AS idx, pages
FROM (SELECT replace(category, '"', '') AS category, CAST(COUNT(*) AS BIGINT) AS pages
      FROM page_features GROUP BY 1)
"""


def page_category_index(spark: SparkSession, root: str) -> DataFrame:
    """Page categories numbered alphabetically from 0, with page counts."""
    return category_index(page_rows(spark, root)).select("category", "idx", "pages")


PAGE_CATEGORY_FEATURES_SQL = """
WITH p AS (
  SELECT page_id, label, replace(category, '"', '') AS category,
         list_transform(metrics, lambda v: COALESCE(v, 0.0)) AS x FROM page_features
), idx AS (
  SELECT category, ROW_NUMBER() OVER (ORDER BY category) - 1 AS idx, COUNT(*) OVER () AS k
  FROM (SELECT DISTINCT category FROM p)
)
SELECT p.page_id, p.label,
       list_concat(list_transform(range(idx.k), lambda i: CASE WHEN i = idx.idx THEN 1.0 ELSE 0.0 END), p.x)::DOUBLE[]
         AS features
FROM p JOIN idx ON p.category = idx.category
"""


def page_category_features(spark: SparkSession, root: str) -> DataFrame:
    """Each page's category indicators followed by its 22 numeric features."""
    return with_category_features(page_rows(spark, root)).select("page_id", "label", "features")


PAGE_FEATURE_SUMMARY_SQL = """
WITH v AS (
  SELECT f AS feature, COALESCE(metrics[f], 0.0) AS x
  FROM page_features, range(1, 23) t(f)
)
SELECT CAST(feature AS INTEGER) AS feature, AVG(x) AS mean, MIN(x) AS min, MAX(x) AS max,
       VAR_SAMP(x) AS variance, CAST(COUNT_IF(x <> 0) AS BIGINT) AS nonzero
FROM v GROUP BY feature
"""


def page_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, min, max, sample variance and non-zero count per numeric feature."""
    exploded = page_rows(spark, root).select(F.posexplode("x").alias("pos", "v"))
    return exploded.groupBy("pos").agg(
        F.avg("v").alias("mean"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.var_samp("v").alias("variance"),
        F.count_if(F.col("v") != 0).alias("nonzero"),
    ).select((F.col("pos") + 1).cast("int").alias("feature"), "mean", "min", "max", "variance", "nonzero")


PAGE_FEATURES_STANDARDIZED_SQL = """
WITH v AS (
  SELECT page_id, label, f, COALESCE(metrics[f], 0.0) AS x FROM page_features, range(1, 23) t(f)
), s AS (
  SELECT f, AVG(x) AS m, STDDEV_SAMP(x) AS sd FROM v GROUP BY f
)
SELECT page_id, label,
       list(CASE WHEN COALESCE(sd, 0) = 0 THEN 0.0 ELSE (x - m) / sd END ORDER BY v.f) AS scaled
FROM v JOIN s ON v.f = s.f GROUP BY page_id, label
"""


def page_features_standardized(spark: SparkSession, root: str) -> DataFrame:
    """The 22 features standardised to zero mean and unit sample deviation."""
    pages = page_rows(spark, root)
    return features.standardize_array(pages, "x", "scaled").select("page_id", "label", "scaled")


PAGE_BINARY_METRICS_SQL = """
WITH s AS (
  SELECT COALESCE(metrics[1], 0.0) AS s, label FROM page_features
), g AS (
  SELECT s, COUNT_IF(label = 1) AS pos, COUNT_IF(label <> 1) AS neg FROM s GROUP BY s
), tot AS (
  SELECT SUM(pos) AS P, SUM(neg) AS N FROM g
), c AS (
  SELECT s, pos, neg,
         SUM(pos) OVER (ORDER BY s DESC) AS cp, SUM(neg) OVER (ORDER BY s DESC) AS cn,
         SUM(neg) OVER (ORDER BY s DESC) - neg AS cn_before
  FROM g
), pr AS (
  SELECT cp / P AS r, cp / (cp + cn) AS p,
         LAG(cp / P, 1, 0.0) OVER (ORDER BY s DESC) AS r0,
         LAG(cp / (cp + cn), 1, 1.0) OVER (ORDER BY s DESC) AS p0
  FROM c, tot
)
SELECT CAST((SELECT COUNT(*) FROM s) AS BIGINT) AS rows,
       CAST((SELECT COUNT_IF((CASE WHEN s > 0.5 THEN 1 ELSE 0 END) = label) FROM s) AS BIGINT) AS correct,
       (SELECT COUNT_IF((CASE WHEN s > 0.5 THEN 1 ELSE 0 END) = label) FROM s) / (SELECT COUNT(*) FROM s) AS accuracy,
       CASE WHEN (SELECT P FROM tot) = 0 OR (SELECT N FROM tot) = 0 THEN NULL
            ELSE (SELECT SUM(pos * (N - cn_before - neg) + 0.5 * pos * neg) FROM c, tot) / ((SELECT P FROM tot) * (SELECT N FROM tot))
       END AS roc_area,
       CASE WHEN (SELECT P FROM tot) = 0 OR (SELECT N FROM tot) = 0 THEN NULL
            ELSE (SELECT SUM((r - r0) * (p + p0) / 2) FROM pr) END AS pr_area
"""


def page_binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy at 0.5, exact ROC area and PR area of the first page feature as a score."""
    pages = page_rows(spark, root).select(F.get("x", 0).alias("s"), "label")
    (report,) = metrics.binary_report(pages, "label", {"s": F.when(F.col("s") > 0.5, 1).otherwise(0)})
    roc, pr = metrics.exact_curve_areas(pages, "s", "label")
    return metrics.rows_to_df(
        spark,
        [{"rows": report["rows"], "correct": report["correct"], "accuracy": report["accuracy"], "roc_area": roc, "pr_area": pr}],
        "rows bigint, correct bigint, accuracy double, roc_area double, pr_area double",
    )


PAGE_THRESHOLD_CURVE_SQL = """
WITH s AS (SELECT COALESCE(metrics[1], 0.0) AS s, label = 1 AS y FROM page_features),
t AS (SELECT unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.999]) AS threshold),
c AS (
  SELECT threshold, CAST(COUNT_IF(s > threshold AND y) AS BIGINT) AS tp, CAST(COUNT_IF(s > threshold AND NOT y) AS BIGINT) AS fp,
         CAST(COUNT_IF(NOT s > threshold AND y) AS BIGINT) AS fn, CAST(COUNT_IF(NOT s > threshold AND NOT y) AS BIGINT) AS tn
  FROM t, s GROUP BY threshold
)
SELECT CAST(threshold AS DOUBLE) AS threshold, tp, fp, fn, tn,
       tp / NULLIF(tp + fn, 0) AS recall, tp / NULLIF(tp + fp, 0) AS precision,
       fp / NULLIF(fp + tn, 0) AS fpr, tp / NULLIF(tp + fn, 0) AS tpr
FROM c
"""


def page_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """Counts and rates of the first page feature as a score at fixed thresholds."""
    pages = page_rows(spark, root).select(F.get("x", 0).alias("s"), "label")
    return metrics.threshold_table(pages, "s", "label")


def _weights_df(spark: SparkSession, w) -> DataFrame:
    return metrics.rows_to_df(
        spark, [{"feature": j + 1, "weight": float(v)} for j, v in enumerate(w)], "feature int, weight double"
    )


def page_logistic_gd_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights of ten full-batch logistic gradient steps on the raw features."""
    pages = page_rows(spark, root)
    w = gd.train(pages, "label", [gd.Setting("x", N_FEATURES)], steps=10)
    return _weights_df(spark, w[(0, 10)])


def page_svm_gd_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights of ten full-batch hinge-loss gradient steps with L2 0.01 on the raw features."""
    pages = page_rows(spark, root)
    w = gd.train(pages, "label", [gd.Setting("x", N_FEATURES, loss="hinge", l2=0.01)], steps=10)
    return _weights_df(spark, w[(0, 10)])


def _bayes(features_col: str, smoothing: float, tag: str) -> NaiveBayes:
    return NaiveBayes(
        smoothing=smoothing,
        modelType="multinomial",
        featuresCol=features_col,
        labelCol="label_d",
        predictionCol=f"pred_{tag}",
        rawPredictionCol=f"raw_{tag}",
        probabilityCol=f"prob_{tag}",
    )


def _tree(impurity: str, depth: int, tag: str, features_col: str = "v", bins: int = 32) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        impurity=impurity,
        maxDepth=depth,
        maxBins=bins,
        featuresCol=features_col,
        labelCol="label_d",
        predictionCol=f"pred_{tag}",
        rawPredictionCol=f"raw_{tag}",
        probabilityCol=f"prob_{tag}",
        seed=7,
    )


def _ml_frame(pages: DataFrame) -> DataFrame:
    return pages.withColumn("label_d", F.col("label").cast("double")).withColumn("v", array_to_vector("x")).withColumn(
        "v_pos", array_to_vector(clamp_negative_array("x"))
    )


PAGE_NAIVE_BAYES_SQL = """
WITH v AS (
  SELECT label, f, GREATEST(COALESCE(metrics[f], 0.0), 0.0) AS x FROM page_features, range(1, 23) t(f)
), cls AS (
  SELECT label, COUNT(*) AS nc FROM page_features GROUP BY label
), sums AS (
  SELECT label, f, SUM(x) AS s FROM v GROUP BY label, f
), tot AS (
  SELECT label, SUM(s) AS sc FROM sums GROUP BY label
)
SELECT CAST(sums.label AS INTEGER) AS class, CAST(sums.f AS INTEGER) AS feature,
       ln((cls.nc + 1.0) / ((SELECT COUNT(*) FROM page_features) + 2.0)) AS log_prior,
       ln((sums.s + 1.0) / (tot.sc + 22.0)) AS log_theta
FROM sums JOIN cls ON sums.label = cls.label JOIN tot ON sums.label = tot.label
"""


def page_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Class log priors and per-feature log probabilities of multinomial naive Bayes (smoothing 1)."""
    frame = _ml_frame(page_rows(spark, root))
    model = _bayes("v_pos", 1.0, "nb").fit(frame)
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    rows = [
        {"class": c, "feature": j + 1, "log_prior": float(pi[c]), "log_theta": float(theta[c][j])}
        for c in range(len(pi))
        for j in range(theta.shape[1])
    ]
    return metrics.rows_to_df(spark, rows, "class int, feature int, log_prior double, log_theta double")


def _report_df(spark: SparkSession, reports: list[dict]) -> DataFrame:
    return metrics.rows_to_df(
        spark,
        [{"model": r["model"], "accuracy": r["accuracy"], "pr_area": r["pr_area"], "roc_area": r["roc_area"]} for r in reports],
        "model string, accuracy double, pr_area double, roc_area double",
    )


def page_classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Training-set accuracy, PR area and ROC area of logistic, SVM, naive Bayes and tree classifiers."""
    frame = _ml_frame(page_rows(spark, root))
    w = gd.train(
        frame,
        "label",
        [gd.Setting("x", N_FEATURES, "logistic"), gd.Setting("x", N_FEATURES, "hinge", l2=0.01)],
        steps=10,
    )
    nb, tree = tuning.fit_many([_bayes("v_pos", 1.0, "nb"), _tree("entropy", 5, "tree")], frame)
    scored = tuning.transform_all(frame, [nb, tree])
    preds = {
        "logistic": gd.predict("x", w[(0, 10)]),
        "svm": gd.predict("x", w[(1, 10)]),
        "naive_bayes": F.col("pred_nb").cast("int"),
        "tree": F.col("pred_tree").cast("int"),
    }
    return _report_df(spark, metrics.binary_report(scored, "label", preds))


def _scaled_sets(pages: DataFrame) -> tuple[DataFrame, int]:
    """Pages with ``scaled`` (22 standardised numbers) and ``scaled_category`` (standardised indicators + numbers)."""
    cf = features.standardize_array(with_category_features(pages), "x", "scaled")
    mean, std = features.fit_standardizer(cf, "features")
    cf = cf.withColumn("scaled_category", features.apply_standardizer("features", mean, std))
    # The fitted vector has one slot per category indicator and per numeric feature.
    return cf, len(mean) - N_FEATURES


def page_feature_set_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Logistic steps on raw, scaled and scaled-plus-category features against Bayes on category alone."""
    frame, k = _scaled_sets(page_rows(spark, root))
    frame = frame.withColumn("label_d", F.col("label").cast("double")).withColumn("v_cat", array_to_vector("cat"))
    w = gd.train(
        frame,
        "label",
        [
            gd.Setting("x", N_FEATURES),
            gd.Setting("scaled", N_FEATURES),
            gd.Setting("scaled_category", k + N_FEATURES),
        ],
        steps=10,
    )
    nb = _bayes("v_cat", 1.0, "nb").fit(frame)
    scored = nb.transform(frame)
    preds = {
        "logistic_raw": gd.predict("x", w[(0, 10)]),
        "logistic_scaled": gd.predict("scaled", w[(1, 10)]),
        "logistic_scaled_category": gd.predict("scaled_category", w[(2, 10)]),
        "bayes_category": F.col("pred_nb").cast("int"),
    }
    return _report_df(spark, metrics.binary_report(scored, "label", preds))


def _roc_rows(frame: DataFrame, preds: dict) -> dict:
    return {r["model"]: r["roc_area"] for r in metrics.binary_report(frame, "label", preds)}


def page_logistic_iteration_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Training ROC area of logistic gradient descent on scaled features with category after 1, 5, 10 and 50 steps."""
    frame, k = _scaled_sets(page_rows(spark, root))
    counts = [1, 5, 10, 50]
    w = gd.train(frame, "label", [gd.Setting("scaled_category", k + N_FEATURES)], steps=max(counts), snapshots=counts)
    roc = _roc_rows(frame, {str(n): gd.predict("scaled_category", w[(0, n)]) for n in counts})
    return metrics.rows_to_df(
        spark, [{"iterations": n, "roc_area": roc[str(n)]} for n in counts], "iterations int, roc_area double"
    )


STEP_SIZES = (0.001, 0.01, 0.1, 1.0, 10.0)
L2_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0)


def page_logistic_step_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Training ROC area of ten logistic steps for several step sizes, all trained in the same passes."""
    frame, k = _scaled_sets(page_rows(spark, root))
    settings = [gd.Setting("scaled_category", k + N_FEATURES, step=a) for a in STEP_SIZES]
    w = gd.train(frame, "label", settings, steps=10)
    roc = _roc_rows(frame, {str(m): gd.predict("scaled_category", w[(m, 10)]) for m in range(len(settings))})
    return metrics.rows_to_df(
        spark,
        [{"step_size": a, "roc_area": roc[str(m)]} for m, a in enumerate(STEP_SIZES)],
        "step_size double, roc_area double",
    )


def page_logistic_l2_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Training ROC area of ten logistic steps for several L2 penalties, all trained in the same passes."""
    frame, k = _scaled_sets(page_rows(spark, root))
    settings = [gd.Setting("scaled_category", k + N_FEATURES, l2=lam) for lam in L2_VALUES]
    w = gd.train(frame, "label", settings, steps=10)
    roc = _roc_rows(frame, {str(m): gd.predict("scaled_category", w[(m, 10)]) for m in range(len(settings))})
    return metrics.rows_to_df(
        spark, [{"l2": lam, "roc_area": roc[str(m)]} for m, lam in enumerate(L2_VALUES)], "l2 double, roc_area double"
    )


HOLDOUT_L2_VALUES = (0.0, 0.001, 0.0025, 0.005, 0.01)
HOLDOUT_SEED = 123


def page_holdout_validation(spark: SparkSession, root: str) -> DataFrame:
    """Train and test ROC area of ten logistic steps per L2 value on a seeded 60/40 split of pages."""
    frame, k = _scaled_sets(page_rows(spark, root))
    frame = split_by_hash(frame, ["page_id"], [0.6, 0.4], ["train", "test"], HOLDOUT_SEED)
    train = frame.where(F.col("split") == "train")
    settings = [gd.Setting("scaled_category", k + N_FEATURES, l2=lam) for lam in HOLDOUT_L2_VALUES]
    w = gd.train(train, "label", settings, steps=10)
    preds = {}
    for m in range(len(settings)):
        p = gd.predict("scaled_category", w[(m, 10)])
        for part in ("train", "test"):
            preds[f"{m}_{part}"] = F.when(F.col("split") == part, p)
    # Rows of the other part have a null prediction; count each part separately.
    y = F.col("label") == 1
    terms = []
    for name, p in preds.items():
        part = name.split("_")[1]
        inpart = F.col("split") == part
        terms += [
            F.count_if(inpart & (p == 1) & y).alias(f"{name}_tp"),
            F.count_if(inpart & (p == 1) & ~y).alias(f"{name}_fp"),
            F.count_if(inpart & (p == 0) & y).alias(f"{name}_fn"),
            F.count_if(inpart & (p == 0) & ~y).alias(f"{name}_tn"),
        ]
    row = frame.agg(*terms).first()
    out = []
    for m, lam in enumerate(HOLDOUT_L2_VALUES):
        rec = {"l2": lam}
        for part in ("train", "test"):
            tp, fp, fn, tn = (int(row[f"{m}_{part}_{c}"]) for c in ("tp", "fp", "fn", "tn"))
            rec[f"{part}_rows"] = tp + fp + fn + tn
            rec[f"{part}_roc"] = metrics.scores_from_counts(tp, fp, fn, tn)["roc_area"]
        out.append(rec)
    return metrics.rows_to_df(
        spark, out, "l2 double, train_rows bigint, test_rows bigint, train_roc double, test_roc double"
    )


TREE_DEPTHS = (1, 2, 3, 4, 5, 10, 20)


def page_tree_depth_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Training ROC area of decision trees by impurity and maximum depth; fits run side by side."""
    frame = _ml_frame(page_rows(spark, root))
    grid = [(imp, d) for imp in ("entropy", "gini") for d in TREE_DEPTHS]
    models = tuning.fit_many([_tree(imp, d, f"{imp}_{d}") for imp, d in grid], frame)
    scored = tuning.transform_all(frame, models)
    roc = _roc_rows(scored, {f"{imp}_{d}": F.col(f"pred_{imp}_{d}").cast("int") for imp, d in grid})
    return metrics.rows_to_df(
        spark,
        [{"impurity": imp, "depth": d, "roc_area": roc[f"{imp}_{d}"]} for imp, d in grid],
        "impurity string, depth int, roc_area double",
    )


SMOOTHING_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0)


def page_bayes_smoothing_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Training ROC area of naive Bayes on category indicators for several smoothing values."""
    cf = with_category_features(page_rows(spark, root))
    frame = cf.withColumn("label_d", F.col("label").cast("double")).withColumn("v_cat", array_to_vector("cat"))
    models = tuning.fit_many([_bayes("v_cat", lam, f"nb{m}") for m, lam in enumerate(SMOOTHING_VALUES)], frame)
    scored = tuning.transform_all(frame, models)
    roc = _roc_rows(scored, {str(m): F.col(f"pred_nb{m}").cast("int") for m in range(len(SMOOTHING_VALUES))})
    return metrics.rows_to_df(
        spark,
        [{"smoothing": lam, "roc_area": roc[str(m)]} for m, lam in enumerate(SMOOTHING_VALUES)],
        "smoothing double, roc_area double",
    )


def fit_page_tree(frame: DataFrame) -> DecisionTreeClassificationModel:
    """Entropy decision tree of depth at most 5 on the raw page features."""
    return _tree("entropy", 5, "tree").fit(frame)


def page_tree_model_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The fitted page tree as a node table, read from the model's saved node data.

    Columns: node_id, prediction, impurity, gain, feature (1-based, null at a
    leaf), threshold (go left when the feature is at most it), left_child and
    right_child (null at a leaf), is_leaf.
    """
    frame = _ml_frame(page_rows(spark, root))
    model = fit_page_tree(frame)
    path = job_dir(spark, "page-tree")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data")
    leaf = F.col("leftChild") < 0
    return nodes.select(
        F.col("id").cast("int").alias("node_id"),
        F.col("prediction"),
        F.col("impurity"),
        F.when(~leaf, F.col("gain")).alias("gain"),
        F.when(~leaf, F.col("split.featureIndex") + 1).cast("int").alias("feature"),
        F.when(~leaf, F.get(F.col("split.leftCategoriesOrThreshold"), 0)).alias("threshold"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_child"),
        leaf.alias("is_leaf"),
    ).orderBy("node_id")


def page_model_save_reload(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the fitted page tree before saving and after reloading it, per page."""
    frame = _ml_frame(page_rows(spark, root))
    model = fit_page_tree(frame)
    path = job_dir(spark, "page-tree-model")
    model.save(path)
    reloaded = DecisionTreeClassificationModel.load(path)
    reloaded.setPredictionCol("pred_after").setRawPredictionCol("raw_after").setProbabilityCol("prob_after")
    scored = reloaded.transform(model.transform(frame))
    return scored.select(
        "page_id", F.col("pred_tree").cast("int").alias("before"), F.col("pred_after").cast("int").alias("after")
    )
