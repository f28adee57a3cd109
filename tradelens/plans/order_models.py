"""Models over order lines: demand regression and scoring, cancellation classifier, hold-out regressions.

Least squares use ``pyspark.ml``'s ``LinearRegression`` with the ``auto``
solver: the normal equations are accumulated in one distributed pass and
solved on the driver (they are features x features), with a quasi-Newton
fallback when the features are collinear.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.columns import zero_if_null
from tradelens.ml import features, metrics
from tradelens.operators import orders as ops
from tradelens.operators.tables import split_by_hash
from tradelens.plans.orders import DEMAND_TRAINING_SET_SQL
from tradelens.session import checkpointed, job_dir, read_table
from tradelens.sources import libsvm

DEMAND_FEATURES = ("cancel_rate", "mean_price")
SPLIT_SEED = 7


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "order_lines"), read_table(spark, root, "order_cancels")


def fit_least_squares(df: DataFrame, features: list[str], label: str) -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no penalty."""
    assembled = VectorAssembler(inputCols=features, outputCol="v").transform(df)
    return LinearRegression(
        featuresCol="v", labelCol=label, regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="auto"
    ).fit(assembled)


def fit_demand_model(training: DataFrame) -> LinearRegressionModel:
    """Daily units on cancellation rate and mean price, unscaled."""
    return fit_least_squares(
        training.withColumn("y", F.col("total_quantity").cast("double")), list(DEMAND_FEATURES), "y"
    )


DEMAND_MODEL_SQL = f"""
WITH t AS ({DEMAND_TRAINING_SET_SQL}),
m AS (
  SELECT AVG(cancel_rate) AS a, AVG(mean_price) AS b, AVG(total_quantity) AS y,
         COVAR_POP(cancel_rate, cancel_rate) AS saa, COVAR_POP(mean_price, mean_price) AS sbb,
         COVAR_POP(cancel_rate, mean_price) AS sab, COVAR_POP(cancel_rate, total_quantity) AS say,
         COVAR_POP(mean_price, total_quantity) AS sby
  FROM t
), w AS (
  SELECT (say * sbb - sby * sab) / (saa * sbb - sab * sab) AS w1,
         (sby * saa - say * sab) / (saa * sbb - sab * sab) AS w2, a, b, y
  FROM m
)
SELECT 'intercept' AS term, y - w1 * a - w2 * b AS weight FROM w
UNION ALL SELECT 'cancel_rate', w1 FROM w
UNION ALL SELECT 'mean_price', w2 FROM w
"""


def demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares weights of daily units on cancellation rate and mean price."""
    training = ops.demand_training_set(*_tables(spark, root))
    model = fit_demand_model(training)
    coef = [float(c) for c in model.coefficients]
    rows = [{"term": "intercept", "weight": float(model.intercept)}] + [
        {"term": t, "weight": w} for t, w in zip(DEMAND_FEATURES, coef)
    ]
    return metrics.rows_to_df(spark, rows, "term string, weight double")


DEMAND_SCORING_SQL = f"""
WITH t AS ({DEMAND_TRAINING_SET_SQL}),
w AS (PIVOT ({DEMAND_MODEL_SQL}) ON term USING first(weight))
SELECT sale_day, vendor_item_id, CAST(total_quantity AS DOUBLE) AS actual,
       w.intercept + w.cancel_rate * t.cancel_rate + w.mean_price * t.mean_price AS predicted,
       total_quantity - (w.intercept + w.cancel_rate * t.cancel_rate + w.mean_price * t.mean_price) AS residual
FROM t, w
"""


def demand_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Actual, predicted and residual daily units of every training row under the fitted demand model."""
    training = ops.demand_training_set(*_tables(spark, root))
    model = fit_demand_model(training)
    w1, w2 = (float(c) for c in model.coefficients)
    predicted = F.lit(float(model.intercept)) + F.lit(w1) * F.col("cancel_rate") + F.lit(w2) * F.col("mean_price")
    actual = F.col("total_quantity").cast("double")
    return training.select(
        "sale_day",
        "vendor_item_id",
        actual.alias("actual"),
        predicted.alias("predicted"),
        (actual - predicted).alias("residual"),
    )


DEMAND_TRAINING_EXPORT_SQL = f"""
SELECT CAST(total_quantity AS DOUBLE) AS label, [cancel_rate, mean_price]::DOUBLE[] AS features
FROM ({DEMAND_TRAINING_SET_SQL})
"""


def demand_training_export(spark: SparkSession, root: str) -> DataFrame:
    """The demand training set written as sparse labelled text and read back."""
    training = ops.demand_training_set(*_tables(spark, root))
    path = job_dir(spark, "demand-training")
    libsvm.write_libsvm(
        training.select(
            F.col("total_quantity").cast("double").alias("label"),
            F.array(F.col("cancel_rate"), F.col("mean_price")).alias("x"),
        ),
        "label",
        "x",
        path,
    )
    return libsvm.read_libsvm(spark, path, len(DEMAND_FEATURES))


def cancellation_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and test accuracy of a logistic classifier of cancellation on standardised price and quantity."""
    rows = ops.cancel_flag_lines(*_tables(spark, root))
    parts = split_by_hash(rows, ["serial_no"], [0.8, 0.2], ["train", "test"], SPLIT_SEED).select(
        "split",
        F.col("cancelled").cast("double").alias("label"),
        F.array(F.col("price").cast("double"), F.col("quantity").cast("double")).alias("x"),
    )
    # The scaler, the classifier and the evaluation each read the joined lines.
    parts = checkpointed(parts, "cancelled-lines").select("split", "label", array_to_vector("x").alias("raw"))
    train = parts.where(F.col("split") == "train")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(train)
    model = LogisticRegression(maxIter=100, regParam=0.0).fit(scaler.transform(train))
    scored = model.transform(scaler.transform(parts))
    return (
        scored.groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        )
        .select("split", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"))
    )


REGRESSION_FEATURES = ("sale_day", "serial_no", "kind", "channel_code", "price")


def order_regression(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out least squares of quantity on five export fields, standardised with training statistics."""
    lines = read_table(spark, root, "order_lines")
    rows = lines.select(
        *[zero_if_null(c, 0).cast("double").alias(c) for c in REGRESSION_FEATURES],
        zero_if_null("quantity", 0).cast("double").alias("label"),
        F.col("serial_no").alias("line_key"),
    )
    parts = split_by_hash(rows, ["line_key"], [0.8, 0.2], ["train", "test"], SPLIT_SEED)
    parts = VectorAssembler(inputCols=list(REGRESSION_FEATURES), outputCol="raw").transform(parts)
    train = parts.where(F.col("split") == "train")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(train)
    model = LinearRegression(regParam=0.0, solver="auto").fit(scaler.transform(train))
    scored = model.transform(scaler.transform(parts))
    err = F.col("label") - F.col("prediction")
    test = F.col("split") == "test"
    return scored.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.sum(F.when(test, err * err)).alias("test_sse"),
    ).select(
        "train_rows", "test_rows", "test_sse", F.try_divide(F.col("test_sse"), F.col("test_rows")).alias("test_mse")
    )


QUANTITY_FEATURES = ("sale_day", "serial_no", "kind", "channel_code", "order_id", "price")


def quantity_model(spark: SparkSession, root: str) -> DataFrame:
    """Training sum and mean of squared errors of quantity on standardised export fields plus one-hot sale type.

    All sale-type indicators together with the intercept are collinear; one
    indicator is left out, which spans the same space, so the fitted values
    and the error are the same.
    """
    lines = read_table(spark, root, "order_lines")
    rows = lines.select(
        F.array(*[zero_if_null(c, 0).cast("double") for c in QUANTITY_FEATURES]).alias("raw"),
        "sale_type",
        zero_if_null("quantity", 0).cast("double").alias("label"),
    )
    scaled = features.standardize_array(rows, "raw", "scaled")
    # The empty sale type is a category of its own, so indicators come from the
    # dictionary table rather than from attribute-named one-hot metadata.
    dictionary = features.category_table(lines, "sale_type", drop_last=True).select("sale_type", "one_hot")
    data = scaled.join(dictionary, "sale_type", "inner").select(
        "label", array_to_vector(F.concat(F.col("scaled"), F.col("one_hot"))).alias("features")
    )
    model = LinearRegression(regParam=0.0, solver="auto").fit(data)
    err = F.col("label") - F.col("prediction")
    return model.transform(data).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("sse")
    ).select("rows", "sse", F.try_divide(F.col("sse"), F.col("rows")).alias("mse"))
