"""Census income jobs: counts, missing-value fill, category encoding, a penalised classifier and its tuning."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.columns import hash_fraction, one_hot_array
from tradelens.ml import features, metrics
from tradelens.operators.tables import split_by_hash
from tradelens.session import checkpointed, read_table

NUMERIC = ("age", "fnlwgt", "capital_gain", "capital_loss", "hours_per_week")
TEXT = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
    "income",
)
COLUMNS = (
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
    "income",
)
# Categories without a one-hot vector: sex enters as its index, income is the label.
NOT_ONE_HOT = ("sex", "income")
# Values that replace the missing marker '?' per column.
MISSING_FILL = {"workclass": "Private", "occupation": "Prof-specialty", "native_country": "United-States"}
MISSING = "?"
SPLIT_SEED = 42


def _census(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "census_people").select(*COLUMNS)


CENSUS_GROUP_COUNTS_SQL = """
SELECT workclass, income, CAST(COUNT(*) AS BIGINT) AS people FROM census_people GROUP BY workclass, income
"""


def census_group_counts(spark: SparkSession, root: str) -> DataFrame:
    """People per (work class, income)."""
    return _census(spark, root).groupBy("workclass", "income").agg(F.count(F.lit(1)).alias("people"))


def fill_missing(df: DataFrame, fills: dict[str, str] = MISSING_FILL, marker: str = MISSING) -> DataFrame:
    """Replace values exactly equal to ``marker`` by a fixed value per column."""
    return df.select(
        *[
            F.when(F.col(c) == marker, F.lit(fills[c])).otherwise(F.col(c)).alias(c) if c in fills else F.col(c)
            for c in df.columns
        ]
    )


CENSUS_MISSING_FILL_SQL = """
SELECT age, CASE WHEN workclass = '?' THEN 'Private' ELSE workclass END AS workclass, fnlwgt, education,
       marital_status, CASE WHEN occupation = '?' THEN 'Prof-specialty' ELSE occupation END AS occupation,
       relationship, race, sex, capital_gain, capital_loss, hours_per_week,
       CASE WHEN native_country = '?' THEN 'United-States' ELSE native_country END AS native_country, income
FROM census_people
"""


def census_missing_fill(spark: SparkSession, root: str) -> DataFrame:
    """Census records with '?' filled in work class, occupation and native country."""
    return fill_missing(_census(spark, root))


CENSUS_CATEGORY_ENCODING_SQL = f"""
WITH f AS ({CENSUS_MISSING_FILL_SQL}),
pairs AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM f" for c in TEXT)}
), counts AS (
  SELECT column_name, value, CAST(COUNT(*) AS BIGINT) AS rows FROM pairs GROUP BY 1, 2
), ranked AS (
  SELECT column_name, value, rows,
         CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx,
         COUNT(*) OVER (PARTITION BY column_name) AS k
  FROM counts
)
SELECT column_name, value, idx, rows,
       CASE WHEN column_name IN ('sex', 'income') THEN NULL
            ELSE list_transform(range(k), lambda i: CASE WHEN i = idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] END AS one_hot
FROM ranked
"""


def census_category_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Frequency index of every text column of the filled table, with all-slot one-hot vectors."""
    table = features.multi_category_table(fill_missing(_census(spark, root)), TEXT)
    return table.select(
        "column_name",
        "value",
        "idx",
        "rows",
        F.when(F.col("column_name").isin(*NOT_ONE_HOT), F.lit(None)).otherwise(one_hot_array("idx", F.col("k"))).alias(
            "one_hot"
        ),
    )


def encoded_census(df: DataFrame) -> tuple[DataFrame, Pipeline]:
    """Filled census rows with ``features`` and ``label`` (the income index), and the fitted encoder.

    Text columns are indexed by falling frequency (ties alphabetical); all but
    sex and income are one-hot encoded with every slot kept; sex enters as
    its index.
    """
    filled = fill_missing(df)
    indexer = StringIndexer(
        inputCols=list(TEXT), outputCols=[f"{c}_idx" for c in TEXT], stringOrderType="frequencyDesc"
    )
    hot = [c for c in TEXT if c not in NOT_ONE_HOT]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in hot], outputCols=[f"{c}_vec" for c in hot], dropLast=False)
    assembler = VectorAssembler(
        inputCols=list(NUMERIC) + [f"{c}_vec" for c in hot] + ["sex_idx"], outputCol="features"
    )
    model = Pipeline(stages=[indexer, encoder, assembler]).fit(filled)
    out = model.transform(filled).withColumn("label", F.col("income_idx"))
    return out, model


def _split(encoded: DataFrame) -> DataFrame:
    return split_by_hash(encoded, list(COLUMNS), [0.8, 0.2], ["train", "test"], SPLIT_SEED)


def income_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Test recall, precision and false-positive rate at fixed thresholds of a penalised income classifier."""
    encoded, _ = encoded_census(_census(spark, root))
    parts = _split(encoded)
    train = parts.where(F.col("split") == "train")
    test = parts.where(F.col("split") == "test")
    model = LogisticRegression(regParam=0.01, elasticNetParam=0.0, maxIter=1000, fitIntercept=True).fit(train)
    scored = model.transform(test).select("label", F.get(vector_to_array("probability"), 1).alias("p"))
    scored = checkpointed(scored, "income-scores")
    roc, _ = metrics.exact_curve_areas(scored, "p", "label")
    table = metrics.threshold_table(scored, "p", "label")
    return table.select(
        "threshold", "recall", "precision", "fpr", F.lit(roc).cast("double").alias("test_roc")
    )


CV_L2_VALUES = (0.0001, 0.001, 0.005, 0.01, 0.05, 0.1, 0.5)


def income_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Mean five-fold ROC area of the income classifier per L2 value, on the training part."""
    encoded, _ = encoded_census(_census(spark, root))
    train = _split(encoded).where(F.col("split") == "train")
    train = train.withColumn("fold", F.floor(hash_fraction(list(COLUMNS), SPLIT_SEED + 1) * 5).cast("int"))
    lr = LogisticRegression(maxIter=1000, fitIntercept=True)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(CV_L2_VALUES)).build()
    cv = CrossValidator(
        estimator=lr,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"),
        numFolds=5,
        foldCol="fold",
        parallelism=8,
    )
    train = train.persist()
    try:
        model = cv.fit(train)
    finally:
        train.unpersist()
    means = [float(m) for m in model.avgMetrics]
    best = max(range(len(means)), key=lambda i: (means[i], -CV_L2_VALUES[i]))
    rows = [
        {"l2": lam, "mean_roc": means[i], "best": i == best} for i, lam in enumerate(CV_L2_VALUES)
    ]
    return metrics.rows_to_df(spark, rows, "l2 double, mean_roc double, best boolean")
