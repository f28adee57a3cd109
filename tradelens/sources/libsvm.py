"""Labelled vectors in text form (``label index:value ...``, indexes from 1)."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_libsvm(df: DataFrame, label: str, array_col: str, path: str, overwrite: bool = False) -> None:
    """Write rows as labelled text files under ``path`` (a new folder unless ``overwrite``).

    Every value is written, zeros too; readers of the format take a missing index for zero.
    """
    out = df.select(
        F.col(label).cast("double").alias("label"),
        array_to_vector(F.col(array_col)).alias("features"),
    )
    out.write.mode("overwrite" if overwrite else "errorifexists").format("libsvm").save(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read sparse labelled text as ``label`` (double) and ``features`` (dense array of ``num_features``)."""
    raw = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return raw.select("label", vector_to_array("features").alias("features"))
