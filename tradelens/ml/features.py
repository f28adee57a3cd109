"""Feature preparation: category dictionaries, one-hot vectors, standardisation.

Category dictionaries are built with one grouped count per column; the
numbering window runs over the distinct values only (a category column has
few), never over the rows.  Standardisation statistics are one aggregate over
the rows; the resulting means and deviations are model-sized and are applied
as literal arrays inside a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import one_hot_array


def category_table(df: DataFrame, column: str, drop_last: bool = False, order: str = "frequency") -> DataFrame:
    """One row per distinct non-null value of ``column``: value, rows, idx, one_hot.

    ``order="frequency"`` numbers values by falling row count, ties by
    ascending text; ``order="alphabetical"`` numbers them by ascending text.
    ``one_hot`` has k slots, or k - 1 with ``drop_last`` (the last value then
    gets all zeros).
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    if order == "frequency":
        w = Window.orderBy(F.col("rows").desc(), F.col(column).asc())
    else:
        w = Window.orderBy(F.col(column).asc())
    indexed = counts.select(
        column,
        "rows",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("k"),
    )
    size = F.col("k") - 1 if drop_last else F.col("k")
    return indexed.select(column, "rows", "idx", one_hot_array("idx", size).alias("one_hot"))


def multi_category_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency dictionaries of several text columns from one scan.

    Rows ``(column_name, value, idx, rows, k)``; idx by falling row count,
    ties by ascending text, numbered within each column.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    ).alias("p")
    counts = (
        df.select(pairs)
        .select("p.column_name", "p.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.select(
        "column_name",
        "value",
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        "rows",
        F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int").alias("k"),
    )


def fit_standardizer(df: DataFrame, array_col: str) -> tuple[list[float], list[float]]:
    """Per-position mean and sample standard deviation of a fixed-length array column.

    Fitted with ``pyspark.ml``'s ``StandardScaler`` (one aggregate pass);
    returns the model's mean and std vectors.
    """
    vec = df.select(array_to_vector(F.col(array_col)).alias("v"))
    model = StandardScaler(inputCol="v", outputCol="s", withMean=True, withStd=True).fit(vec)
    return [float(x) for x in model.mean.toArray()], [float(x) for x in model.std.toArray()]


def apply_standardizer(c, mean: Sequence[float], std: Sequence[float]):
    """``(x - mean) / std`` per position; a position with deviation 0 gives 0."""
    m = F.array(*[F.lit(float(x)) for x in mean])
    s = F.array(*[F.lit(float(x)) for x in std])
    arr = F.col(c) if isinstance(c, str) else c
    return F.transform(
        arr,
        lambda x, i: F.when(F.get(s, i) == 0.0, F.lit(0.0)).otherwise((x - F.get(m, i)) / F.get(s, i)),
    )


def standardize_array(df: DataFrame, array_col: str, out_col: str, fit_on: DataFrame | None = None) -> DataFrame:
    """Standardise an array column with statistics fitted on ``fit_on`` (default: ``df`` itself)."""
    mean, std = fit_standardizer(fit_on if fit_on is not None else df, array_col)
    return df.withColumn(out_col, apply_standardizer(array_col, mean, std))

