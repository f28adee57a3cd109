"""Evaluation of scored tables: confusion counts, curve areas, threshold tables, cluster purity.

Counting metrics for many models or thresholds are computed in one
aggregate over the scored rows.  Exact areas under the curves of a continuous
score come from one distributed sort of the distinct scores.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.session import checkpointed


def confusion_counts(df: DataFrame, label: str, predictions: Mapping[str, Column]) -> dict[str, tuple[int, int, int, int]]:
    """(tp, fp, fn, tn) of each 0/1 prediction column against a 0/1 label, in one pass."""
    y = F.col(label) == 1
    terms = []
    for name, p in predictions.items():
        pos = p == 1
        terms += [
            F.count_if(pos & y).alias(f"{name}__tp"),
            F.count_if(pos & ~y).alias(f"{name}__fp"),
            F.count_if(~pos & y).alias(f"{name}__fn"),
            F.count_if(~pos & ~y).alias(f"{name}__tn"),
        ]
    row = df.agg(*terms).first()
    return {name: tuple(int(row[f"{name}__{k}"]) for k in ("tp", "fp", "fn", "tn")) for name in predictions}


def _ratio(a: float, b: float) -> float | None:
    return None if b == 0 else a / b


def scores_from_counts(tp: int, fp: int, fn: int, tn: int) -> dict[str, float | None]:
    """Accuracy, ROC area and PR area of a 0/1 prediction.

    ROC area of a 0/1 score is ``(1 + TPR - FPR) / 2``.  The PR curve has one
    point per distinct score from the highest down and starts at recall 0,
    precision 1; areas are null when either class is absent.
    """
    n = tp + fp + fn + tn
    p = tp + fn
    neg = fp + tn
    acc = _ratio(tp + tn, n)
    if p == 0 or neg == 0:
        return {"accuracy": acc, "roc_area": None, "pr_area": None}
    tpr, fpr = tp / p, fp / neg
    roc = (1.0 + tpr - fpr) / 2.0
    base_precision = p / n
    points = [(0.0, 1.0)]
    if 0 < tp + fp < n:
        points.append((tpr, tp / (tp + fp)))
    points.append((1.0, base_precision))
    pr = sum((r2 - r1) * (p1 + p2) / 2.0 for (r1, p1), (r2, p2) in zip(points, points[1:]))
    return {"accuracy": acc, "roc_area": roc, "pr_area": pr}


def binary_report(df: DataFrame, label: str, predictions: Mapping[str, Column]) -> list[dict]:
    """One dict per model: name, rows, correct, accuracy, roc_area, pr_area."""
    out = []
    for name, (tp, fp, fn, tn) in confusion_counts(df, label, predictions).items():
        out.append({"model": name, "rows": tp + fp + fn + tn, "correct": tp + tn, **scores_from_counts(tp, fp, fn, tn)})
    return out


def exact_curve_areas(df: DataFrame, score: str, label: str) -> tuple[float | None, float | None]:
    """Exact ROC area (ties count half) and PR area with the curve starting at (0, 1).

    Rows are counted by score, and the distinct scores are sorted once, into
    ranges.  The counts above each range, two numbers for each partition, let all
    ranges add up their part of both areas side by side.  Both areas are null when
    either class is absent.
    """
    positive = F.col(label) == 1
    by_score = df.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(positive).alias("p"), F.count_if(~positive).alias("n")
    )
    ranges = checkpointed(by_score.repartitionByRange(F.desc("s")).withColumn("range", F.spark_partition_id()), "scores")
    totals = ranges.groupBy("range").agg(F.sum("p").alias("p"), F.sum("n").alias("n")).orderBy("range").collect()
    all_p, all_n = sum(r.p for r in totals), sum(r.n for r in totals)
    if not all_p or not all_n:
        return None, None
    starts, p, n = [], 0, 0
    for r in totals:
        starts.append((r.range, p, n))
        p, n = p + r.p, n + r.n
    above = df.sparkSession.createDataFrame(starts, "range int, p_above bigint, n_above bigint")
    order = Window.partitionBy("range").orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row for each shuffle partition.
    points = ranges.join(F.broadcast(above), "range").select(
        "p", "n", (F.col("p_above") + F.sum("p").over(order)).alias("tp"), (F.col("n_above") + F.sum("n").over(order)).alias("fp")
    )
    tp, fp, p, n = (F.col(c) for c in ("tp", "fp", "p", "n"))
    precision = F.try_divide(tp, tp + fp)
    precision_above = F.coalesce(F.try_divide(tp - p, tp - p + fp - n), F.lit(1.0))
    areas = points.agg(
        F.sum(n * (tp - p / 2)).alias("roc"), F.sum(p * (precision + precision_above) / 2).alias("pr")
    ).first()
    return areas.roc / (all_p * all_n), areas.pr / all_p


DEFAULT_THRESHOLDS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.999)


def threshold_table(df: DataFrame, score: str, label: str, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per threshold t (positive when score > t): tp, fp, fn, tn, recall, precision, fpr, tpr.

    The thresholds are exploded inside the scan and counted with partial
    aggregation, so the table is read once whatever the number of thresholds.
    """
    t = F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("threshold")
    rows = df.select(F.col(score).cast("double").alias("s"), (F.col(label) == 1).alias("y"), t)
    pos = F.col("s") > F.col("threshold")
    counts = rows.groupBy("threshold").agg(
        F.count_if(pos & F.col("y")).alias("tp"),
        F.count_if(pos & ~F.col("y")).alias("fp"),
        F.count_if(~pos & F.col("y")).alias("fn"),
        F.count_if(~pos & ~F.col("y")).alias("tn"),
    )
    return counts.select(
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("tpr"),
    )


def assign_nearest(
    df: DataFrame, x: str, centres: Sequence[Sequence[float]], ids: Sequence[int], id_col: str, dist_col: str
) -> DataFrame:
    """Add the id of the nearest of fixed centres and the squared distance to it; ties go to the earlier centre.

    The centres are one literal array; squared distances come from array
    higher-order functions, so the expression stays the same size whatever
    the number of centres and dimensions.
    """
    lit_centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    lit_ids = F.array(*[F.lit(int(i)) for i in ids])
    dists = F.transform(
        lit_centres,
        lambda c: F.aggregate(
            F.zip_with(F.col(x), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
        ),
    )
    with_d = df.withColumn("__dists", dists)
    best = F.array_min("__dists")
    pos = F.array_position(F.col("__dists"), best)
    return (
        with_d.withColumn(dist_col, best)
        .withColumn(id_col, F.element_at(lit_ids, pos.cast("int")))
        .drop("__dists")
    )


def purity_from_contingency(
    counts: DataFrame, label: str = "label", cluster: str = "cluster", n: str = "n", extra: Sequence[Column] = ()
) -> DataFrame:
    """Purity and textbook purity from a (label, cluster, n) contingency table, as one row.

    Every class names the cluster holding most of its samples; every named
    cluster keeps the class with the most samples among those naming it;
    purity is the kept counts over all samples.  Textbook purity sums each
    cluster's largest class count.  Ties go to the lowest id.  The input has
    one row per (class, cluster) pair, so it is bounded by classes x clusters.
    ``extra`` aggregates over the same table are added to the row.
    """
    pos = counts.where(F.col(n) > 0)
    by_class = Window.partitionBy(label).orderBy(F.col(n).desc(), F.col(cluster).asc())
    by_cluster = Window.partitionBy(cluster).orderBy(F.col(n).desc(), F.col(label).asc())
    flagged = pos.select(
        "*",
        (F.row_number().over(by_class) == 1).alias("named"),
        (F.row_number().over(by_cluster) == 1).alias("largest"),
    )
    among_named = Window.partitionBy(cluster, "named").orderBy(F.col(n).desc(), F.col(label).asc())
    kept = flagged.withColumn("kept", F.col("named") & (F.row_number().over(among_named) == 1))
    return kept.agg(
        (F.sum(F.when(F.col("kept"), F.col(n)).otherwise(0)) / F.sum(n)).alias("purity"),
        (F.sum(F.when(F.col("largest"), F.col(n)).otherwise(0)) / F.sum(n)).alias("textbook_purity"),
        *extra,
    )


def rows_to_df(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """A DataFrame from a few result rows (model-sized summaries such as weights or metrics).

    A NaN (an undefined metric, such as a rate over an empty group) becomes null.
    """
    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    data = [tuple(None if (isinstance(r[k], float) and math.isnan(r[k])) else r[k] for k in names) for r in rows]
    return spark.createDataFrame(data, schema)
