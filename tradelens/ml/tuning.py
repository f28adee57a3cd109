"""Fitting several models over one cached input.

A parameter sweep is a set of independent Spark jobs; they are submitted from
a small thread pool so the cluster runs them side by side, the way
``CrossValidator(parallelism=...)`` does, while the input is read once into
the cache.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from tradelens.session import checkpointed


def fit_many(estimators: Sequence[Estimator], df: DataFrame, parallelism: int = 8) -> list[Model]:
    """Fit every estimator on ``df`` (checkpointed and cached for the duration), in submission order."""
    cached = checkpointed(df, "fit-input").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cached.count()
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(estimators)))) as pool:
            return list(pool.map(lambda e: e.fit(cached), estimators))
    finally:
        cached.unpersist()


def transform_all(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Apply several fitted models in one projection chain (each writes its own output columns)."""
    out = df
    for m in models:
        out = m.transform(out)
    return out
