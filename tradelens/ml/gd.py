"""Full-batch gradient descent for linear classifiers, one Spark job per step.

``pyspark.ml``'s linear estimators converge with L-BFGS or OWL-QN and have no
step size, so a fixed number of plain gradient steps cannot be expressed with
them.  This job keeps the weights on the driver (they are model-sized) and
computes each step's gradient over the cached rows: every partition sums its
rows' gradients with NumPy on Arrow batches (one small row per partition),
and one vector-valued Spark aggregate adds the partition sums.  The weights travel with the
task closure, so the generated code is the same on every step and nothing is
recompiled.
Several settings (step sizes, penalties) are trained side by side: every step
computes the gradients of all of them in the same pass, so a sweep of m
settings costs the scans of one.

Update at step t, with eta = step / sqrt(t) and g the mean gradient:
``w <- w * (1 - eta * l2) - eta * g``.  Logistic loss has gradient
``(sigmoid(w.x) - y) x``; hinge loss ``-s x`` where ``s (w.x) < 1`` with
``s = 2y - 1``, else 0.  No intercept, weights start at 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.ml.partials import sum_arrays
from tradelens.session import checkpointed


@dataclass(frozen=True)
class Setting:
    """One model to train: its feature array column and length, loss, step size and L2 penalty."""

    x: str
    dim: int
    loss: str = "logistic"
    step: float = 1.0
    l2: float = 0.0


def linear_score(x: str, w: Sequence[float]) -> Column:
    """``w . x`` as plain arithmetic on array elements, so it stays in generated code."""
    expr = F.lit(0.0)
    for j, wj in enumerate(w):
        if wj != 0.0:
            expr = expr + F.get(F.col(x), j) * F.lit(float(wj))
    return expr


def _partial_gradients(settings: Sequence[Setting], weights: Sequence[np.ndarray]):
    """A ``mapInPandas`` function: the gradient sums of every setting over one partition, as one row."""
    ws = [np.asarray(w, dtype=float) for w in weights]

    def run(batches):
        acc = None
        count = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            y = pdf["__y"].to_numpy(dtype=float)
            parts = []
            for s, w in zip(settings, ws):
                x = np.stack(pdf[s.x].to_numpy()).astype(float).reshape(len(pdf), s.dim)
                score = x @ w
                if s.loss == "logistic":
                    r = 0.5 * (1.0 + np.tanh(0.5 * score)) - y
                elif s.loss == "hinge":
                    sign = 2.0 * y - 1.0
                    r = np.where(sign * score < 1.0, -sign, 0.0)
                else:
                    raise ValueError(f"unknown loss {s.loss}")
                parts.append(x.T @ r)
            g = np.concatenate(parts)
            acc = g if acc is None else acc + g
            count += len(pdf)
        if acc is not None:
            yield pd.DataFrame({"g": [acc.tolist()], "n": [count]})

    return run


def train(
    df: DataFrame,
    y: str,
    settings: Sequence[Setting],
    steps: int,
    snapshots: Sequence[int] | None = None,
) -> dict[tuple[int, int], np.ndarray]:
    """Train every setting for ``steps`` full-batch steps, all settings sharing each pass.

    Returns weights keyed by (setting index, step) for each step in
    ``snapshots`` (default: the last step only).
    """
    snaps = set(snapshots or [steps])
    xs = sorted({s.x for s in settings})
    rows = checkpointed(df.select(*xs, F.col(y).cast("double").alias("__y"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = rows.count()
        weights = [np.zeros(s.dim) for s in settings]
        out: dict[tuple[int, int], np.ndarray] = {}
        for t in range(1, steps + 1):
            partial = rows.mapInPandas(_partial_gradients(settings, weights), "g array<double>, n bigint")
            flat = sum_arrays(partial)
            offset = 0
            for m, s in enumerate(settings):
                g = flat[offset : offset + s.dim] / max(n, 1)
                offset += s.dim
                eta = s.step / np.sqrt(t)
                weights[m] = weights[m] * (1.0 - eta * s.l2) - eta * g
                if t in snaps:
                    out[(m, t)] = weights[m].copy()
        return out
    finally:
        rows.unpersist()


def predict(x: str, w: Sequence[float]) -> Column:
    """1 when ``w . x > 0``, else 0."""
    return F.when(linear_score(x, w) > 0.0, F.lit(1)).otherwise(F.lit(0))
