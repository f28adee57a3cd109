"""Euclidean k-means with many runs advancing together, one pass over the data per iteration.

A restart sweep, a choice of the best of several seeds or a sweep over k is a
set of independent k-means runs over the same rows.  Fitting them one model at
a time reads the data once per iteration per run; here every pass serves all
runs still moving: each partition assigns its rows to the nearest centre of
every run with NumPy and emits one vector of partial sums, counts and costs, and
``Summarizer`` adds those vectors in the JVM.  The cached rows are packed, some
thousand points to a row, so a pass reads matrices and no single values; the
distances to the centres of all runs come from one matrix product, the sums of
all clusters from another.  Centres,
counts and costs are model-sized and live on the driver between passes.

Starts are seeded and do not depend on partitioning: every row gets a 64-bit
key from a hash of its values, and the random numbers a run draws for a row
come from mixing that key with the run's seed.  Equal rows are one row with a
weight, which counts in every draw, sum and cost.

* ``random`` start: k distinct points, drawn in proportion to their weights.
* ``plus_plus`` start: k-means++, one centre per pass, each row chosen with
  probability proportional to its squared distance to the centres chosen so
  far (an exponential race: the smallest -ln(u) / d^2 wins).
* ``default`` (spread-out) start: k-means||, as ``pyspark.ml`` does by
  default: a first centre, then two steps that each draw every row with
  probability 2k d^2 / cost (about 2k rows per step), then a weighted
  k-means++ over those few candidates on the driver.  It takes a fixed
  number of passes (six) whatever k is.

For ``random`` and ``plus_plus`` each partition offers only its best
candidates per run; k-means|| draws about 4k + 1 candidates per run in
expectation.  A run stops when no centre
moves more than ``tol``, or after ``max_iter`` iterations; an empty cluster
keeps its centre.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.ml.partials import sum_arrays
from tradelens.session import checkpointed

MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


@dataclass(frozen=True)
class Run:
    k: int
    seed: int
    init: str = "default"  # "default" (k-means||), "plus_plus" or "random"


@dataclass
class Fit:
    centres: np.ndarray
    cost: float
    iterations: int
    costs_by_iteration: list[float]


def _mix(keys: np.ndarray, seed: int, salt: int) -> np.ndarray:
    """Uniform numbers in (0, 1) from row keys, a seed and a salt (splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        z = keys.astype(np.uint64) ^ np.uint64((seed * 0x9E3779B97F4A7C15 + salt * 0xBF58476D1CE4E5B9) & int(MASK))
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


#: Points that a pass works on at once, so that their distances stay in the processor's cache.
BLOCK_POINTS = 2048
#: A partition has at least the first number of points, if the table has, and about the second at most.
PARTITION_POINTS = (20_000, 200_000)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow function: each batch of points, weights and keys as one row of packed numbers."""
    for batch in batches:
        if len(batch):
            columns = (batch["x"].flatten(), batch["w"], batch["rk"])
            values = [pa.array([c.to_numpy(zero_copy_only=False).tobytes()], pa.binary()) for c in columns]
            yield pa.RecordBatch.from_arrays(values, names=["x", "w", "rk"])


def _packed_points(df: DataFrame, x: str) -> DataFrame:
    """The distinct points of ``df`` with their weights and keys, packed and spread over the cluster."""
    points = df.groupBy(F.col(x).alias("x")).agg(F.count(F.lit(1)).cast("double").alias("w"))
    rows = checkpointed(points.select(F.col("x").cast("array<double>").alias("x"), "w", F.xxhash64("x").alias("rk")))
    least, most = PARTITION_POINTS
    n = rows.count()
    parts = max(min(df.sparkSession.sparkContext.defaultParallelism, n // least), n // most, 1)
    return rows.repartition(parts).mapInArrow(_pack, "x binary, w binary, rk binary")


def _points(batches: Iterator[pd.DataFrame], dim: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Points, weights and keys of each packed row."""
    for pdf in batches:
        for x, w, keys in zip(pdf["x"], pdf["w"], pdf["rk"]):
            yield np.frombuffer(x).reshape(-1, dim), np.frombuffer(w), np.frombuffer(keys, dtype=np.uint64)


def _sq_dist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    d = (x * x).sum(axis=1)[:, None] - 2.0 * x @ c.T + (c * c).sum(axis=1)[None, :]
    return np.maximum(d, 0.0)


def _candidates(runs: Sequence[Run], chosen: list[np.ndarray | None], rnd: int, dim: int):
    """mapInPandas function: each partition's best start candidates per run for round ``rnd``."""

    def run(batches):
        best: dict[int, list[tuple[float, list[float]]]] = {}
        for x, w, keys in _points(batches, dim):
            for r, spec in enumerate(runs):
                race = -np.log(_mix(keys, spec.seed, rnd)) / w
                if spec.init == "random" or chosen[r] is None:
                    score = race
                    take = spec.k if spec.init == "random" else 1
                else:
                    d2 = _sq_dist(x, chosen[r]).min(axis=1)
                    with np.errstate(divide="ignore"):
                        score = np.where(d2 > 0, race / d2, np.inf)
                    take = 1
                idx = np.argsort(score, kind="stable")[:take]
                pool = best.setdefault(r, []) + [(float(score[i]), x[i].tolist()) for i in idx]
                pool.sort(key=lambda t: t[0])
                best[r] = pool[:take]
        rows = [(r, s, v) for r, pool in best.items() for s, v in pool]
        if rows:
            yield pd.DataFrame({"run": [r[0] for r in rows], "score": [r[1] for r in rows], "x": [r[2] for r in rows]})

    return run


def _costs(par: list[int], chosen: list[np.ndarray | None], dim: int):
    """mapInPandas function: per partition, each listed run's sum of squared distances to its centres so far."""

    def run(batches):
        acc = np.zeros(len(par))
        seen = False
        for x, w, _ in _points(batches, dim):
            seen = True
            for i, r in enumerate(par):
                acc[i] += _sq_dist(x, chosen[r]).min(axis=1) @ w
        if seen:
            yield pd.DataFrame({"g": [acc.tolist()]})

    return run


def _oversample(par: list[int], runs: Sequence[Run], chosen: list[np.ndarray | None], phi: np.ndarray, step: int,
                dim: int):
    """mapInPandas function: rows drawn with probability 2k d^2 / phi for each listed run (one k-means|| step)."""

    def run(batches):
        out_run, out_x = [], []
        for x, w, keys in _points(batches, dim):
            for i, r in enumerate(par):
                if phi[i] <= 0:
                    continue
                d2 = _sq_dist(x, chosen[r]).min(axis=1) * w
                u = _mix(keys, runs[r].seed, 1000 + step)
                for j in np.nonzero(u < 2.0 * runs[r].k * d2 / phi[i])[0]:
                    out_run.append(r)
                    out_x.append(x[j].tolist())
        if out_run:
            yield pd.DataFrame({"run": out_run, "x": out_x})

    return run


def _nearest_counts(par: list[int], cands: list[np.ndarray], dim: int):
    """mapInPandas function: per partition, for each listed run, rows nearest to each of its candidates."""

    def run(batches):
        acc = None
        for x, w, _ in _points(batches, dim):
            v = np.concatenate(
                [np.bincount(_sq_dist(x, cands[r]).argmin(axis=1), w, minlength=len(cands[r])) for r in par]
            ).astype(float)
            acc = v if acc is None else acc + v
        if acc is not None:
            yield pd.DataFrame({"g": [acc.tolist()]})

    return run


def _weighted_plus_plus(cands: np.ndarray, weights: np.ndarray, k: int, seed: int, iterations: int = 30) -> np.ndarray:
    """k centres from weighted candidates: k-means++ draws, then weighted Lloyd steps (all on the driver)."""
    rng = np.random.default_rng(seed)
    n = len(cands)
    w = np.maximum(weights, 0.0)
    if w.sum() == 0:
        w = np.ones(n)
    picks = [int(rng.choice(n, p=w / w.sum()))]
    d2 = ((cands - cands[picks[0]]) ** 2).sum(axis=1)
    while len(picks) < k:
        p = w * d2
        p = p / p.sum() if p.sum() > 0 else w / w.sum()
        i = int(rng.choice(n, p=p))
        picks.append(i)
        d2 = np.minimum(d2, ((cands - cands[i]) ** 2).sum(axis=1))
    centres = cands[picks].copy()
    for _ in range(iterations):
        a = _sq_dist(cands, centres).argmin(axis=1)
        for j in range(k):
            m = a == j
            if w[m].sum() > 0:
                centres[j] = (w[m, None] * cands[m]).sum(axis=0) / w[m].sum()
    return centres


PARALLEL_STEPS = 2


def _parallel_starts(rows: DataFrame, runs: Sequence[Run], chosen: list[np.ndarray | None], dim: int) -> None:
    """Complete the k-means|| starts of the ``default`` runs, whose first centre is already in ``chosen``."""
    par = [r for r, spec in enumerate(runs) if spec.init == "default"]
    if not par:
        return
    for step in range(1, PARALLEL_STEPS + 1):
        phi = sum_arrays(rows.mapInPandas(_costs(par, chosen, dim), "g array<double>"))
        drawn = rows.mapInPandas(
            _oversample(par, runs, chosen, phi, step, dim), "run int, x array<double>"
        ).collect()
        for r in par:
            new = [c.x for c in drawn if c.run == r]
            if new:
                chosen[r] = np.vstack([chosen[r], np.array(new, dtype=float)])
    # Candidates in a fixed order, so the driver-side draws do not depend on partitioning.
    for r in par:
        c = np.unique(chosen[r], axis=0)
        chosen[r] = c[np.lexsort(c.T[::-1])]
    counts = sum_arrays(rows.mapInPandas(_nearest_counts(par, chosen, dim), "g array<double>"))
    offset = 0
    for r in par:
        n = len(chosen[r])
        weights = counts[offset : offset + n]
        offset += n
        if n <= runs[r].k:
            extra = runs[r].k - n
            chosen[r] = np.vstack([chosen[r]] + [chosen[r][:1]] * extra) if extra else chosen[r]
        else:
            chosen[r] = _weighted_plus_plus(chosen[r], weights, runs[r].k, runs[r].seed)


def _lloyd_pass(centres: list[np.ndarray], active: list[bool], dim: int):
    """mapInPandas function: per partition, for every active run, cluster sums, counts and cost."""

    on = [r for r, wanted in enumerate(active) if wanted]
    stacked = np.concatenate([centres[r] for r in on])
    ends = np.cumsum([len(centres[r]) for r in on])

    def run(batches):
        sums, costs, seen = np.zeros((len(stacked), dim + 1)), np.zeros(len(on)), False
        heights = (stacked * stacked).sum(axis=1)[:, None]
        for points, weights, _ in _points(batches, dim):
            seen = True
            for start in range(0, len(points), BLOCK_POINTS):
                x, w = points[start : start + BLOCK_POINTS], weights[start : start + BLOCK_POINTS]
                # Squared distances less the points' own squares, which change no order.
                scores = heights - 2.0 * stacked @ x.T
                squares = (x * x).sum(axis=1)
                nearest = np.empty(scores.shape)
                for i, end in enumerate(ends):
                    mine = slice(end - len(centres[on[i]]), end)
                    best = scores[mine].min(axis=0)
                    nearest[mine] = scores[mine] == best
                    if nearest[mine].sum() != len(x):  # ties go to the first centre
                        nearest[mine] = np.arange(len(scores[mine]))[:, None] == scores[mine].argmin(axis=0)
                    costs[i] += np.maximum(best + squares, 0.0) @ w
                sums += nearest @ np.column_stack([x * w[:, None], w])
        if seen:
            parts = [np.zeros(len(c) * (dim + 1) + 1) for c in centres]
            for r, end, cost in zip(on, ends, costs):
                mine = sums[end - len(centres[r]) : end]
                parts[r] = np.concatenate([mine[:, :dim].ravel(), mine[:, dim], [cost]])
            yield pd.DataFrame({"g": [np.concatenate(parts).tolist()]})

    return run


def fit_runs(
    df: DataFrame, x: str, dim: int, runs: Sequence[Run], max_iter: int = 20, tol: float = 1e-4
) -> list[Fit]:
    """Fit every run on the rows of ``df`` (array column ``x`` of length ``dim``)."""
    rows = _packed_points(df, x).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.count()
        chosen: list[np.ndarray | None] = [None] * len(runs)
        rounds = max(r.k if r.init == "plus_plus" else 1 for r in runs)
        for rnd in range(rounds):
            need = [rnd < (r.k if r.init == "plus_plus" else 1) for r in runs]
            if not any(need):
                break
            cands = rows.mapInPandas(_candidates(runs, chosen, rnd, dim), "run int, score double, x array<double>")
            # Each run's best candidates of all partitions are picked in Spark.
            place = F.row_number().over(Window.partitionBy("run").orderBy("score", "x"))
            most = max(r.k if r.init == "random" else 1 for r in runs)
            cands = cands.withColumn("place", place).where(F.col("place") <= most)
            picked: dict[int, list[tuple[float, list[float]]]] = {}
            for c in cands.collect():
                picked.setdefault(c.run, []).append((c.score, c.x))
            for r, spec in enumerate(runs):
                if not need[r] or r not in picked:
                    continue
                take = spec.k if spec.init == "random" else 1
                best = sorted(picked[r], key=lambda t: t[0])[:take]
                # With fewer distinct points than centres, points serve again.
                new = np.resize(np.array([v for _, v in best], dtype=float), (take, dim))
                chosen[r] = new if chosen[r] is None else np.vstack([chosen[r], new])
        _parallel_starts(rows, runs, chosen, dim)
        centres = [np.asarray(c, dtype=float) for c in chosen]
        moving = [True] * len(runs)
        measure = [True] * len(runs)
        iterations = [0] * len(runs)
        history: list[list[float]] = [[] for _ in runs]
        for it in range(max_iter + 1):
            flat = sum_arrays(rows.mapInPandas(_lloyd_pass(centres, measure, dim), "g array<double>"))
            offset = 0
            updated = [False] * len(runs)
            for r, c in enumerate(centres):
                k = len(c)
                block = flat[offset : offset + k * dim + k + 1]
                offset += k * dim + k + 1
                if not measure[r]:
                    continue
                history[r].append(float(block[-1]))
                if not moving[r] or it == max_iter:
                    continue
                sums = block[: k * dim].reshape(k, dim)
                counts = block[k * dim : k * dim + k]
                new = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1.0)[:, None], c)
                moved = float(np.sqrt(((new - c) ** 2).sum(axis=1)).max()) if k else 0.0
                centres[r] = new
                iterations[r] += 1
                updated[r] = True
                if moved <= tol:
                    moving[r] = False
            # The next pass measures runs that are still moving and those updated once more.
            measure = [m or u for m, u in zip(moving, updated)]
            if not any(measure):
                break
        return [Fit(centres[r], history[r][-1], iterations[r], history[r]) for r in range(len(runs))]
    finally:
        rows.unpersist()
