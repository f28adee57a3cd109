import os

import numpy as np
import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from tradelens.plans import census as c
from tradelens.plans import digits as d

SQL_CASES = [
    (c.census_group_counts, c.CENSUS_GROUP_COUNTS_SQL),
    (c.census_missing_fill, c.CENSUS_MISSING_FILL_SQL),
    (c.census_category_encoding, c.CENSUS_CATEGORY_ENCODING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_census_jobs_match_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(job(spark, root), root, sql)


def _digit_arrays(root):
    _, rows = duckdb_rows(root, "SELECT pixels, label FROM digit_samples")
    return np.array([r[0] for r in rows], dtype=float), np.array([r[1] for r in rows])


def _brute_force_nearest_mean(x, y):
    labels = sorted(set(y.tolist()))
    means = np.array([x[y == k].mean(axis=0) for k in labels])
    d2 = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    pred = np.array(labels)[d2.argmin(axis=1)]
    return pred, d2.min(axis=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_centroid_confusion_matches_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    x, y = _digit_arrays(root)
    pred, _ = _brute_force_nearest_mean(x, y)
    rows = d.digit_centroid_confusion(spark, root).collect()
    assert len(rows) == 100
    got = {(r.label, r.predicted): r.n for r in rows}
    for a in range(10):
        for b in range(10):
            assert got[(a, b)] == int(((y == a) & (pred == b)).sum())
    acc = float((pred == y).mean())
    assert all(abs(r.accuracy - acc) < 1e-12 for r in rows)
    for r in rows:
        hits = int(((y == r.label) & (pred == r.label)).sum())
        for got, out_of in ((r.precision, pred), (r.recall, y)):
            all_of = int((out_of == r.label).sum())
            assert got is None if not all_of else abs(got - hits / all_of) < 1e-12
        if r.f1 is not None:
            assert abs(r.f1 - 2 * hits / int((pred == r.label).sum() + (y == r.label).sum())) < 1e-12


def test_cluster_purity_matches_brute_force(spark, small):
    x, y = _digit_arrays(small)
    pred, d2 = _brute_force_nearest_mean(x, y)
    row = d.digit_cluster_purity(spark, small).first()
    assert abs(row.cost - d2.sum()) <= 1e-6 * d2.sum()
    assert abs(row.rms - np.sqrt(d2.sum() / len(y))) <= 1e-6 * row.rms
    assert row.purity <= row.textbook_purity <= 1.0


def test_kmeans_sweep_and_study_laws(spark, small):
    x, _ = _digit_arrays(small)
    total = ((x - x.mean(axis=0)) ** 2).sum()
    sweep = d.digit_kmeans_k_sweep(spark, small).collect()
    assert [r.k for r in sweep] == list(range(2, 21))
    assert all(0 <= r.cost <= total * (1 + 1e-9) for r in sweep)
    study = d.digit_cluster_study(spark, small).collect()
    assert len(study) == 100 and sum(r.n for r in study) == len(x)
    assert study[0].purity <= study[0].textbook_purity <= 1.0


def test_libsvm_round_trip_is_exact(spark, small):
    got = sorted((r.label, tuple(r.features)) for r in d.digit_libsvm_round_trip(spark, small).collect())
    _, rows = duckdb_rows(small, d.DIGIT_LIBSVM_ROUND_TRIP_SQL)
    assert got == sorted((r[0], tuple(r[1])) for r in rows)


def test_income_jobs_laws(spark, small):
    rows = sorted(c.income_classifier(spark, small).collect(), key=lambda r: r.threshold)
    assert len(rows) == 11
    recalls = [r.recall for r in rows if r.recall is not None]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))
    cv = c.income_cross_validation(spark, small).collect()
    assert len(cv) == 7 and sum(r.best for r in cv) == 1
    assert all(0 <= r.mean_roc <= 1 for r in cv)


def test_classifier_comparison_laws(spark, small):
    rows = d.digit_classifier_comparison(spark, small).collect()
    assert {r.model for r in rows} == {"one_vs_rest", "tree", "forest"}
    assert len({r.test_rows for r in rows}) == 1
    assert all(0 <= r.accuracy <= 1 and 0 <= r.weighted_f1 <= 1 for r in rows)


# A recorded class x cluster contingency table of 10,992 pen-digit samples (rows: class 0-9, columns: cluster 0-9).
RECORDED_CONTINGENCY = [
    [1, 379, 14, 7, 2, 713, 0, 0, 25, 2],
    [333, 0, 9, 1, 642, 0, 88, 0, 0, 70],
    [1130, 0, 0, 0, 14, 0, 0, 0, 0, 0],
    [1, 0, 0, 1, 24, 0, 1027, 0, 0, 2],
    [1, 0, 51, 1046, 13, 0, 1, 0, 0, 32],
    [0, 0, 6, 0, 0, 0, 235, 624, 3, 187],
    [0, 0, 1052, 3, 0, 0, 0, 1, 0, 0],
    [903, 0, 1, 1, 154, 0, 78, 4, 1, 0],
    [32, 433, 6, 0, 0, 16, 106, 22, 436, 4],
    [9, 0, 1, 88, 82, 11, 199, 0, 1, 664],
]


def test_purity_of_the_recorded_table(spark):
    from tradelens.ml import metrics

    rows = [(a, b, n) for a, row in enumerate(RECORDED_CONTINGENCY) for b, n in enumerate(row)]
    counts = spark.createDataFrame(rows, "label int, cluster int, n bigint")
    assert sum(n for _, _, n in rows) == 10992
    got = metrics.purity_from_contingency(counts).first()
    assert round(got.purity, 6) == 0.667213
    assert round(got.textbook_purity, 6) == 0.706605


def test_standardize_and_frequency_index_examples(spark):
    from tradelens.ml import features

    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "x array<double>")
    got = [r.z for r in features.standardize_array(df, "x", "z").collect()]
    assert sorted(got) == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]
    letters = spark.createDataFrame([("c",), ("c",), ("b",), ("a",)], "v string")
    index = {r.v: r.idx for r in features.category_table(letters, "v").collect()}
    assert index == {"c": 0, "a": 1, "b": 2}
