import os

import numpy as np
import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from tradelens.ml import metrics
from tradelens.plans import pages as q

SQL_CASES = [
    (q.page_category_index, q.PAGE_CATEGORY_INDEX_SQL),
    (q.page_category_features, q.PAGE_CATEGORY_FEATURES_SQL),
    (q.page_feature_summary, q.PAGE_FEATURE_SUMMARY_SQL),
    (q.page_features_standardized, q.PAGE_FEATURES_STANDARDIZED_SQL),
    (q.page_binary_metrics, q.PAGE_BINARY_METRICS_SQL),
    (q.page_threshold_curve, q.PAGE_THRESHOLD_CURVE_SQL),
    (q.page_naive_bayes, q.PAGE_NAIVE_BAYES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_page_jobs_match_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(job(spark, root), root, sql, digits=7)


def _numpy_gd(x, y, loss, steps, step=1.0, l2=0.0):
    w = np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        score = x @ w
        if loss == "logistic":
            with np.errstate(over="ignore"):
                r = 1.0 / (1.0 + np.exp(-score)) - y
        else:
            s = 2 * y - 1
            r = np.where(s * score < 1, -s, 0.0)
        g = x.T @ r / len(y)
        eta = step / np.sqrt(t)
        w = w * (1 - eta * l2) - eta * g
    return w


def _page_arrays(root):
    _, rows = duckdb_rows(root, "SELECT list_transform(metrics, lambda v: COALESCE(v, 0.0)), label FROM page_features")
    x = np.array([r[0] for r in rows], dtype=float)
    y = np.array([r[1] for r in rows], dtype=float)
    return x, y


def test_logistic_and_svm_weights_match_brute_force(spark, small):
    x, y = _page_arrays(small)
    got = np.array([r.weight for r in q.page_logistic_gd_weights(spark, small).orderBy("feature").collect()])
    assert np.allclose(got, _numpy_gd(x, y, "logistic", 10), rtol=1e-9, atol=1e-12)
    got = np.array([r.weight for r in q.page_svm_gd_weights(spark, small).orderBy("feature").collect()])
    assert np.allclose(got, _numpy_gd(x, y, "hinge", 10, l2=0.01), rtol=1e-9, atol=1e-12)


def test_binary_scores_reproduce_known_counts():
    s = metrics.scores_from_counts(3792, 3585, 4, 14)
    assert round(s["accuracy"], 6) == 0.514672
    assert round(s["roc_area"], 6) == 0.501418
    assert round(s["pr_area"], 6) == 0.756759


def test_purity_small_case(spark):
    counts = spark.createDataFrame(
        [(0, 0, 3), (0, 1, 2), (1, 0, 4), (1, 1, 1)], "label int, cluster int, n bigint"
    )
    row = metrics.purity_from_contingency(counts).first()
    assert round(row.purity, 6) == 0.4 and round(row.textbook_purity, 6) == 0.6


def test_model_save_reload_scores_the_same(spark, small):
    rows = q.page_model_save_reload(spark, small).collect()
    assert rows and all(r.before == r.after and r.before in (0, 1) for r in rows)


def test_sweeps_have_one_row_per_setting(spark, small):
    assert q.page_tree_depth_sweep(spark, small).count() == 14
    assert q.page_bayes_smoothing_sweep(spark, small).count() == 5
    for r in q.page_classifier_comparison(spark, small).collect():
        assert 0 <= r.accuracy <= 1 and 0 <= r.roc_area <= 1 and 0 <= r.pr_area <= 1


def test_tree_nodes_form_a_tree(spark, small):
    nodes = q.page_tree_model_nodes(spark, small).collect()
    ids = {n.node_id for n in nodes}
    children = [c for n in nodes if not n.is_leaf for c in (n.left_child, n.right_child)]
    assert len(children) == len(set(children)) and set(children) <= ids
    assert len(ids - set(children)) == 1


def _scaled_category(root):
    _, rows = duckdb_rows(
        root,
        "SELECT replace(category, '\"', ''), list_transform(metrics, lambda v: COALESCE(v, 0.0)), label FROM page_features",
    )
    cats = sorted({r[0] for r in rows})
    feats = np.array([[1.0 if r[0] == c else 0.0 for c in cats] + list(r[1]) for r in rows], dtype=float)
    sd = feats.std(axis=0, ddof=1)
    scaled = np.where(sd > 0, (feats - feats.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
    return scaled, np.array([r[2] for r in rows], dtype=float)


def _roc_of_weights(x, y, w):
    pred = (x @ w > 0).astype(float)
    tpr = ((pred == 1) & (y == 1)).sum() / (y == 1).sum()
    fpr = ((pred == 1) & (y == 0)).sum() / (y == 0).sum()
    return (1 + tpr - fpr) / 2


def test_gradient_sweeps_match_brute_force(spark, small):
    x, y = _scaled_category(small)
    l2 = {r.l2: r.roc_area for r in q.page_logistic_l2_sweep(spark, small).collect()}
    for lam, roc in l2.items():
        assert abs(roc - _roc_of_weights(x, y, _numpy_gd(x, y, "logistic", 10, l2=lam))) < 1e-12
    steps = {r.step_size: r.roc_area for r in q.page_logistic_step_sweep(spark, small).collect()}
    for a, roc in steps.items():
        assert abs(roc - _roc_of_weights(x, y, _numpy_gd(x, y, "logistic", 10, step=a))) < 1e-12
    its = {r.iterations: r.roc_area for r in q.page_logistic_iteration_sweep(spark, small).collect()}
    for n, roc in its.items():
        assert abs(roc - _roc_of_weights(x, y, _numpy_gd(x, y, "logistic", n))) < 1e-12


def _scores(y, pred):
    from tradelens.ml.metrics import scores_from_counts

    tp = int(((pred == 1) & (y == 1)).sum())
    fp = int(((pred == 1) & (y == 0)).sum())
    fn = int(((pred == 0) & (y == 1)).sum())
    tn = int(((pred == 0) & (y == 0)).sum())
    return scores_from_counts(tp, fp, fn, tn)


def test_classifier_comparison_rows_match_brute_force(spark, small):
    x, y = _page_arrays(small)
    got = {r.model: r for r in q.page_classifier_comparison(spark, small).collect()}
    xp = np.maximum(x, 0.0)
    log_prior = np.log(np.array([(y == c).sum() + 1.0 for c in (0, 1)]) / (len(y) + 2.0))
    sums = np.array([xp[y == c].sum(axis=0) for c in (0, 1)])
    log_theta = np.log((sums + 1.0) / (sums.sum(axis=1, keepdims=True) + x.shape[1]))
    post = log_prior[None, :] + xp @ log_theta.T
    expected = {
        "logistic": (x @ _numpy_gd(x, y, "logistic", 10) > 0).astype(float),
        "svm": (x @ _numpy_gd(x, y, "hinge", 10, l2=0.01) > 0).astype(float),
        "naive_bayes": (post[:, 1] > post[:, 0]).astype(float),
    }
    for name, pred in expected.items():
        want = _scores(y, pred)
        for key in ("accuracy", "roc_area", "pr_area"):
            assert abs(getattr(got[name], key) - want[key]) < 1e-9, (name, key)


def _bayes_predict(feats, y, lam):
    log_prior = np.log(np.array([(y == c).sum() + lam for c in (0, 1)]) / (len(y) + 2.0 * lam))
    sums = np.array([feats[y == c].sum(axis=0) for c in (0, 1)])
    log_theta = np.log((sums + lam) / (sums.sum(axis=1, keepdims=True) + feats.shape[1] * lam))
    post = log_prior[None, :] + feats @ log_theta.T
    return (post[:, 1] > post[:, 0]).astype(float)


def test_feature_sets_and_smoothing_match_brute_force(spark, small):
    x, y = _page_arrays(small)
    sc, _ = _scaled_category(small)
    _, rows = duckdb_rows(small, "SELECT replace(category, '\"', '') FROM page_features")
    cats = sorted({r[0] for r in rows})
    cat = np.array([[1.0 if r[0] == c else 0.0 for c in cats] for r in rows])
    sd = x.std(axis=0, ddof=1)
    scaled = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
    expected = {
        "logistic_raw": (x @ _numpy_gd(x, y, "logistic", 10) > 0).astype(float),
        "logistic_scaled": (scaled @ _numpy_gd(scaled, y, "logistic", 10) > 0).astype(float),
        "logistic_scaled_category": (sc @ _numpy_gd(sc, y, "logistic", 10) > 0).astype(float),
        "bayes_category": _bayes_predict(cat, y, 1.0),
    }
    got = {r.model: r for r in q.page_feature_set_comparison(spark, small).collect()}
    for name, pred in expected.items():
        want = _scores(y, pred)
        assert abs(got[name].accuracy - want["accuracy"]) < 1e-9, name
        assert abs(got[name].roc_area - want["roc_area"]) < 1e-9, name
    for r in q.page_bayes_smoothing_sweep(spark, small).collect():
        assert abs(r.roc_area - _scores(y, _bayes_predict(cat, y, r.smoothing))["roc_area"]) < 1e-9


def test_holdout_rates_match_brute_force(spark, small):
    from tradelens.operators.tables import split_by_hash

    x, y = _scaled_category(small)
    pages = q.page_rows(spark, small)
    parts = split_by_hash(pages, ["page_id"], [0.6, 0.4], ["train", "test"], q.HOLDOUT_SEED)
    split = {r.page_id: r.split for r in parts.select("page_id", "split").collect()}
    _, ids = duckdb_rows(small, "SELECT page_id FROM page_features")
    train = np.array([split[i] == "train" for (i,) in ids])
    rows = q.page_holdout_validation(spark, small).collect()
    assert [r.l2 for r in rows] == list(q.HOLDOUT_L2_VALUES)
    for r in rows:
        w = _numpy_gd(x[train], y[train], "logistic", 10, l2=r.l2)
        assert (r.train_rows, r.test_rows) == (train.sum(), (~train).sum())
        assert abs(r.train_roc - _roc_of_weights(x[train], y[train], w)) < 1e-12
        assert abs(r.test_roc - _roc_of_weights(x[~train], y[~train], w)) < 1e-12


def test_tree_depth_sweep_equals_a_walk_down_the_nodes(spark, small):
    x, y = _page_arrays(small)
    nodes = {n.node_id: n for n in q.page_tree_model_nodes(spark, small).collect()}
    root = min(nodes)

    def predicted(row, depth):
        node = nodes[root]
        while depth and not node.is_leaf:
            node = nodes[node.left_child if row[node.feature - 1] <= node.threshold else node.right_child]
            depth -= 1
        return node.prediction

    rows = {(r.impurity, r.depth): r.roc_area for r in q.page_tree_depth_sweep(spark, small).collect()}
    # A tree grown less deep is the top of a deeper one.
    for depth in (1, 2, 3, 4, 5):
        pred = np.array([predicted(row, depth) for row in x])
        assert abs(rows["entropy", depth] - _scores(y, pred)["roc_area"]) < 1e-12


def test_curve_areas_match_brute_force(spark):
    rng = np.random.default_rng(5)
    s, y = rng.integers(0, 40, 500) / 7, rng.integers(0, 2, 500)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "s double, y int").repartition(7)
    roc, pr = metrics.exact_curve_areas(df, "s", "y")
    pos, neg = s[y == 1], s[y == 0]
    wins = (pos[:, None] > neg).sum() + 0.5 * (pos[:, None] == neg).sum()
    assert abs(roc - wins / (len(pos) * len(neg))) < 1e-12
    points = [(0.0, 1.0)] + [((pos >= t).mean(), y[s >= t].mean()) for t in sorted(set(s), reverse=True)]
    assert abs(pr - sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))) < 1e-12
    assert metrics.exact_curve_areas(df.where("y = 1"), "s", "y") == (None, None)
    assert metrics.exact_curve_areas(df.limit(0), "s", "y") == (None, None)
