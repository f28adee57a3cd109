import numpy as np

from tradelens.ml import kmeans


def _points(spark):
    # Three well-separated made-up blobs plus repeated points.
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(c, 0.3, size=(40, 2)) for c in ([0, 0], [5, 5], [0, 6])] + [np.zeros((5, 2))])
    return spark.createDataFrame([(p.tolist(),) for p in pts], "x array<double>"), pts


def test_runs_report_the_cost_of_their_final_centres(spark):
    df, pts = _points(spark)
    runs = [kmeans.Run(3, s, init) for init in ("default", "plus_plus", "random") for s in (1, 2, 3)] + [kmeans.Run(2, 1)]
    fits = kmeans.fit_runs(df, "x", 2, runs, max_iter=30)
    for f in fits:
        d = ((pts[:, None, :] - f.centres[None]) ** 2).sum(axis=2).min(axis=1).sum()
        assert abs(d - f.cost) <= 1e-9 * max(d, 1.0)
        assert all(b <= a * (1 + 1e-12) for a, b in zip(f.costs_by_iteration, f.costs_by_iteration[1:]))
    assert min(f.cost for f in fits[:9]) < 0.2 * fits[-1].cost


def test_runs_do_not_depend_on_partitioning(spark):
    df, _ = _points(spark)
    runs = [kmeans.Run(3, 7), kmeans.Run(3, 7, "plus_plus"), kmeans.Run(3, 7, "random")]
    a = kmeans.fit_runs(df.coalesce(1), "x", 2, runs)
    b = kmeans.fit_runs(df.repartition(5), "x", 2, runs)
    for fa, fb in zip(a, b):
        assert np.allclose(np.sort(fa.centres, axis=0), np.sort(fb.centres, axis=0))


def test_partial_sums(spark):
    from pyspark.sql import functions as F

    from tradelens.ml.partials import sum_arrays

    df = spark.range(50).select(F.array(F.col("id").cast("double"), F.lit(1.0), F.lit(-2.5)).alias("g"))
    total = sum_arrays(df)
    assert np.allclose(total, [1225.0, 50.0, -125.0])


def test_degenerate_inputs(spark):
    # Made-up inputs: two distinct points repeated, and one point repeated.
    two = spark.createDataFrame([([0.0, 0.0],)] * 5 + [([1.0, 1.0],)] * 5, "x array<double>")
    one = spark.createDataFrame([([2.0, 3.0],)] * 6, "x array<double>")
    for df in (two, one):
        fits = kmeans.fit_runs(df, "x", 2, [kmeans.Run(3, 1), kmeans.Run(3, 1, "plus_plus"), kmeans.Run(3, 1, "random")])
        for f in fits:
            assert f.centres.shape == (3, 2) and abs(f.cost) < 1e-9


def test_equal_rows_count_in_random_starts(spark):
    # Made-up points: nine rows in ten are the same one.
    df = spark.createDataFrame([([0.0, 0.0],)] * 900 + [([float(i), 1.0],) for i in range(100)], "x array<double>")
    fits = kmeans.fit_runs(df, "x", 2, [kmeans.Run(1, seed, "random") for seed in range(200)], max_iter=0)
    assert 160 < sum(not fit.centres.any() for fit in fits) < 196


def test_points_are_packed_and_ties_go_to_the_first_centre(spark):
    # Made-up points; the first two centres are the same, and one point lies midway between the others.
    df = spark.createDataFrame([([0.0, 0.0],)] * 3 + [([float(i), 0.0],) for i in range(1, 5)], "x array<double>")
    packed = kmeans._packed_points(df, "x").collect()
    assert len(packed) == 1 and len(packed[0].w) == 5 * 8
    centres = [np.array([[0.0, 0.0], [0.0, 0.0], [4.0, 0.0]]), np.array([[1.0, 0.0]])]
    batch = [kmeans.pd.DataFrame([row.asDict() for row in packed])]
    (both,) = kmeans._lloyd_pass(centres, [True, True], 2)(batch)
    assert both["g"][0] == [3.0, 0.0, 0.0, 0.0, 7.0, 0.0, 5.0, 0.0, 2.0, 6.0] + [10.0, 0.0, 7.0, 3.0 + 0.0 + 1.0 + 4.0 + 9.0]
    (second,) = kmeans._lloyd_pass(centres, [False, True], 2)(batch)
    assert second["g"][0] == [0.0] * 10 + both["g"][0][10:]
