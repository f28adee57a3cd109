from tradelens.plans import shops as s


def test_shop_segments_laws(spark, small):
    rows = s.shop_segments(spark, small).collect()
    n = s.shop_features(spark, small).count()
    assert len(rows) == n and len({r.shop for r in rows}) == n
    assert len({r.cluster for r in rows}) <= 3


def test_kmeans_sweeps_laws(spark, small):
    shops = s.shop_features(spark, small).collect()
    total = sum(sum(v * v for v in r.scaled) for r in shops)
    for r in s.shop_kmeans_k_sweep(spark, small).collect():
        assert 0 <= r.cost <= total * (1 + 1e-9)
    costs = [r.cost for r in sorted(s.shop_kmeans_iteration_sweep(spark, small).collect(), key=lambda r: r.max_iterations)]
    assert all(b <= a * (1 + 1e-9) for a, b in zip(costs, costs[1:]))
    rows = s.shop_kmeans_restart_sweep(spark, small).collect()
    for init in ("default", "random"):
        c = [r.cost for r in sorted((r for r in rows if r.init == init), key=lambda r: r.runs)]
        assert len(c) == 6 and all(b <= a for a, b in zip(c, c[1:]))
