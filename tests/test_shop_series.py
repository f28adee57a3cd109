import math
import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from tradelens.operators import forecast
from tradelens.plans import digits
from tradelens.sources.generic import Export, load_text_exports


def test_forecast_learns_weekdays_and_never_looks_ahead(spark):
    start = date(2024, 1, 1)
    sold = lambda shop, i: {"a": 10.0, "b": 3.0}[shop] * (5 if i % 7 == 6 else 1)
    rows = [(shop, start + timedelta(days=i), sold(shop, i)) for shop in "ab" for i in range(70)]
    table = lambda rows: spark.createDataFrame(rows, "shop string, date date, units double")
    found = {(r.shop, r.day): r for r in forecast.weekly_forecast(table(rows)).collect()}
    sunday, monday = found["a", 20240317].forecast, found["a", 20240311].forecast
    assert sunday == pytest.approx(50, rel=0.1) and monday == pytest.approx(10, rel=0.1)
    changed = [(s, d, u if d < date(2024, 3, 4) else 1000.0) for s, d, u in rows]
    again = {(r.shop, r.day): r for r in forecast.weekly_forecast(table(changed)).collect()}
    assert all(again[k].forecast == found[k].forecast for k in found if k[1] <= 20240310)
    single = forecast.weekly_forecast(table([("a", start, 4.0)])).collect()
    assert len(single) == 14 and {r.forecast for r in single if r.actual is not None} == {0.0}
    assert forecast.weekly_forecast(table([])).count() == 0


def test_forest_nodes_give_samples_their_label(spark, small):
    trees = defaultdict(dict)
    for r in digits.digit_forest_nodes(spark, small).collect():
        trees[r.tree][r.node] = r
    assert sorted(trees) == list(range(20))
    depth = lambda nodes, n: 0 if nodes[n].feature is None else 1 + max(depth(nodes, nodes[n].left_node), depth(nodes, nodes[n].right_node))
    for nodes in trees.values():
        children = [c for r in nodes.values() for c in (r.left_node, r.right_node) if c is not None]
        assert sorted([0, *children]) == sorted(nodes) and depth(nodes, 0) <= 20
    samples = spark.read.parquet(f"{small}/digit_samples.parquet").collect()
    right = 0
    for sample in samples:
        votes = Counter()
        for nodes in trees.values():
            at = nodes[0]
            while at.feature is not None:
                at = nodes[at.left_node if sample.pixels[at.feature] <= at.threshold else at.right_node]
            votes[at.prediction] += 1
        right += min(votes, key=lambda v: (-votes[v], v)) == sample.label
    assert right >= 0.9 * len(samples)


def test_exports_of_differing_layout(spark, scratch):
    # Made-up contacts: bare and quoted empty fields, a lone space, a separator inside quotes.
    files = {"a": 'id|name|email\n1||NULL\n2| |""\n', "b": 'email,id,name\n,3,"x, ""y"""\n-,4,é\n'}
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as f:
            f.write(text)
    exports = [
        Export("csv", {"header": True, "delimiter": "|"}, f"{scratch}/a.csv"),
        Export("csv", {"header": True, "delimiter": ",", "escape": '"', "nullValue": "-"}, f"{scratch}/b.csv"),
    ]
    expected = {("1", "", "NULL"), ("2", " ", ""), ("3", 'x, "y"', ""), ("4", "é", None)}
    assert {tuple(r) for r in load_text_exports(spark, exports).collect()} == expected
    assert load_text_exports(spark, exports[::-1]).select("id", "name", "email").exceptAll(load_text_exports(spark, exports)).count() == 0
