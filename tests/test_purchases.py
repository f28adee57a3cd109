import os
import random
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from tradelens.ml.text_bayes import ascii_words
from tradelens.operators import offers, purchases as ops, retail as retail_ops
from tradelens.plans import page_text


def test_price_leaders_equal_a_replay_of_all_changes(spark):
    rng = random.Random(3)
    item_of = {n: 0 if n < 20 else n % 4 for n in range(30)}
    changes = [(rng.randrange(32), rng.choice([None, 1.0, 2.0, 3.0, 4.0]), rng.randrange(40)) for _ in range(400)]
    expected = []
    for item in set(item_of.values()):
        now, last = {}, None
        for second in range(40):
            new = defaultdict(list)
            for offer, price, at in changes:
                if at == second and price is not None and item_of.get(offer) == item:
                    new[offer].append(price)
            now.update({offer: max(found) for offer, found in new.items()})
            leader = min(((price, offer) for offer, price in now.items()), default=None)
            if leader != last:
                expected.append([item, second, None, leader[1], f"v{leader[1]}", leader[0]])
                if last is not None:
                    expected[-2][2] = second
                last = leader
    rows = [(offer, price, datetime.fromtimestamp(at, timezone.utc)) for offer, price, at in changes]
    prices = spark.createDataFrame(rows + rows[:50], "vendor_item_id long, price double, changed_at timestamp")
    known = spark.createDataFrame([(i, n, f"v{n}") for n, i in item_of.items()], "item_id long, vendor_item_id long, vendor_id string")
    for fan_in in (2, 8, 64):
        found = offers.price_leaders(known, prices, fan_in).collect()
        got = [[r[0], r[1].timestamp(), r[2] and r[2].timestamp(), *r[3:]] for r in found]
        assert sorted(got, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    assert offers.price_leaders(known, prices.limit(0)).count() == offers.price_leaders(known.limit(0), prices).count() == 0


def test_stages_of_cancelled_orders(spark):
    day = lambda d: datetime(2024, 1, d, tzinfo=timezone.utc)
    # Order 1 has no delivery, 2 and 3 are delivered, 4 has one delivery under way, 5 names an unknown delivery.
    lines = [(1, 1, 20240101, 2, 0), (2, 2, 20240102, None, 20), (2, 2, 20240102, None, 20), (3, 3, 20240103, 1, 30)]
    lines += [(4, 4, 20240105, 1, 40), (4, 5, 20240104, -3, 41), (5, 6, 20240101, 1, 99), (6, 7, 20240101, 1, 30)]
    sent = [(20, day(3), day(5)), (30, day(4), day(6)), (40, day(5), day(6)), (41, day(6), None), (0, day(1), day(1))]
    cancels = [(1, day(9)), (2, day(2)), (2, day(9)), (3, day(6)), (4, day(20)), (5, day(3)), (77, day(1))]
    found = ops.order_fulfilment(
        spark.createDataFrame(lines, "order_id long, serial_no long, sale_day int, quantity int, delivery_id long"),
        spark.createDataFrame(sent, "delivery_id long, shipped_at timestamp, delivered_at timestamp"),
        spark.createDataFrame(cancels, "order_id long, requested_at timestamp"),
    )
    got = {r.order_id: (r.order_day, r.lines, r.units, r.cancel_stage) for r in found.collect()}
    assert got == {
        1: (20240101, 1, 2, "before_shipping"),
        2: (20240102, 1, 0, "before_shipping"),
        3: (20240103, 1, 1, "after_delivery"),
        4: (20240104, 2, -2, "in_delivery"),
        5: (20240101, 1, 1, "before_shipping"),
        6: (20240101, 1, 1, None),
    }


def test_price_response_ignores_the_unit_of_prices(spark):
    rows = [(i, 1, 1, 20240101 + i, float(2**i), 4 ** (3 - i)) for i in range(4)]
    rows += [(9, 1, 2, 20240101, 5.0, 3), (10, 1, 2, 20240102, 5.0, 9), (11, 2, 1, 20240101, -5.0, -3), (12, 1, None, 20240101, 5.0, 3)]
    lines = spark.createDataFrame(rows + rows[:2], "serial_no long, kind int, vendor_item_id long, sale_day int, price double, quantity int")
    for factor in (1.0, 1000.0):
        found = ops.price_response(lines.withColumn("price", F.col("price") * factor)).collect()
        assert [tuple(r) for r in found] == [(1, 4, -2.0)]


def test_stock_left_since_the_latest_count(spark):
    counts = [("A ", 1, 9, 20240130, "10:00:00"), ("A", 1, 7, 20240130, "10:00:00"), ("A", 1, -1, 20240131, "10:00:00"), ("A", 2, 5, 20240101, "00:00:00")]
    sold = [(1, "20240130100000", "A", "1", 1.0), (2, " 202401301000019", "A ", "1", 2.0), (2, " 202401301000019", "A ", "1", 2.0)]
    sold += [(3, "20240131000000", "A", "3", 1.0), (4, "20240103235959", "A", "2", 4.0), (5, "20241399000000", "A", "1", 9.0), (6, "", "A", "1", 9.0)]
    found = retail_ops.reorder_list(
        spark.createDataFrame(counts, "shop string, item_code int, quantity int, day int, time string"),
        spark.createDataFrame(sold, "sale_id long, sold_at string, shop string, item_code string, quantity double"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A", "1", "20240130100000", 7, 2.0, 5.0, 3 / 28, 5.0 / (3 / 28)),
        ("A", "2", "20240101000000", 5, 4.0, 1.0, 0.0, None),
    ]


def test_words_of_odd_texts(spark):
    # The Kelvin sign becomes an ASCII letter in lower case, but is none itself.
    texts = [("Ab-c9  D_e",), (None,), ("",), ("\u212a1 \u00e9t\u00e9",)]
    found = spark.createDataFrame(texts, "t string").select(ascii_words(F.col("t")).alias("w")).collect()
    assert [r.w for r in found] == [["ab", "c9", "d", "e"], [], [], ["1", "t"]]


def test_pages_without_readable_text(spark, scratch):
    pages = [(i, i % 2, text) for i, text in enumerate(['{"title":"a b","body":"a"}', "{oops", None, '{"title":null}', '{"title":"c"', "{}"])]
    spark.createDataFrame(pages, "page_id long, label int, boilerplate string").write.parquet(f"{scratch}/page_features.parquet")
    found = {r.page_id: r for r in page_text.page_text_classifier(spark, scratch).collect()}
    assert {i: r.words for i, r in found.items()} == {0: 3, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0}
    assert all(abs(r.score) < 1 for r in found.values())
