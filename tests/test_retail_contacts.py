import os

import pytest


def test_day_key_examples(spark):
    from tradelens.functions.columns import day_key

    df = spark.createDataFrame([("20240305101500",), ("202403051015007",), (" 20240305101500 ",)], "sold_at string")
    assert [x[0] for x in df.select(day_key("sold_at")).collect()] == [20240305] * 3


def test_avg_price_examples(spark):
    from tradelens.operators.retail import shop_avg_price

    df = spark.createDataFrame(
        [("a", 1.0, 10.0), ("a", 3.0, 60.0), ("b", 1.0, 10.0), ("b", -1.0, -10.0)], "shop string, quantity double, amount double"
    )
    got = {row.shop: row.avg_price for row in shop_avg_price(df).collect()}
    assert got == {"a": 17.5, "b": None}
