"""Checks of ingested exports: keys without a match, and a catalogue of columns, each a function of (spark, root)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.tables import column_catalogue, unmatched_keys
from tradelens.session import read_table

#: Name of a link, the table and column that hold the key, and those in which it must occur.
LINKS = (
    ("cancel_order", "order_cancels", "order_id", "order_lines", "order_id"),
    ("line_offer", "order_lines", "vendor_item_id", "vendor_offers", "vendor_item_id"),
    ("line_delivery", "order_lines", "delivery_id", "deliveries", "delivery_id"),
    ("price_offer", "price_history", "vendor_item_id", "vendor_offers", "vendor_item_id"),
)
EXPORTS = (
    "order_lines order_cancels vendor_offers deliveries price_history shop_sales shop_stock "
    "retailer_orders contacts page_features census_people digit_samples"
).split()

EXPORT_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""
SELECT '{link}' AS link, COUNT(*) AS rows, COUNT(*) - COUNT(NULLIF({key}, 0)) AS no_key,
       COUNT(CASE WHEN missing THEN 1 END) AS unmatched_rows, COUNT(DISTINCT CASE WHEN missing THEN {key} END) AS unmatched_keys
FROM (SELECT {key}, {key} <> 0 AND NOT EXISTS (SELECT 1 FROM {other} o WHERE o.{other_key} = t.{key}) AS missing FROM {table} t)
"""
    for link, table, key, other, other_key in LINKS
)


def export_key_check(spark: SparkSession, root: str) -> DataFrame:
    """For each link between the marketplace exports: rows, rows without a key, and keys that lead nowhere."""
    found = [
        unmatched_keys(read_table(spark, root, table), key, read_table(spark, root, other), other_key).select(
            F.lit(link).alias("link"), "*"
        )
        for link, table, key, other, other_key in LINKS
    ]
    return reduce(DataFrame.unionByName, found)


def export_column_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types and missing values of all twelve export tables."""
    found = [column_catalogue(read_table(spark, root, name)).select(F.lit(name).alias("table_name"), "*") for name in EXPORTS]
    return reduce(DataFrame.unionByName, found)
