"""Purchase jobs: order fulfilment, items bought together, price response, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import purchases
from tradelens.session import read_table

ORDER_FULFILMENT_SQL = """
WITH lines AS (SELECT DISTINCT ON (serial_no) * FROM order_lines),
orders AS (
  SELECT order_id, MIN(sale_day) AS order_day, COUNT(*) AS lines, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
  FROM lines GROUP BY 1
), trips AS (
  SELECT order_id, MIN(shipped_at) AS shipped_at,
         CASE WHEN COUNT(delivered_at) = COUNT(*) THEN MAX(delivered_at) END AS delivered_at
  FROM (SELECT DISTINCT order_id, delivery_id FROM lines WHERE delivery_id <> 0) JOIN deliveries USING (delivery_id) GROUP BY 1
), cancelled AS (SELECT order_id, MIN(requested_at) AS cancelled_at FROM order_cancels GROUP BY 1)
SELECT o.order_id, order_day, lines, units, shipped_at, delivered_at, cancelled_at,
       CASE WHEN cancelled_at IS NULL THEN NULL
            WHEN t.order_id IS NULL OR cancelled_at < shipped_at THEN 'before_shipping'
            WHEN delivered_at IS NULL OR delivered_at > cancelled_at THEN 'in_delivery'
            ELSE 'after_delivery' END AS cancel_stage
FROM orders o LEFT JOIN trips t ON o.order_id = t.order_id LEFT JOIN cancelled c ON o.order_id = c.order_id
"""


def order_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    """Every order from sale through shipping and delivery to its first cancellation."""
    return purchases.order_fulfilment(
        read_table(spark, root, "order_lines"), read_table(spark, root, "deliveries"), read_table(spark, root, "order_cancels")
    )


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, item_id FROM order_lines WHERE kind = 1),
orders AS (SELECT item_id, COUNT(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, COUNT(*) AS orders_both
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item_id < b.item_id GROUP BY 1, 2
)
SELECT item_a, item_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       orders_both * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN orders a ON item_a = a.item_id JOIN orders b ON item_b = b.item_id
"""


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Items that customers buy together in one order, and how much more often than by chance."""
    return purchases.items_together(read_table(spark, root, "order_lines"))


ITEM_PRICE_RESPONSE_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (serial_no) * FROM order_lines
  WHERE kind = 1 AND vendor_item_id IS NOT NULL AND price > 0 AND quantity > 0
), daily AS (
  SELECT vendor_item_id, sale_day, SUM(quantity) AS units, AVG(price) AS price FROM lines GROUP BY 1, 2
)
SELECT vendor_item_id, COUNT(*) AS days, ROUND(REGR_SLOPE(LN(units), LN(price)), 6) AS elasticity
FROM daily GROUP BY 1 HAVING MAX(price) - MIN(price) >= MIN(price) * 1e-6
"""


def item_price_response(spark: SparkSession, root: str) -> DataFrame:
    """Price elasticity of every vendor item's daily units."""
    return purchases.price_response(read_table(spark, root, "order_lines"))
