"""Vendor jobs: prices in force, price leaders, offer ranks and scorecards, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import offers
from tradelens.plans.orders import CURRENT_VENDOR_OFFERS_SQL, ITEM_CANCEL_RATE_SQL
from tradelens.session import read_table

ORDER_PRICE_IN_FORCE_SQL = """
WITH changes AS (
  SELECT vendor_item_id, changed_at, MAX(price) AS price FROM price_history WHERE price IS NOT NULL GROUP BY 1, 2
)
SELECT l.serial_no, l.sale_day, l.vendor_item_id, l.price, c.price AS price_in_force, c.changed_at
FROM order_lines l ASOF LEFT JOIN changes c
  ON l.vendor_item_id = c.vendor_item_id
  AND strptime(CAST(l.sale_day AS VARCHAR), '%Y%m%d') + INTERVAL 1 DAY > c.changed_at
"""


def order_price_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with its vendor item's price at the end of the sale day, from the price history."""
    return offers.price_in_force(read_table(spark, root, "order_lines"), read_table(spark, root, "price_history"))


ITEM_OFFER_RANKING_SQL = f"""
WITH offers AS ({CURRENT_VENDOR_OFFERS_SQL}), rates AS ({ITEM_CANCEL_RATE_SQL}), latest AS (
  SELECT vendor_item_id, price,
         ROW_NUMBER() OVER (PARTITION BY vendor_item_id ORDER BY changed_at DESC, price DESC) AS nth
  FROM price_history WHERE price IS NOT NULL
), known AS (
  SELECT o.item_id, o.vendor_item_id, o.vendor_id, l.price, COALESCE(r.cancel_rate, 0) AS cancel_rate
  FROM offers o LEFT JOIN latest l ON o.vendor_item_id = l.vendor_item_id AND l.nth = 1
  LEFT JOIN rates r ON o.vendor_item_id = r.vendor_item_id
)
SELECT item_id, CAST(ROW_NUMBER() OVER (
         PARTITION BY item_id ORDER BY price NULLS LAST, cancel_rate, vendor_item_id) AS INTEGER) AS rank,
       vendor_item_id, vendor_id, price, cancel_rate
FROM known
"""


def item_offer_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The competing current offers of every item, ranked by price and cancellation rate."""
    return offers.offer_ranking(
        offers.current_offers(None, read_table(spark, root, "vendor_offers")),
        read_table(spark, root, "price_history"),
        read_table(spark, root, "order_lines"),
        read_table(spark, root, "order_cancels"),
    )


VENDOR_SCORECARD_SQL = f"""
WITH offers AS ({CURRENT_VENDOR_OFFERS_SQL}), lines AS (
  SELECT serial_no, ANY_VALUE(order_id) AS order_id, ANY_VALUE(vendor_item_id) AS vendor_item_id,
         ANY_VALUE(quantity) AS quantity, ANY_VALUE(delivery_id) AS delivery_id
  FROM order_lines GROUP BY serial_no
), sold AS (
  SELECT UPPER(TRIM(o.vendor_id, ' ')) AS vendor_id, o.vendor_item_id, l.serial_no, l.quantity, d.time_used,
         l.order_id IN (SELECT order_id FROM order_cancels WHERE duty = 'COM') AS cancelled
  FROM offers o LEFT JOIN lines l ON o.vendor_item_id = l.vendor_item_id
  LEFT JOIN deliveries d ON l.delivery_id = d.delivery_id AND d.delivery_id <> 0 AND d.time_used >= 0
), scores AS (
  SELECT vendor_id, COUNT(DISTINCT vendor_item_id) AS offers, COUNT(serial_no) AS lines,
         CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
         COUNT(CASE WHEN cancelled THEN serial_no END) AS cancelled_lines, AVG(time_used) AS mean_time_used
  FROM sold GROUP BY 1
), steps AS (SELECT *, (2000000 * cancelled_lines + lines) // NULLIF(2 * lines, 0) AS n FROM scores)
SELECT vendor_id, offers, lines, units, cancelled_lines,
       (n // 10000) || '.' || LPAD(CAST(n % 10000 AS VARCHAR), 4, '0') || '%' AS cancelled_percent, mean_time_used
FROM steps
"""


def vendor_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Offers, sales, cancelled share and delivery time of every vendor."""
    return offers.vendor_scorecard(
        offers.current_offers(None, read_table(spark, root, "vendor_offers")),
        read_table(spark, root, "order_lines"),
        read_table(spark, root, "order_cancels"),
        read_table(spark, root, "deliveries"),
    )


ITEM_PRICE_LEADERS_SQL = f"""
WITH offers AS ({CURRENT_VENDOR_OFFERS_SQL}), changes AS (
  SELECT vendor_item_id, changed_at, MAX(price) AS price FROM price_history WHERE price IS NOT NULL GROUP BY 1, 2
), moments AS (
  SELECT DISTINCT item_id, changed_at AS moment FROM offers JOIN changes USING (vendor_item_id)
), asked AS (
  SELECT m.item_id, m.moment, o.vendor_item_id, o.vendor_id FROM moments m JOIN offers o USING (item_id)
), leaders AS (
  SELECT a.item_id, a.moment, a.vendor_item_id, a.vendor_id, c.price
  FROM asked a ASOF JOIN changes c ON a.vendor_item_id = c.vendor_item_id AND a.moment >= c.changed_at
  QUALIFY ROW_NUMBER() OVER (PARTITION BY a.item_id, a.moment ORDER BY c.price, a.vendor_item_id) = 1
), starts AS (
  SELECT * FROM leaders
  QUALIFY (vendor_item_id, price) IS DISTINCT FROM LAG((vendor_item_id, price)) OVER (PARTITION BY item_id ORDER BY moment)
)
SELECT item_id, moment AS valid_from, LEAD(moment) OVER (PARTITION BY item_id ORDER BY moment) AS valid_to, vendor_item_id, vendor_id, price
FROM starts
"""


def item_price_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The offer with the lowest price of every item at any time, as a history of periods."""
    return offers.price_leaders(
        offers.current_offers(None, read_table(spark, root, "vendor_offers")), read_table(spark, root, "price_history")
    )
