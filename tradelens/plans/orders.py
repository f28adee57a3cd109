"""Order jobs over the marketplace tables, each a function of (spark, root).

``root`` is the folder holding the tables as ``<name>.parquet``.  The SQL
constants state the same results in plain SQL over views named after the
tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.ml import features
from tradelens.operators import offers
from tradelens.operators import orders as ops
from tradelens.operators import profiling, tables
from tradelens.session import job_dir, read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def _cancels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_cancels")


ORDER_CANCEL_JOIN_SQL = """
SELECT l.serial_no, l.order_id, l.sale_day, COALESCE(l.vendor_item_id, 0) AS vendor_item_id,
       COALESCE(l.price, 0) AS price, COALESCE(l.quantity, 0) AS quantity, c.cancel_id, c.duty
FROM order_lines l LEFT JOIN order_cancels c ON l.order_id = c.order_id
"""


def order_cancel_join(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with every cancellation of its order, lines without one kept."""
    return ops.order_cancel_join(_lines(spark, root), _cancels(spark, root))


CANCEL_FLAG_LINES_SQL = """
SELECT l.serial_no, l.order_id, COALESCE(l.price, 0) AS price, COALESCE(l.quantity, 0) AS quantity,
       CASE WHEN c.order_id IS NULL THEN 0 ELSE 1 END AS cancelled
FROM order_lines l LEFT JOIN order_cancels c ON l.order_id = c.order_id
"""


def cancel_flag_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines flagged 1 when their order has any cancellation, join fan-out kept."""
    return ops.cancel_flag_lines(_lines(spark, root), _cancels(spark, root))


ITEM_CANCEL_RATE_SQL = """
SELECT vendor_item_id, cancel_rows, joined_rows, cancel_rows / joined_rows AS cancel_rate
FROM (
  SELECT COALESCE(l.vendor_item_id, 0) AS vendor_item_id,
         CAST(COUNT_IF(c.duty = 'COM') AS BIGINT) AS cancel_rows,
         CAST(COUNT(*) AS BIGINT) AS joined_rows
  FROM order_lines l LEFT JOIN order_cancels c ON l.order_id = c.order_id
  GROUP BY 1
) WHERE cancel_rows >= 1
"""


def item_cancel_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of an item's joined order-cancellation rows whose duty is COM."""
    return ops.item_cancel_rate(_lines(spark, root), _cancels(spark, root))


DAILY_ITEM_DEMAND_SQL = f"""
WITH rates AS ({ITEM_CANCEL_RATE_SQL}),
daily AS (
  SELECT sale_day, COALESCE(vendor_item_id, 0) AS vendor_item_id,
         AVG(COALESCE(price, 0)) AS mean_price,
         CAST(SUM(COALESCE(quantity, 0)) AS BIGINT) AS total_quantity
  FROM order_lines GROUP BY 1, 2
)
SELECT d.sale_day, d.vendor_item_id, r.cancel_rate, d.mean_price, d.total_quantity
FROM daily d LEFT JOIN rates r ON d.vendor_item_id = r.vendor_item_id
"""


def daily_item_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per sale day and vendor item: cancellation rate or null, mean price, units sold."""
    return ops.daily_item_demand(_lines(spark, root), _cancels(spark, root))


DEMAND_TRAINING_SET_SQL = f"SELECT * FROM ({DAILY_ITEM_DEMAND_SQL}) WHERE cancel_rate IS NOT NULL"


def demand_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Daily item demand rows of items that have a cancellation rate."""
    return ops.demand_training_set(_lines(spark, root), _cancels(spark, root))


ORDER_LINES_WITH_ITEM_RATE_SQL = f"""
WITH rates AS ({ITEM_CANCEL_RATE_SQL})
SELECT l.serial_no, l.sale_day, COALESCE(l.vendor_item_id, 0) AS vendor_item_id,
       COALESCE(l.price, 0) AS price, COALESCE(l.quantity, 0) AS quantity, r.cancel_rate
FROM order_lines l LEFT JOIN rates r ON COALESCE(l.vendor_item_id, 0) = r.vendor_item_id
"""


def order_lines_with_item_rate(spark: SparkSession, root: str) -> DataFrame:
    """Every order line once, with its item's cancellation rate."""
    return ops.order_lines_with_item_rate(_lines(spark, root), _cancels(spark, root))


TOP_VENDOR_ITEMS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC, vendor_item_id) AS INTEGER) AS rank,
       vendor_item_id, units, lines
FROM (
  SELECT COALESCE(vendor_item_id, 0) AS vendor_item_id,
         CAST(SUM(COALESCE(quantity, 0)) AS BIGINT) AS units, CAST(COUNT(*) AS BIGINT) AS lines
  FROM order_lines GROUP BY 1
)
ORDER BY units DESC, vendor_item_id LIMIT 7
"""


def top_vendor_items(spark: SparkSession, root: str) -> DataFrame:
    """The seven vendor items with the most units sold."""
    return ops.top_vendor_items(_lines(spark, root), k=7)


ORDER_DELIVERY_TIMES_SQL = """
SELECT l.order_id, l.serial_no, l.vendor_item_id, o.vendor_id, l.price, d.time_used
FROM deliveries d
JOIN order_lines l ON d.delivery_id = l.delivery_id AND l.delivery_id <> 0
JOIN vendor_offers o ON l.vendor_item_id = o.vendor_item_id
"""


def order_delivery_times(spark: SparkSession, root: str) -> DataFrame:
    """Delivered order lines with their vendor and the delivery's time used."""
    return ops.order_delivery_times(
        read_table(spark, root, "deliveries"), _lines(spark, root), read_table(spark, root, "vendor_offers")
    )


ORDER_PROFILE_SQL = """
SELECT 'all' AS measure, CAST(NULL AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS lines FROM order_lines
UNION ALL
SELECT 'kind', CAST(kind AS VARCHAR), COUNT(*) FROM order_lines GROUP BY kind
UNION ALL
SELECT 'sale_type', sale_type, COUNT(*) FROM order_lines GROUP BY sale_type
UNION ALL
SELECT 'quantity', CAST(quantity AS VARCHAR), COUNT(*) FROM order_lines GROUP BY quantity
UNION ALL
SELECT 'paid_shipping', NULL, COUNT_IF(shipping_cost > 0) FROM order_lines
"""


def order_profile(spark: SparkSession, root: str) -> DataFrame:
    """Line count; lines by kind, sale type and quantity; lines with paid shipping."""
    return profiling.order_profile(_lines(spark, root))


DISTINCT_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"


def distinct_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The order table without repeated export lines."""
    return tables.distinct_rows(spark, _lines(spark, root))


ORDER_SALE_TYPE_ENCODING_SQL = """
WITH counts AS (
  SELECT sale_type, CAST(COUNT(*) AS BIGINT) AS lines FROM order_lines
  WHERE sale_type IS NOT NULL GROUP BY sale_type
), ranked AS (
  SELECT sale_type, lines,
         CAST(ROW_NUMBER() OVER (ORDER BY lines DESC, sale_type) - 1 AS INTEGER) AS idx,
         COUNT(*) OVER () AS k
  FROM counts
)
SELECT sale_type, lines, idx,
       list_transform(range(k - 1), lambda i: CASE WHEN i = idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM ranked
"""


def order_sale_type_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Sale types indexed by falling frequency, each with its one-hot vector minus the last slot."""
    return features.category_table(_lines(spark, root), "sale_type", drop_last=True).select(
        "sale_type", F.col("rows").alias("lines"), "idx", "one_hot"
    )


CURRENT_VENDOR_OFFERS_SQL = """
SELECT vendor_item_id, item_id, vendor_id, created_at, offer_title FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY vendor_item_id
    ORDER BY COALESCE(TRY_STRPTIME(created_at, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(created_at, '%Y/%m/%d')) DESC NULLS LAST,
             created_at DESC, offer_title DESC) AS rn
  FROM vendor_offers
) WHERE rn = 1
"""


def current_vendor_offers(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One current row per vendor item: the latest version of each offer, upserted into the stored offer table.

    ``table`` is that table's folder; without one, a new table is started.
    """
    return offers.merge_into_table(table or job_dir(spark, "vendor-offers"), read_table(spark, root, "vendor_offers"))


HOLDOUT_SPLIT_SEED = 20240101


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Order lines assigned to 'train' (80%) or 'test' (20%) by a seeded hash of the serial number."""
    lines = _lines(spark, root)
    return tables.split_by_hash(lines, ["serial_no"], [0.8, 0.2], ["train", "test"], HOLDOUT_SPLIT_SEED).select(
        "serial_no", "split"
    )


PRICE_QUANTITY_SCALING_SQL = """
WITH x AS (
  SELECT serial_no, CASE WHEN serial_no % 5 = 0 THEN 'test' ELSE 'train' END AS split,
         COALESCE(price, 0) AS price, CAST(COALESCE(quantity, 0) AS DOUBLE) AS quantity
  FROM order_lines
), s AS (
  SELECT AVG(price) AS mp, STDDEV_SAMP(price) AS sp, AVG(quantity) AS mq, STDDEV_SAMP(quantity) AS sq
  FROM x WHERE split = 'train'
)
SELECT serial_no, split,
       CASE WHEN sp = 0 THEN 0 ELSE (price - mp) / sp END AS price_z,
       CASE WHEN sq = 0 THEN 0 ELSE (quantity - mq) / sq END AS quantity_z
FROM x, s
"""


def price_quantity_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Price and quantity standardised with statistics of the training rows (serial number not divisible by 5)."""
    lines = ops.line_keys(_lines(spark, root)).select(
        "serial_no",
        F.when(F.col("serial_no") % 5 == 0, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.array(F.col("price"), F.col("quantity").cast("double")).alias("x"),
    )
    mean, std = features.fit_standardizer(lines.where(F.col("split") == "train"), "x")
    z = features.apply_standardizer("x", mean, std)
    return lines.select("serial_no", "split", F.get(z, 0).alias("price_z"), F.get(z, 1).alias("quantity_z"))


def delivery_time_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier: delivered lines, deliveries and the mean, median and 90th percentile of time used."""
    return ops.delivery_time_summary(read_table(spark, root, "deliveries"), _lines(spark, root))


VENDOR_ITEM_PRICE_CHANGES_SQL = """
WITH ranked AS (
  SELECT vendor_item_id, price,
         ROW_NUMBER() OVER (PARTITION BY vendor_item_id ORDER BY changed_at, price DESC) AS first_rank,
         ROW_NUMBER() OVER (PARTITION BY vendor_item_id ORDER BY changed_at DESC, price DESC) AS last_rank
  FROM price_history WHERE price IS NOT NULL
), ends AS (
  SELECT vendor_item_id, MAX(CASE WHEN first_rank = 1 THEN price END) AS first_price,
         MAX(CASE WHEN last_rank = 1 THEN price END) AS last_price
  FROM ranked GROUP BY vendor_item_id
)
SELECT p.vendor_item_id, CAST(COUNT(*) AS BIGINT) AS changes, CAST(COUNT(p.price) AS BIGINT) AS priced_changes,
       ANY_VALUE(e.first_price) AS first_price, ANY_VALUE(e.last_price) AS last_price,
       MIN(p.price) AS min_price, MAX(p.price) AS max_price
FROM price_history p LEFT JOIN ends e ON p.vendor_item_id = e.vendor_item_id
GROUP BY p.vendor_item_id
"""


def vendor_item_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor item: how often its price changed, its first and last price, and its price range."""
    return offers.price_changes(read_table(spark, root, "price_history"))
