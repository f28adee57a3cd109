"""Profiles of whole tables in one scan each.

Several group-bys over one table are written as one ``GROUPING SETS``
aggregate, so the table is read once and each grouping set is aggregated
partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_profile(lines: DataFrame) -> DataFrame:
    """Rows ``(measure, value, lines)``.

    ``all`` and ``paid_shipping`` (shipping cost above 0) carry a null value;
    ``kind``, ``sale_type`` and ``quantity`` have one row per distinct value,
    written as text.
    """
    spark = lines.sparkSession
    return spark.sql(
        """
        WITH g AS (
          SELECT grouping_id(kind, sale_type, quantity) AS gid, kind, sale_type, quantity,
                 COUNT(1) AS n, COUNT_IF(shipping_cost > 0) AS paid
          FROM {t}
          GROUP BY GROUPING SETS ((), (kind), (sale_type), (quantity))
        )
        SELECT r.measure, r.value, r.lines
        FROM g LATERAL VIEW inline(
          CASE gid
            WHEN 7 THEN array(
              named_struct('measure', 'all', 'value', CAST(NULL AS STRING), 'lines', n),
              named_struct('measure', 'paid_shipping', 'value', CAST(NULL AS STRING), 'lines', paid))
            WHEN 3 THEN array(named_struct('measure', 'kind', 'value', CAST(kind AS STRING), 'lines', n))
            WHEN 5 THEN array(named_struct('measure', 'sale_type', 'value', sale_type, 'lines', n))
            ELSE array(named_struct('measure', 'quantity', 'value', CAST(quantity AS STRING), 'lines', n))
          END) r
        """,
        t=lines.select("kind", "sale_type", "quantity", "shipping_cost"),
    )


def retailer_profile(orders: DataFrame) -> DataFrame:
    """Row count, exact distinct products, addresses and customers, and rows whose approved text differs from ordered."""
    return orders.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_code").alias("products"),
        F.count_distinct("address").alias("addresses"),
        F.count_distinct("customer_code").alias("customers"),
        F.count_if(~F.col("approved").eqNullSafe(F.col("ordered"))).alias("approved_ne_ordered"),
    )


RETAILER_DIMENSIONS = ("business_type", "retailer_status", "footfall", "market_type", "pay_kind")


def retailer_breakdown(orders: DataFrame, dimensions=RETAILER_DIMENSIONS) -> DataFrame:
    """Total amount and row count by each dimension separately, in one scan.

    ``amount`` is text; it is trimmed and read as a decimal so the totals do
    not depend on summation order.  Unreadable amounts add nothing.
    """
    dims = list(dimensions)
    amount = F.trim(F.col("amount")).try_cast("decimal(38,6)").alias("amount")
    base = orders.select(*dims, amount)
    agg = base.groupingSets([[d] for d in dims], *dims).agg(
        F.grouping_id(*dims).alias("gid"),
        F.sum("amount").alias("total"),
        F.count(F.lit(1)).alias("rows"),
    )
    n = len(dims)
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dimension = F.when(F.col("gid") == gid, F.lit(d)).otherwise(dimension)
        value = F.when(F.col("gid") == gid, F.col(d)).otherwise(value)
    return agg.select(
        dimension.alias("dimension"),
        value.alias("value"),
        F.col("total").cast("double").alias("total"),
        F.col("rows"),
    )


def retailer_cardinality_estimate(orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct customers, addresses and products per period (HyperLogLog sketches).

    Each column is summarised by a DataSketches HLL sketch with 2^``lg_k``
    registers: relative standard error about 1.04 / sqrt(2^lg_k), 0.8% at the
    default, and exact while a period has few distinct values.  The sketch is
    fixed-size and mergeable, so partial sketches are combined across tasks
    and a hot period costs no more memory than a small one.
    """
    def estimate(c: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))

    return orders.groupBy("period").agg(
        estimate("customer_code").alias("customers"),
        estimate("address").alias("addresses"),
        estimate("product_code").alias("products"),
    )
