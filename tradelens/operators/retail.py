"""Shop sales and stock summaries.

Shops are compared as exact text: a trailing space or another case makes a
different shop.  All totals are grouped sums with partial aggregation, so a
shop that holds a large share of the rows is reduced on every task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import calendar_day, day_key, zero_if_null


def dated_sales(sales: DataFrame) -> DataFrame:
    """Shop sales with a ``day`` key (``yyyyMMdd``) from the digit timestamp ``sold_at``."""
    return sales.select(
        "sale_id", day_key("sold_at").alias("day"), "item_code", "quantity", "price", "amount", "shop"
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Units sold per day over all shops, in day order; days without sales are absent."""
    return (
        dated_sales(sales)
        .groupBy("day")
        .agg(F.sum("quantity").alias("quantity"))
        .orderBy("day")
    )


def shop_totals(sales: DataFrame) -> DataFrame:
    """Total units and amount per shop."""
    return sales.groupBy("shop").agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))


def shop_avg_price(sales: DataFrame) -> DataFrame:
    """Per shop: units and average price as total amount over total units (null when units sum to 0).

    The price column is not used: a mean of prices would weight a one-unit
    row like a thousand-unit row.
    """
    return sales.groupBy("shop").agg(
        F.sum("quantity").alias("quantity"),
        F.try_divide(F.sum("amount"), F.sum("quantity")).alias("avg_price"),
    )


def shop_item_quantity(sales: DataFrame) -> DataFrame:
    """Units per (shop, item code), sorted by shop then item code as text."""
    return (
        sales.groupBy("shop", "item_code")
        .agg(F.sum("quantity").alias("quantity"))
        .orderBy("shop", "item_code")
    )


def shop_stock_totals(stock: DataFrame) -> DataFrame:
    """Total stock units per shop."""
    return stock.groupBy("shop").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def retailer_order_mismatch(orders: DataFrame) -> DataFrame:
    """Retailer order rows whose approved text differs from the ordered text."""
    return orders.where(~F.col("approved").eqNullSafe(F.col("ordered"))).select(
        "period", "customer_code", "product_code", "needed", "approved", "ordered"
    )


def stock_versus_sales(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Units in stock and units sold per shop and item, over the days that both tables cover for the shop.

    Shops are compared without spaces at either end.  A day counts if the shop has a
    row in each table on it, whatever the item; ``days`` is their number.  A side
    without rows for an item gives 0, and a shop without common days is absent.
    Both tables are summed by shop, day and item first, so a busy shop is small
    before it is joined to its days.
    """
    counted = stock.select(
        F.trim("shop").alias("shop"), F.col("day").cast("bigint").alias("day"), F.col("item_code").cast("string").alias("item_code"),
        F.col("quantity").cast("bigint").alias("stock_units"), F.lit(True).alias("in_stock"),
    )
    sold = dated_sales(sales).where("day is not null").select(
        F.trim("shop").alias("shop"), "day", "item_code", F.col("quantity").alias("sold_units"), F.lit(True).alias("in_sales")
    )
    sums = lambda df, c, flag: df.groupBy("shop", "day", "item_code").agg(F.sum(c).alias(c), F.first(flag).alias(flag))
    both = sums(counted, "stock_units", "in_stock").unionByName(sums(sold, "sold_units", "in_sales"), allowMissingColumns=True)
    covered = both.groupBy("shop", "day").agg(F.max("in_stock").alias("a"), F.max("in_sales").alias("b")).where("a and b")
    days = covered.groupBy("shop").agg(F.count(F.lit(1)).alias("days"))
    items = both.join(covered.select("shop", "day"), ["shop", "day"], "left_semi").groupBy("shop", "item_code").agg(
        zero_if_null(F.sum("stock_units")).cast("bigint").alias("stock_units"), zero_if_null(F.sum("sold_units"), 0.0).alias("sold_units")
    )
    return items.join(days, "shop").select("shop", "item_code", "days", "stock_units", "sold_units")


def reorder_list(stock: DataFrame, sales: DataFrame, days: int = 28) -> DataFrame:
    """What is left of each shop's items since their last stock count, and for how many days.

    Returns ``shop, item_code, counted_at, counted, sold_since, stock_left, daily_units,
    days_left``.  The latest count of 0 or more holds, at equal times the lowest.
    Units sold later are taken off it.  ``daily_units`` is the mean over the last
    ``days`` calendar days of the sales table; ``days_left`` is null for items that
    didn't sell then.  Shops are compared without spaces at either end, copies of a
    sale count once, and sales without a readable time are left out.

    Counts are reduced to one row per shop and item before the sales meet them, so
    the join never multiplies sales.
    """
    counts = stock.where("quantity >= 0").groupBy(F.trim("shop").alias("shop"), F.col("item_code").cast("string").alias("item_code")).agg(
        F.max(F.struct(F.concat(F.col("day").cast("string"), F.replace("time", F.lit(":"), F.lit(""))).alias("at"), (-F.col("quantity")).alias("n"))).alias("last")
    )
    text = F.substring(F.trim("sold_at"), 1, 14)
    readable = F.when(text.rlike("^[0-9]{14}$"), F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss"))).isNotNull()
    timed = sales.where(readable).select("sale_id", F.trim("shop").alias("shop"), "item_code", "quantity", text.alias("sold_at"))
    last_day = timed.agg(F.max(F.substring("sold_at", 1, 8))).first()[0]
    recent = F.date_diff(calendar_day(F.lit(last_day)), calendar_day(F.substring("sold_at", 1, 8))) < days
    sold = counts.join(timed.dropDuplicates(["sale_id"]), ["shop", "item_code"], "left").groupBy("shop", "item_code").agg(
        F.first("last").alias("last"),
        zero_if_null(F.sum(F.when(F.col("sold_at") > F.col("last.at"), F.col("quantity"))), 0.0).alias("sold_since"),
        (zero_if_null(F.sum(F.when(recent, F.col("quantity"))), 0.0) / days).alias("daily_units"),
    )
    left = sold.select(
        "shop", "item_code", F.col("last.at").alias("counted_at"), (-F.col("last.n")).cast("bigint").alias("counted"), "sold_since", "daily_units"
    ).withColumn("stock_left", F.col("counted") - F.col("sold_since"))
    lasting = F.when(F.col("daily_units") > 0, F.col("stock_left") / F.col("daily_units")).alias("days_left")
    return left.select("shop", "item_code", "counted_at", "counted", "sold_since", "stock_left", "daily_units", lasting)
