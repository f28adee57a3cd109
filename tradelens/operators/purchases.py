"""What customers bought: fulfilment of orders, items bought together, and how demand answers to price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import zero_if_null
from tradelens.session import checkpointed


def order_fulfilment(lines: DataFrame, deliveries: DataFrame, cancels: DataFrame) -> DataFrame:
    """One record per order: its size, shipping, delivery and first cancellation.

    Lines with one serial number are copies and count once.  ``shipped_at`` is the
    earliest shipping of the order's deliveries; ``delivered_at`` is their latest
    arrival, null while one of them is still under way.  ``cancel_stage`` tells how
    far the order was at its first cancellation: ``before_shipping``,
    ``in_delivery`` or ``after_delivery``.  Deliveries and cancellations of unknown
    orders are left out.

    Lines are brought together by order once, which serves the copies, the totals
    and the joins; only pairs of order and delivery travel to the deliveries.
    """
    once = (
        lines.select("order_id", "serial_no", "sale_day", "quantity", "delivery_id")
        .repartition("order_id")
        .dropDuplicates(["order_id", "serial_no"])
    )
    orders = once.groupBy("order_id").agg(
        F.min("sale_day").alias("order_day"),
        F.count(F.lit(1)).alias("lines"),
        zero_if_null(F.sum("quantity")).cast("bigint").alias("units"),
    )
    sent = lines.where("delivery_id != 0").select("order_id", "delivery_id").distinct()
    trips = sent.join(deliveries.select("delivery_id", "shipped_at", "delivered_at"), "delivery_id")
    trips = trips.groupBy("order_id").agg(
        F.min("shipped_at").alias("shipped_at"),
        F.when(F.count("delivered_at") == F.count(F.lit(1)), F.max("delivered_at")).alias("delivered_at"),
        F.lit(True).alias("sent"),
    )
    cancelled = cancels.groupBy("order_id").agg(F.min("requested_at").alias("cancelled_at"))
    known = orders.join(trips, "order_id", "left").join(cancelled, "order_id", "left")
    at = F.col("cancelled_at")
    stage = (
        F.when(at.isNull(), None)
        .when(F.col("sent").isNull() | (at < F.col("shipped_at")), "before_shipping")
        .when(F.col("delivered_at").isNull() | (F.col("delivered_at") > at), "in_delivery")
        .otherwise("after_delivery")
    )
    return known.select(
        "order_id", "order_day", "lines", "units", "shipped_at", "delivered_at", "cancelled_at", stage.alias("cancel_stage")
    )


def items_together(lines: DataFrame) -> DataFrame:
    """Pairs of items sold in one order, with their lift over chance.

    ``lift`` is the number of orders that hold both items over the number that
    chance would give if items were bought independently.  Returns are no
    purchases.  Each pair comes once, ``item_a`` below ``item_b``.

    Baskets are reduced to different items and stored, since pairs, item counts and
    the number of orders all read them.  Pairs grow with the square of a basket, so
    the work depends on how many items an order holds, not on how popular an item is.
    """
    baskets = checkpointed(lines.where("kind = 1").select("order_id", "item_id").distinct(), "baskets")
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    a, b = (baskets.select("order_id", F.col("item_id").alias(name)) for name in ("item_a", "item_b"))
    pairs = a.join(b, "order_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_both"))
    orders = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(orders.toDF(f"item_{side}", f"orders_{side}"), f"item_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "item_a", "item_b", "orders_both", "orders_a", "orders_b", (F.col("orders_both") * F.lit(float(total)) / expected).alias("lift")
    )


def price_response(lines: DataFrame) -> DataFrame:
    """Price elasticity of every vendor item: ``vendor_item_id, days, elasticity``.

    Elasticity is the slope of the least-squares line through the logarithms of an
    item's daily units and mean price: -2 means that a price one percent higher goes
    with two percent fewer units.  Only sales with a price and units count; copies
    of a line count once.  An item whose price never moved has no elasticity and is
    left out.

    Lines are summed by item and day before the fit, so a busy item has one row a day.
    """
    sales = lines.where("kind = 1 and vendor_item_id is not null and price > 0 and quantity > 0")
    once = sales.select("serial_no", "vendor_item_id", "sale_day", "price", "quantity").dropDuplicates(["serial_no"])
    daily = once.groupBy("vendor_item_id", "sale_day").agg(F.sum("quantity").alias("units"), F.avg("price").alias("price"))
    fitted = daily.groupBy("vendor_item_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.round(F.regr_slope(F.ln("units"), F.ln("price")), 6).alias("elasticity"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    return fitted.where("high - low >= low * 1e-6").select("vendor_item_id", "days", "elasticity")
