"""Order lines and their cancellations: joins, rates and daily demand.

An order line is one row of the order export; a cancellation row names an
order and the party that bears the refund delivery (its *duty*).  An order may
have several cancellation rows, and the joins keep that fan-out: a line of an
order with k cancellation rows counts k times.

Scale notes.  Cancellations are first reduced to one row per order (how many
rows, how many with the counted duty).  Joining order lines to that summary is
many-to-one, so the join never multiplies rows and never shuffles cancellation
payloads; the fan-out is restored arithmetically (``joined_rows`` adds
``max(k, 1)`` per line) or, where the output must list it, by a bounded
``explode`` after the join.  The summary grows with the data, so no broadcast
is forced; adaptive execution turns the join into a broadcast when the
summary's measured size is small.  Per-item aggregates use partial (map-side)
aggregation, so a vendor item that holds a large share of all lines collapses
to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import zero_if_null

COUNTED_DUTY = "COM"


def line_keys(lines: DataFrame) -> DataFrame:
    """Order lines with the defaults the rate and demand jobs use.

    A missing vendor item id becomes 0; a missing price or quantity counts
    as 0.
    """
    return lines.select(
        "serial_no",
        "order_id",
        "sale_day",
        zero_if_null("vendor_item_id", 0).cast("bigint").alias("vendor_item_id"),
        zero_if_null("price", 0.0).cast("double").alias("price"),
        zero_if_null("quantity", 0).cast("int").alias("quantity"),
    )


def cancels_per_order(cancels: DataFrame, duty: str = COUNTED_DUTY) -> DataFrame:
    """One row per order: ``cancels`` rows and ``duty_cancels`` rows whose duty equals ``duty`` exactly."""
    return cancels.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("cancels"),
        F.count_if(F.col("duty") == F.lit(duty)).alias("duty_cancels"),
    )


def order_cancel_join(lines: DataFrame, cancels: DataFrame) -> DataFrame:
    """Every order line left-joined to every cancellation of its order.

    Lines without a cancellation appear once with null cancel columns;
    cancellations of unknown orders do not appear.  Adaptive execution splits a
    skewed partition on the side of the order lines.
    """
    cols = ["serial_no", "order_id", "sale_day", "vendor_item_id", "price", "quantity", "cancel_id", "duty"]
    left = line_keys(lines)
    right = cancels.select("order_id", "cancel_id", "duty")
    return left.join(right, "order_id", "left").select(*cols)


def cancel_flag_lines(lines: DataFrame, cancels: DataFrame) -> DataFrame:
    """Each order line with ``cancelled`` 1 or 0, repeated once per cancellation row of its order.

    The join is many-to-one against the per-order summary; the fan-out is
    then rebuilt with ``explode`` of a k-element array, k being the order's
    cancellation count.
    """
    per_order = cancels.groupBy("order_id").agg(F.count(F.lit(1)).alias("cancels"))
    joined = line_keys(lines).join(per_order, "order_id", "left")
    k = zero_if_null("cancels", 0)
    return joined.select(
        "serial_no",
        "order_id",
        "price",
        "quantity",
        F.explode(F.array_repeat(F.when(k > 0, F.lit(1)).otherwise(F.lit(0)), F.greatest(k, F.lit(1)).cast("int"))).alias(
            "cancelled"
        ),
    )


def item_cancel_rate(lines: DataFrame, cancels: DataFrame, duty: str = COUNTED_DUTY) -> DataFrame:
    """Cancellation rate per vendor item.

    ``joined_rows`` counts the rows of the order-cancellation left join for the
    item (a line of an order with k cancellations counts k times, a line with
    none once); ``cancel_rows`` counts those whose duty equals ``duty``
    exactly.  Items with no such row are absent.
    """
    per_order = cancels_per_order(cancels, duty)
    joined = (
        lines.select("order_id", zero_if_null("vendor_item_id", 0).cast("bigint").alias("vendor_item_id"))
        .join(per_order, "order_id", "left")
    )
    per_item = joined.groupBy("vendor_item_id").agg(
        F.sum(zero_if_null("duty_cancels", 0)).cast("bigint").alias("cancel_rows"),
        F.sum(F.greatest(zero_if_null("cancels", 0), F.lit(1))).cast("bigint").alias("joined_rows"),
    )
    return per_item.where(F.col("cancel_rows") >= 1).select(
        "vendor_item_id",
        "cancel_rows",
        "joined_rows",
        (F.col("cancel_rows") / F.col("joined_rows")).alias("cancel_rate"),
    )


def daily_item_demand(lines: DataFrame, cancels: DataFrame, duty: str = COUNTED_DUTY) -> DataFrame:
    """Per sale day and vendor item: the item's cancellation rate (or null), mean line price and units.

    The daily figures come from the original order lines, not from the
    joined rows, so cancellations never inflate them.
    """
    daily = line_keys(lines).groupBy("sale_day", "vendor_item_id").agg(
        F.avg("price").alias("mean_price"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )
    rates = item_cancel_rate(lines, cancels, duty).select("vendor_item_id", "cancel_rate")
    return daily.join(rates, "vendor_item_id", "left").select(
        "sale_day", "vendor_item_id", "cancel_rate", "mean_price", "total_quantity"
    )


def demand_training_set(lines: DataFrame, cancels: DataFrame, duty: str = COUNTED_DUTY) -> DataFrame:
    """The daily item demand rows of items that have a cancellation rate.

    Written as an inner join so the rate side also prunes the daily groups.
    """
    daily = line_keys(lines).groupBy("sale_day", "vendor_item_id").agg(
        F.avg("price").alias("mean_price"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )
    rates = item_cancel_rate(lines, cancels, duty).select("vendor_item_id", "cancel_rate")
    return daily.join(rates, "vendor_item_id", "inner").select(
        "sale_day", "vendor_item_id", "cancel_rate", "mean_price", "total_quantity"
    )


def order_lines_with_item_rate(lines: DataFrame, cancels: DataFrame, duty: str = COUNTED_DUTY) -> DataFrame:
    """Every order line once, with its vendor item's cancellation rate or null."""
    rates = item_cancel_rate(lines, cancels, duty).select("vendor_item_id", "cancel_rate")
    return line_keys(lines).join(rates, "vendor_item_id", "left").select(
        "serial_no", "sale_day", "vendor_item_id", "price", "quantity", "cancel_rate"
    )


def top_vendor_items(lines: DataFrame, k: int = 7) -> DataFrame:
    """The k vendor items with the most units sold (ties to the lower id), with line counts and rank."""
    per_item = line_keys(lines).groupBy("vendor_item_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    top = per_item.orderBy(F.col("units").desc(), F.col("vendor_item_id").asc()).limit(k)
    # The window runs over the k rows left after the top-k cut only.
    w = Window.orderBy(F.col("units").desc(), F.col("vendor_item_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "vendor_item_id", "units", "lines")


def order_delivery_times(deliveries: DataFrame, lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Delivered order lines with the delivery's time used and the offer's vendor.

    Inner joins on delivery id and vendor item id; every match counts, so
    repeated lines and repeated offer versions multiply rows.
    """
    d = deliveries.select("delivery_id", "time_used")
    # Delivery id 0 marks a line without a delivery; it never matches.
    ln = lines.where(F.col("delivery_id") != 0).select("order_id", "serial_no", "vendor_item_id", "price", "delivery_id")
    o = offers.select("vendor_item_id", "vendor_id")
    return (
        d.join(ln, "delivery_id", "inner")
        .join(o, "vendor_item_id", "inner")
        .select("order_id", "serial_no", "vendor_item_id", "vendor_id", "price", "time_used")
    )


def delivery_time_summary(deliveries: DataFrame, lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per carrier: delivered order lines, deliveries, and the time used by valid deliveries.

    Lines join their delivery by id (a line without delivery matches none).
    Times that are null or negative are left out of the time figures; the
    median and 90th percentile are approximate quantiles (relative rank error
    about 1 / ``accuracy``), computed with mergeable per-task summaries, so a
    carrier with a very large share of lines is still aggregated partially.
    """
    d = deliveries.select("delivery_id", "carrier", "time_used")
    # Id 0 stands for "no delivery" on a large share of the lines.
    joined = lines.select("delivery_id").where("delivery_id <> 0").join(d, "delivery_id", "inner")
    valid = F.col("time_used").isNotNull() & (F.col("time_used") >= 0)
    t = F.when(valid, F.col("time_used"))
    figures = joined.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("timed_lines"),
        F.avg(t).alias("mean_time_used"),
        F.percentile_approx(t, 0.5, accuracy).alias("median_time_used"),
        F.percentile_approx(t, 0.9, accuracy).alias("p90_time_used"),
    )
    # Distinct deliveries are counted in their own two-level aggregate: mixed with the
    # quantile summaries in one aggregate, the distinct would expand every row and
    # serialise the summaries once per row.
    counted = joined.select("carrier", "delivery_id").distinct().groupBy("carrier").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    return figures.join(counted, "carrier").select(
        "carrier", "lines", "deliveries", "timed_lines", "mean_time_used", "median_time_used", "p90_time_used"
    )
