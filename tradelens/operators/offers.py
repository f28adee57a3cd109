"""Vendor offers: current versions, prices over time, ranks within items and vendor scorecards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import calendar_day, epoch_day, percent_text, zero_if_null
from tradelens.operators.orders import COUNTED_DUTY, item_cancel_rate
from tradelens.operators.tables import ranked_in_groups, upsert_latest


def created_time(c: str = "created_at") -> Column:
    """Creation time parsed as ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd`` (midnight); null when neither fits."""
    return F.coalesce(
        F.try_to_timestamp(F.col(c), F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(F.col(c), F.lit("yyyy/MM/dd")),
    )


def version_order() -> list[Column]:
    """Latest first: parsed time (unparsable lowest), then creation text, then title."""
    return [created_time(), F.col("created_at"), F.col("offer_title")]


def current_offers(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` offer versions into the ``current`` table, one row per vendor item."""
    cols = ["vendor_item_id", "item_id", "vendor_id", "created_at", "offer_title"]
    return upsert_latest(
        None if current is None else current.select(*cols), incoming.select(*cols), "vendor_item_id", version_order()
    )


def merge_into_table(table: str, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` offer versions into the table stored in folder ``table``; returns the table as it is then.

    Each merge reads the newest finished ``version=<n>`` and writes the next one.
    Earlier ones stay, so readers aren't disturbed and a failed merge changes
    nothing.  The first merge creates the table.
    """
    spark = incoming.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(table)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    versions = {int(p.getName().removeprefix("version=")): p for p in found if p.getName().startswith("version=")}
    finished = [n for n, p in versions.items() if fs.exists(path(p, "_SUCCESS"))]
    current = spark.read.parquet(f"{table}/version={max(finished)}") if finished else None
    merged = f"{table}/version={max(versions, default=0) + 1}"
    current_offers(current, incoming).write.parquet(merged)
    return spark.read.parquet(merged)


def price_changes(prices: DataFrame) -> DataFrame:
    """Per vendor item: changes, changes with a price, first and last price by change time, min and max price.

    First and last come from ``min``/``max`` of a (time, price) struct over the
    priced changes, ties on time going to the higher price; the struct
    aggregates are combined partially per task, so an item that changes price
    very often never needs all its changes in one place.
    """
    priced = F.col("price").isNotNull()
    stamp = F.when(priced, F.struct(F.col("changed_at"), F.col("price")))
    first = F.struct(F.col("changed_at"), (-F.col("price")).alias("neg"))
    return prices.groupBy("vendor_item_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(priced).alias("priced_changes"),
        F.min(F.when(priced, first)).alias("first"),
        F.max(stamp).alias("last"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).select(
        "vendor_item_id",
        "changes",
        "priced_changes",
        (-F.col("first.neg")).alias("first_price"),
        F.col("last.price").alias("last_price"),
        "min_price",
        "max_price",
    )


def price_in_force(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Order lines with the price that their vendor item had at the end of the sale day, in UTC.

    ``price_in_force`` and ``changed_at`` come from the latest priced change of the
    item before that moment; of changes at one time the highest price counts.  Both
    are null without such a change, a vendor item or a readable day.

    Changes are reduced to the last of each item and day, and order lines to the
    items and days that they ask for.  Only these are put in order of time, so an
    item has at most two rows a day there, however many lines it has or how often
    its price changes.  Lines then fetch their price by item and day.
    """
    day = F.unix_date(calendar_day("sale_day"))
    priced = prices.where("price is not null and vendor_item_id is not null and changed_at is not null")
    change = F.max(F.struct("changed_at", "price")).alias("change")
    closing = priced.groupBy("vendor_item_id", epoch_day("changed_at").alias("day")).agg(change)
    asked = lines.select("vendor_item_id", day.alias("day")).where("vendor_item_id is not null and day is not null").distinct()
    both = asked.withColumn("asked", F.lit(True)).unionByName(closing, allowMissingColumns=True)
    until = Window.partitionBy("vendor_item_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.withColumn("change", F.last("change", ignorenulls=True).over(until)).where("asked")
    found = lines.select("serial_no", "sale_day", "vendor_item_id", "price", day.alias("day")).join(
        known.select("vendor_item_id", "day", "change"), ["vendor_item_id", "day"], "left"
    )
    return found.select(
        "serial_no", "sale_day", "vendor_item_id", "price", F.col("change.price").alias("price_in_force"), "change.changed_at"
    )


def offer_ranking(offers: DataFrame, prices: DataFrame, lines: DataFrame, cancels: DataFrame) -> DataFrame:
    """Offers of each item ranked from 1: lowest current price, then lowest cancellation rate, then vendor item id.

    ``offers`` has one row per vendor item.  Its ``price`` is that of the latest
    priced change; offers without one come last.  An offer without counted
    cancellations has rate 0.
    """
    latest = F.max(F.when(F.col("price").isNotNull(), F.struct("changed_at", "price"))).alias("latest")
    current = prices.groupBy("vendor_item_id").agg(latest).select("vendor_item_id", F.col("latest.price").alias("price"))
    rates = item_cancel_rate(lines, cancels).select("vendor_item_id", "cancel_rate")
    known = offers.select("item_id", "vendor_item_id", "vendor_id").join(current, "vendor_item_id", "left")
    known = known.join(rates, "vendor_item_id", "left").withColumn("cancel_rate", zero_if_null("cancel_rate", 0.0))
    order = [F.col("price").asc_nulls_last(), F.col("cancel_rate").asc(), F.col("vendor_item_id").asc()]
    return ranked_in_groups(known, "item_id", order).select(
        "item_id", "rank", "vendor_item_id", "vendor_id", "price", "cancel_rate"
    )


def vendor_scorecard(offers: DataFrame, lines: DataFrame, cancels: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per vendor: offers, lines and units sold, share of lines cancelled, and mean delivery time.

    ``offers`` has one row per vendor item; vendors are compared without spaces at
    either end and in upper case.  Lines with one serial number are copies and count
    once.  A line is cancelled if its order has a cancellation with the counted duty.
    Delivery times that are null or negative are left out of the mean.  Lines are
    summed up per vendor item before they meet the offers, and only lines that have
    a delivery look for it.
    """
    once = lines.select("serial_no", "order_id", "vendor_item_id", "quantity", "delivery_id").dropDuplicates(["serial_no"])
    cancelled = cancels.where(F.col("duty") == COUNTED_DUTY).select("order_id", F.lit(1).alias("cancelled")).distinct()
    sold = once.join(cancelled, "order_id", "left").groupBy("vendor_item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(zero_if_null("quantity")).alias("units"), F.count("cancelled").alias("cancelled_lines")
    )
    timed = deliveries.where("time_used >= 0 and delivery_id != 0").select("delivery_id", "time_used")
    times = once.where("delivery_id != 0").join(timed, "delivery_id").groupBy("vendor_item_id").agg(
        F.sum("time_used").alias("time"), F.count(F.lit(1)).alias("timed")
    )
    vendor = F.upper(F.trim("vendor_id")).alias("vendor_id")
    of_offer = offers.select("vendor_item_id", vendor).join(sold, "vendor_item_id", "left").join(times, "vendor_item_id", "left")
    total = lambda c: zero_if_null(F.sum(c)).cast("bigint")
    scores = of_offer.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("offers"),
        *[total(c).alias(c) for c in ("lines", "units", "cancelled_lines")],
        F.try_divide(F.sum("time"), F.sum("timed")).alias("mean_time_used"),
    )
    percent = percent_text("cancelled_lines", "lines").alias("cancelled_percent")
    return scores.select("vendor_id", "offers", "lines", "units", "cancelled_lines", percent, "mean_time_used")


def price_leaders(offers: DataFrame, prices: DataFrame, fan_in: int = 8) -> DataFrame:
    """Which offer of an item had the lowest price at any time, as periods without gaps.

    ``offers`` has one row per vendor item.  Returns ``item_id, valid_from, valid_to,
    vendor_item_id, vendor_id, price``; ``valid_to`` is exclusive and null in the last
    period.  An offer competes from its first priced change; of changes at one time
    the highest price counts, and ties between offers go to the lowest vendor item.

    It is a knockout: ``fan_in`` offers of an item are merged to the history of their
    leader, these histories again, until one is left.  Every step reads each change
    once, in order of time, and drops those that don't change the leader, so neither
    many offers nor frequent changes multiply rows.
    """
    priced = prices.where("price is not null and changed_at is not null").groupBy("vendor_item_id", "changed_at")
    numbered = ranked_in_groups(offers.select("item_id", "vendor_item_id", "vendor_id"), "item_id", [F.col("vendor_item_id").asc()], "seat")
    most = numbered.agg(F.max("seat")).first()[0] or 1
    leader = F.struct("price", "vendor_item_id", "vendor_id").alias("leader")
    history = priced.agg(F.max("price").alias("price")).join(numbered, "vendor_item_id")
    history = history.select("item_id", (F.col("seat") - 1).alias("seat"), F.col("changed_at").alias("valid_from"), leader)
    while True:
        table = F.floor(F.col("seat") / fan_in).alias("table")
        seated = history.select("item_id", table, (F.col("seat") % fan_in).alias("seat"), "valid_from", "leader")
        in_time = Window.partitionBy("item_id", "table").orderBy("valid_from")
        # Changes at one time are seen together.
        known = in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        seats = [F.last(F.when(F.col("seat") == i, F.col("leader")), ignorenulls=True).over(known) for i in range(fan_in)]
        led = seated.select("item_id", "table", "valid_from", F.least(*seats).alias("leader"))
        changed = ~F.col("leader").eqNullSafe(F.col("before"))
        led = led.withColumn("before", F.lag("leader").over(in_time)).where(changed)
        history = led.select("item_id", F.col("table").alias("seat"), "valid_from", "leader")
        most = -(-most // fan_in)
        if most == 1:
            break
    until = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("valid_from")).alias("valid_to")
    return history.select("item_id", "valid_from", until, "leader.vendor_item_id", "leader.vendor_id", "leader.price")
