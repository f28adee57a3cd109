"""Streaming jobs over the tables read as file streams, each a function of (spark, root).

Each job streams its table's Parquet file(s) with an available-now trigger,
keeps its progress in a checkpoint under the session's shared folder, and
returns the table the stream has built once every row is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.session import job_dir, read_table
from tradelens.streaming import jobs


def _stream(spark: SparkSession, root: str, name: str):
    schema = read_table(spark, root, name).schema
    # A stream takes a folder or a pattern, not a single file; this pattern fits the table either way.
    return jobs.read_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]", schema, max_files=1000), schema


def streaming_order_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Order lines appended to an order table as they arrive, each serial number once."""
    stream, schema = _stream(spark, root, "order_lines")
    base = job_dir(spark, "order-stream")
    jobs.ingest_order_stream(stream, f"{base}/table", f"{base}/checkpoint")
    return jobs.read_order_table(spark, f"{base}/table", schema)


STREAMING_DAILY_ITEM_QUANTITY_SQL = """
SELECT sale_day, COALESCE(vendor_item_id, 0) AS vendor_item_id, CAST(SUM(COALESCE(quantity, 0)) AS BIGINT) AS units,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM order_lines GROUP BY 1, 2
"""


def streaming_daily_item_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Running units and line counts per sale day and vendor item, late lines included."""
    stream, _ = _stream(spark, root, "order_lines")
    base = job_dir(spark, "daily-item-stream")
    jobs.aggregate_stream(
        stream, jobs.daily_item_partial, f"{base}/partials", f"{base}/checkpoint", jobs.DAILY_ITEM
    )
    return jobs.read_daily_item_totals(spark, f"{base}/partials")


def streaming_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Running units per day over shop sales as they arrive."""
    stream, _ = _stream(spark, root, "shop_sales")
    base = job_dir(spark, "daily-sales-stream")
    jobs.aggregate_stream(
        stream, jobs.daily_sales_partial, f"{base}/partials", f"{base}/checkpoint", jobs.DAILY_SALES
    )
    return jobs.read_daily_sales(spark, f"{base}/partials")


def streaming_item_cancel_rate(spark: SparkSession, root: str) -> DataFrame:
    """Vendor item cancellation rates maintained from an order line stream and a cancellation stream."""
    lines, _ = _stream(spark, root, "order_lines")
    cancels, _ = _stream(spark, root, "order_cancels")
    base = job_dir(spark, "cancel-rate-stream")
    jobs.aggregate_stream(
        lines, jobs.lines_per_order_item, f"{base}/lines", f"{base}/lines-checkpoint", jobs.ORDER_ITEM_LINES
    )
    jobs.aggregate_stream(
        cancels, jobs.cancels_per_order, f"{base}/cancels", f"{base}/cancels-checkpoint", jobs.ORDER_CANCELS
    )
    return jobs.read_item_cancel_rate(spark, f"{base}/lines", f"{base}/cancels")
