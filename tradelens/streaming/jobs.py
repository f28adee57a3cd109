"""Incremental jobs on Structured Streaming: order ingest, running totals, cancellation rates.

Rows may arrive in any order and any batch size, and a job may be stopped and
restarted from its checkpoint.  Because a line can arrive long after later
ones, no watermark can be set without dropping late rows, so these jobs keep
no unbounded streaming state.  Each micro-batch is reduced inside
``foreachBatch`` and written idempotently:

* the order table is appended with only the serial numbers it does not hold
  yet (an anti join against the table, whose scan is pruned to the batch's
  sale-day partitions and serial range);
* running totals are written as one pre-aggregated partial per micro-batch,
  in a folder named by the batch id; a replayed batch whose folder is
  already committed is skipped, so nothing is counted twice.  Every so many
  batches the partials are folded into a base table; reading the totals sums
  the newest base and the partials after it per key.

The checkpoint folder holds the stream's progress, so a restart resumes
after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.columns import day_key, zero_if_null
from tradelens.operators import orders as ops


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder`` (a path or pattern), at most ``max_files`` per batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop; progress is kept in ``checkpoint``."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


def write_partial(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one batch's partial result under ``path/batch=<id>`` unless that batch is already committed."""
    spark = batch.sparkSession
    target = f"{path.rstrip('/')}/batch={batch_id}"
    if _exists(spark, f"{target}/_SUCCESS"):
        return
    batch.write.mode("overwrite").parquet(target)


def _committed_ids(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Ids of the committed ``<prefix>=<id>`` folders directly under ``path``."""
    if not _exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{prefix}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


@dataclass(frozen=True)
class Totals:
    """Shape of a running total: the partial's schema, its key columns and the columns that add up."""

    schema: str
    keys: tuple[str, ...]
    sums: tuple[str, ...]


def read_totals(spark: SparkSession, partials: str, spec: Totals) -> DataFrame:
    """Totals per key: the newest compacted base plus every partial written after it.

    Partials are pruned by their ``batch`` folder, so only batches newer than
    the base are read.  ``_base`` starts with an underscore, so reading the
    partials folder never picks it up.
    """
    bases = _committed_ids(spark, f"{partials}/_base", "upto")
    upto = bases[-1] if bases else -1
    parts = []
    if _exists(spark, partials):
        batches = spark.read.schema(f"{spec.schema}, batch bigint").parquet(partials)
        parts.append(batches.where(F.col("batch") > upto).drop("batch"))
    if bases:
        parts.append(spark.read.schema(spec.schema).parquet(f"{partials}/_base/upto={upto}"))
    if not parts:
        return spark.createDataFrame([], spec.schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(*spec.keys).agg(*[F.sum(c).alias(c) for c in spec.sums])


def compact(spark: SparkSession, partials: str, spec: Totals) -> None:
    """Fold the committed partials into a new base ``_base/upto=<last batch>``.

    Readers then skip every partial the base covers.  Nothing is removed:
    older bases and partials stay where they are, and a compaction whose base
    is already committed writes nothing.
    """
    done = _committed_ids(spark, partials, "batch")
    bases = _committed_ids(spark, f"{partials}/_base", "upto")
    if not done or (bases and bases[-1] >= done[-1]):
        return
    last, upto = done[-1], (bases[-1] if bases else -1)
    rows = (
        spark.read.schema(f"{spec.schema}, batch bigint")
        .parquet(partials)
        .where((F.col("batch") > upto) & (F.col("batch") <= last))
        .drop("batch")
    )
    if bases:
        rows = rows.unionByName(spark.read.schema(spec.schema).parquet(f"{partials}/_base/upto={upto}"))
    totals = rows.groupBy(*spec.keys).agg(*[F.sum(c).alias(c) for c in spec.sums])
    totals.write.mode("overwrite").parquet(f"{partials}/_base/upto={last}")


# Order ingest -----------------------------------------------------------------------------------

ORDER_COLUMNS = (
    "sale_day", "serial_no", "kind", "sale_type", "channel_code", "order_id", "price", "quantity", "list_price",
    "shipping_cost", "delivery_id", "item_id", "vendor_item_id", "logged_at",
)


def append_new_lines(batch: DataFrame, target: str, schema: T.StructType) -> None:
    """Append the batch's lines whose serial number the order table does not hold yet.

    The lookup reads only the table partitions of the batch's sale days and,
    through row-group statistics, only the files whose serial range overlaps
    the batch's.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["serial_no"]).persist()
    try:
        if _exists(spark, target):
            keys = fresh.select("sale_day", "serial_no")
            span = keys.agg(F.min("serial_no").alias("lo"), F.max("serial_no").alias("hi")).first()
            # The batch's sale days (a calendar-bounded list) become a partition filter.
            days = [r[0] for r in keys.select("sale_day").distinct().collect()]
            present = (
                spark.read.schema(schema)
                .parquet(target)
                .where(F.col("sale_day").isin(days) & F.col("serial_no").between(span.lo, span.hi))
                .select("sale_day", "serial_no")
            )
            new_lines = fresh.join(present, ["sale_day", "serial_no"], "left_anti")
        else:
            new_lines = fresh
        # Range partitioning on (day, serial) keeps each day in few files, each covering a serial
        # range, while sampled boundaries split a day that holds many lines across several tasks.
        new_lines.select(*ORDER_COLUMNS).repartitionByRange("sale_day", "serial_no").write.mode("append").partitionBy(
            "sale_day"
        ).parquet(target)
    finally:
        fresh.unpersist()


def ingest_order_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append order lines from a stream to the order table at ``target``, skipping serial numbers already written."""
    schema = stream.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_lines(batch, target, schema)

    run_available(stream, handle, checkpoint)


def read_order_table(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(target).select(*ORDER_COLUMNS)


# Running totals -----------------------------------------------------------------------------------

DAILY_ITEM = Totals("sale_day int, vendor_item_id bigint, units bigint, lines bigint", ("sale_day", "vendor_item_id"),
                    ("units", "lines"))
DAILY_SALES = Totals("day bigint, quantity double", ("day",), ("quantity",))
ORDER_ITEM_LINES = Totals("order_id bigint, vendor_item_id bigint, lines bigint", ("order_id", "vendor_item_id"),
                          ("lines",))
ORDER_CANCELS = Totals("order_id bigint, cancels bigint, duty_cancels bigint", ("order_id",),
                       ("cancels", "duty_cancels"))


def daily_item_partial(batch: DataFrame) -> DataFrame:
    """Units and lines per (sale day, vendor item) within one batch."""
    return ops.line_keys(batch).groupBy("sale_day", "vendor_item_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines")
    )


def daily_sales_partial(batch: DataFrame) -> DataFrame:
    """Units per day within one batch of shop sales."""
    return batch.groupBy(day_key("sold_at").alias("day")).agg(F.sum("quantity").alias("quantity"))


def aggregate_stream(
    stream: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    partials: str,
    checkpoint: str,
    spec: Totals | None = None,
    compact_every: int = 50,
) -> None:
    """Reduce every batch with ``reduce`` and keep the partial results under ``partials``.

    With a ``spec``, every ``compact_every`` batches the partials are folded
    into a base, so reading the totals stays proportional to recent batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_partial(reduce(batch), batch_id, partials)
        if spec is not None and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, partials, spec)

    run_available(stream, handle, checkpoint)


def read_daily_item_totals(spark: SparkSession, partials: str) -> DataFrame:
    return read_totals(spark, partials, DAILY_ITEM).select(
        "sale_day", "vendor_item_id", F.col("units").cast("bigint").alias("units"),
        F.col("lines").cast("bigint").alias("lines"),
    )


def read_daily_sales(spark: SparkSession, partials: str) -> DataFrame:
    return read_totals(spark, partials, DAILY_SALES).orderBy("day")


# Cancellation rates over two streams -----------------------------------------------------------------


def lines_per_order_item(batch: DataFrame) -> DataFrame:
    """Order lines of one batch counted per (order, vendor item)."""
    return batch.groupBy(
        "order_id", zero_if_null("vendor_item_id", 0).cast("bigint").alias("vendor_item_id")
    ).agg(F.count(F.lit(1)).alias("lines"))


def cancels_per_order(batch: DataFrame, duty: str = ops.COUNTED_DUTY) -> DataFrame:
    """Cancellation rows of one batch per order: all of them and those whose duty is exactly ``duty``."""
    return ops.cancels_per_order(batch, duty)


def read_item_cancel_rate(spark: SparkSession, line_partials: str, cancel_partials: str) -> DataFrame:
    """Cancellation rate per vendor item from the per-order state both streams have written so far.

    A line of an order with k cancellation rows counts max(k, 1) joined rows,
    so the left-join fan-out is reproduced without listing it.
    """
    lines = read_totals(spark, line_partials, ORDER_ITEM_LINES)
    cancels = read_totals(spark, cancel_partials, ORDER_CANCELS)
    joined = lines.join(cancels, "order_id", "left")
    per_item = joined.groupBy("vendor_item_id").agg(
        F.sum(F.col("lines") * zero_if_null("duty_cancels", 0)).cast("bigint").alias("cancel_rows"),
        F.sum(F.col("lines") * F.greatest(zero_if_null("cancels", 0), F.lit(1))).cast("bigint").alias("joined_rows"),
    )
    return per_item.where(F.col("cancel_rows") >= 1).select(
        "vendor_item_id", "cancel_rows", "joined_rows", (F.col("cancel_rows") / F.col("joined_rows")).alias("cancel_rate")
    )
