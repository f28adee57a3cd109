import os

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tradelens.functions.columns import one_hot_array
from tradelens.plans import orders as order_plans
from tradelens.plans import streams
from tradelens.session import read_table
from tradelens.streaming import jobs


def _landing(spark, small, scratch, name, parts):
    """Split a table into file groups that land one after another in a folder."""
    df = read_table(spark, small, name)
    pieces = df.randomSplit([1.0] * parts, seed=5)
    folder = os.path.join(scratch, f"landing-{name}")
    return df.schema, folder, pieces


def test_order_ingest_resumes_without_loss_or_duplicates(spark, small, scratch):
    schema, folder, pieces = _landing(spark, small, scratch, "order_lines", 3)
    target, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for i, piece in enumerate(pieces):
        # Each landing also repeats a slice of earlier lines, as repeated export lines do.
        extra = pieces[0].limit(50) if i else piece.limit(0)
        piece.unionByName(extra).write.parquet(os.path.join(folder, f"part{i}"))
        stream = jobs.read_stream(spark, os.path.join(folder, "*"), schema, max_files=2)
        jobs.ingest_order_stream(stream, target, checkpoint)
    got = jobs.read_order_table(spark, target, schema)
    assert got.count() == got.select("serial_no").distinct().count()
    assert_same_rows(got, small, "SELECT DISTINCT * FROM order_lines")


def test_cancel_rate_streams_in_either_order(spark, small, scratch):
    lschema, lfolder, lpieces = _landing(spark, small, scratch, "order_lines", 2)
    cschema, cfolder, cpieces = _landing(spark, small, scratch, "order_cancels", 2)
    base = os.path.join(scratch, "rates")
    # Cancellations land before the lines of their orders, then the rest arrives.
    order = [("c", 0), ("l", 0), ("c", 1), ("l", 1)]
    for side, i in order:
        pieces, folder, schema = (cpieces, cfolder, cschema) if side == "c" else (lpieces, lfolder, lschema)
        pieces[i].write.parquet(os.path.join(folder, f"part{i}"))
        stream = jobs.read_stream(spark, os.path.join(folder, "*"), schema)
        if side == "c":
            jobs.aggregate_stream(
                stream, jobs.cancels_per_order, f"{base}/cancels", f"{base}/cc", jobs.ORDER_CANCELS, compact_every=1
            )
        else:
            jobs.aggregate_stream(
                stream, jobs.lines_per_order_item, f"{base}/lines", f"{base}/lc", jobs.ORDER_ITEM_LINES, compact_every=1
            )
    got = jobs.read_item_cancel_rate(spark, f"{base}/lines", f"{base}/cancels")
    assert_same_rows(got, small, order_plans.ITEM_CANCEL_RATE_SQL)


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    df = spark.range(10).select(F.lit(20240101).alias("day"), F.col("id").cast("double").alias("quantity"))
    path = os.path.join(scratch, "partials")
    jobs.write_partial(df.groupBy("day").agg(F.sum("quantity").alias("quantity")), 0, path)
    jobs.write_partial(df.groupBy("day").agg(F.sum("quantity").alias("quantity")), 0, path)
    assert spark.read.parquet(path).agg(F.sum("quantity")).first()[0] == 45.0


def test_compaction_keeps_totals_and_is_idempotent(spark, small, scratch):
    schema, folder, pieces = _landing(spark, small, scratch, "order_lines", 4)
    partials, checkpoint = os.path.join(scratch, "partials"), os.path.join(scratch, "ckpt")
    for i, piece in enumerate(pieces):
        piece.write.parquet(os.path.join(folder, f"part{i}"))
        stream = jobs.read_stream(spark, os.path.join(folder, "*"), schema)
        jobs.aggregate_stream(stream, jobs.daily_item_partial, partials, checkpoint, jobs.DAILY_ITEM, compact_every=2)
    jobs.compact(spark, partials, jobs.DAILY_ITEM)
    jobs.compact(spark, partials, jobs.DAILY_ITEM)
    bases = jobs._committed_ids(spark, os.path.join(partials, "_base"), "upto")
    assert bases and bases[-1] == max(jobs._committed_ids(spark, partials, "batch"))
    assert_same_rows(
        jobs.read_daily_item_totals(spark, partials), small, streams.STREAMING_DAILY_ITEM_QUANTITY_SQL
    )


def test_tables_stored_as_folders_stream_like_files(spark, tiny, scratch):
    for name in ("order_lines", "order_cancels", "shop_sales"):
        read_table(spark, tiny, name).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (streams.streaming_daily_item_quantity, streams.streaming_item_cancel_rate, streams.streaming_order_ingest):
        whole, parts = job(spark, tiny), job(spark, scratch)
        assert parts.count() == whole.count() > 0
        assert parts.exceptAll(whole).isEmpty()
    assert streams.streaming_daily_sales(spark, scratch).collect() == streams.streaming_daily_sales(spark, tiny).collect()


def test_one_hot_arrays_of_no_and_one_slot(spark):
    row = spark.range(1).select(one_hot_array(F.lit(0), 0).alias("none"), one_hot_array(F.lit(0), 1).alias("one")).first()
    assert (row.none, row.one) == ([], [1.0])
