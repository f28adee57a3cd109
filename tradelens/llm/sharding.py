"""Shards of nearly equal bytes, by sampled splitters over a range-partitioned key."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.session import read_table

ROW_BYTES = 16


def sampled_splitters(rows: DataFrame, total: int, ranges: int, per_range: int, seed: int) -> list[int]:
    """Keys that cut ``rows`` (``key, size``) into about ``ranges`` ranges of equal size.

    A row is drawn with a chance in proportion to its size, about ``per_range``
    rows for each range, so the quantiles of the drawn keys are quantiles of the
    bytes.  Only the drawn keys, a number set by the two parameters, reach the
    driver.
    """
    if ranges < 2 or not total:
        return []
    chance = F.col("size") * (ranges * per_range / total)
    drawn = rows.where(F.pmod(F.xxhash64(F.lit(seed), "key", "doc_id"), F.lit(1 << 30)) / (1 << 30) < chance)
    keys = np.sort(np.array([row.key for row in drawn.select("key").collect()], dtype=np.int64))
    if not len(keys):
        return []
    return np.unique(keys[np.arange(1, ranges) * len(keys) // ranges]).tolist()


def in_ranges(rows: DataFrame, splitters: list[int]) -> DataFrame:
    """``rows`` with ``part``, the number of splitters at or below the key."""
    bounds = np.array(splitters, dtype=np.int64)

    @F.pandas_udf("int")
    def part(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right").astype(np.int32))

    return rows.withColumn("part", part("key"))


def balanced_ranges(rows: DataFrame, ranges: int, per_range: int = 50, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their range ``part``, and the totals ``part, rows, bytes`` of the ranges.

    A range that holds over twice its share is subdivided by splitters drawn
    from its own rows, until none is left or the rows of one key fill it.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters = sampled_splitters(rows, total, ranges, per_range, seed)
    while True:
        placed = in_ranges(rows, splitters)
        totals = placed.groupBy("part").agg(
            F.count("*").alias("rows"), F.sum("size").alias("bytes"), F.min("key").alias("lo"), F.max("key").alias("hi")
        )
        found = totals.collect()
        more = set(splitters)
        for row in found:
            if row.bytes > 2 * total / ranges and row.lo < row.hi and row.rows > 1:
                pieces = int(np.ceil(row.bytes * ranges / total))
                inside = rows.where(F.col("key").between(row.lo, row.hi))
                more.update(sampled_splitters(inside, row.bytes, pieces, per_range, seed + 1) or [row.hi])
        if len(more) == len(splitters):
            spark = rows.sparkSession
            return placed, spark.createDataFrame([(r.part, r.rows, r.bytes) for r in found], "part int, rows long, bytes long")
        splitters = sorted(more)
        seed += 1


def assign_shards(
    docs: DataFrame, *, shards: int = 40, range_rows: int = 500_000, min_ranges: int = 200, whole_group: float = 0.05, seed: int = 42
) -> DataFrame:
    """Shard and slot of every document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 16.  All shards get nearly the same
    bytes: they differ from the mean by about one document, or by one group of
    equal texts.  Such a group stays in one shard unless it is larger than
    ``whole_group`` times a shard.  ``slot`` counts each shard's documents from 0
    without gaps.

    The key is a hash of the text, then one of the id, so equal texts are
    neighbours and yet one large group of them spreads over many ranges.  Each
    range is summed by itself, and the totals of the ranges link them.  There is a
    range for every ``range_rows`` rows, ``min_ranges`` at least, so a range stays
    small while the corpus grows, and the driver sees about 50 keys for each.
    Texts never travel.  A null text has 0 bytes and checksum 0; rows with equal
    ids are separate rows; other columns are ignored; an empty table gives an
    empty result.
    """
    text_hash = F.shiftright(F.xxhash64("text"), 24)
    rows = stored(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
            F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
            (text_hash * (1 << 24) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24))).alias("key"),
        ),
        "shard-sizes",
    )
    placed, totals = balanced_ranges(rows, max(min_ranges, rows.count() // range_rows), seed=seed)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy("key", "doc_id", "text_crc32", "size")
    running = placed.select(
        "*",
        F.row_number().over(inside).alias("row"),
        F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
    )
    ordered = stored(
        running.join(F.broadcast(offsets), "part").select(
            "doc_id",
            "size",
            "text_crc32",
            F.shiftright("key", 24).alias("same_text"),
            (F.col("rows_before") + F.col("row") - 1).alias("place"),
            (F.col("bytes_before") + F.col("end") - F.col("size") / 2).alias("middle"),
            "total",
        ),
        "shard-order",
    )
    share = F.col("total") / shards
    groups = (
        ordered.groupBy("same_text")
        .agg(
            F.sum("size").alias("group_size"),
            F.count("*").alias("copies"),
            F.min(F.col("middle") - F.col("size") / 2).alias("group_start"),
            F.max("total").alias("total"),
        )
        .where((F.col("copies") > 1) & (F.col("group_size") <= whole_group * share))
        .select("same_text", (F.col("group_start") + F.col("group_size") / 2).alias("group_middle"))
    )
    anchor = F.coalesce("group_middle", "middle")
    cut = ordered.join(groups, "same_text", "left").withColumn("shard", F.floor(anchor / share).cast("int"))
    firsts = cut.groupBy("shard").agg(F.min("place").alias("first_place"))
    return cut.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write ``docs`` to the new folder ``path``, one subfolder ``shard=N`` for each shard, in slot order.

    Every row is written once, whether ids repeat or not.  A column ``shard`` of
    ``docs`` is left out, as the folders take its name.
    """
    kept = F.struct(*[c for c in docs.columns if c.lower() != "shard"])
    rows = stored(docs.select(kept.alias("row"), "text", F.monotonically_increasing_id().alias("number")), "numbered-documents")
    plan = assign_shards(rows.select(F.col("number").alias("doc_id"), "text"), **options)
    plan = plan.select(F.col("doc_id").alias("number"), "shard", "slot")
    placed = rows.select("row", "number").join(plan, "number").repartition("shard").sortWithinPartitions("shard", "slot")
    placed.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of nearly equal bytes over all ``documents``."""
    placed = assign_shards(read_table(spark, root, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
