"""Mix document sources to target weights, with exact quotas in every output shard.

Every source's documents stand in a fixed pseudo-random order (by a hash of
their id), cut into blocks of equal word counts.  A source whose target exceeds
its size is gone through again from the start.  A splitting tree divides the
drawn blocks among the output shards: at each node one multivariate
hypergeometric draw decides how many blocks of each source go left, so every
shard gets exact block quotas and the quotas of all shards add up to each
source's total.  Each shard then takes its own run of the permuted blocks and
shuffles it locally, so texts travel once, to their shard, and are never sorted
as a whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: str | Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = 1.5, ceiling: float = 2.0
) -> DataFrame:
    """Target size of each source: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``).  Sources in code
    point order, null last, take the weights in turn and share ``share`` times
    the total size.  No target exceeds ``ceiling`` times its source's size; what
    is cut off there is shared among the others by weight.

    In order of ceiling per weight, the sources held at their ceiling come
    first, so running sums over that order tell which they are.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("w", F.get(cycle, (F.row_number().over(order) - 1) % len(weights))).withColumn(
        "cap", ceiling * F.col("source_size")
    )
    ahead = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()
    level = (
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(ahead), F.lit(0.0))
    ) / (F.sum("w").over(everything) - F.coalesce(F.sum("w").over(ahead), F.lit(0.0)))
    capped = weighted.withColumn("capped", F.col("cap") / F.col("w") <= level)
    held = lambda value: F.coalesce(F.sum(F.when(F.col("capped"), F.col(value))).over(everything), F.lit(0.0))
    free = F.sum("w").over(everything) - held("w")
    rate = (share * F.sum("source_size").over(everything) - held("cap")) / F.when(free > 0, free)
    return capped.select(
        "source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(rate * F.col("w")).alias("target")
    )


def shard_quotas(drawn: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source for each shard: a ``shards`` x ``sources`` array whose columns sum to ``drawn``.

    The tree halves a range of shards; the left half gets its share of all
    blocks, made up of sources as a draw without replacement would.
    """
    random = np.random.default_rng(seed)

    def split(blocks: np.ndarray, n: int) -> list[np.ndarray]:
        if n == 1:
            return [blocks]
        left = n // 2
        taken = random.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // n, method="marginals")
        return split(taken, left) + split(blocks - taken, n - left)

    return np.array(split(np.asarray(drawn, dtype=np.int64), shards))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """How often the mix takes each document, and for which shards.

    Returns one row per document: ``doc_id, source, size`` (words),
    ``source_size, target`` (words, of its source) and ``shards``, the output
    shard of each time the document is taken (an empty list when it is not).
    The words taken from a source differ from its target by less than one
    document.  The same input gives the same mix.  ``options`` are those of
    ``planned_shards``.  Null ids and null sources are values like any other; a
    null text has size 0; rows with equal ids get their own places in the order.
    An empty table gives an empty result.  Other columns are ignored.
    """
    return planned_shards(docs, **options)[0]


def planned_shards(
    docs: DataFrame,
    *,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = 1.5,
    ceiling: float = 2.0,
    shards: int = 16,
    shard_words: int = 10_000_000,
    blocks: int = 1000,
    buckets: int = 1024,
    seed: int = 42,
) -> tuple[DataFrame, int]:
    """The table of ``mixed_documents``, and the number of shards.

    There are ``shards`` shards, or more if they would else have over
    ``shard_words`` words.  Each source is cut into ``blocks`` blocks, or more if
    a shard would else get under 50 of them.  ``buckets`` splits a source's
    documents for the running word count, so that no source is summed in one
    task.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            word_count("text").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("place"),
        ).withColumn("bucket", F.shiftrightunsigned("place", 40) % buckets),
        "mix-sizes",
    )
    parts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, ceiling)

    plan = [row for row in targets.orderBy(F.col("source").asc_nulls_last()).collect()]
    shards = max(shards, int(np.ceil(sum(row.target or 0.0 for row in plan) / shard_words)))
    blocks = max(blocks, 50 * shards)
    drawn = np.array([_blocks_drawn(row.source_size, row.target, blocks) for row in plan], dtype=np.int64)
    ends = shard_quotas(drawn, shards, seed).cumsum(axis=0) if plan else np.zeros((shards, 0), dtype=np.int64)
    quotas = spark.createDataFrame(
        [(r.source, r.source_size, r.target, ends[:, i].tolist()) for i, r in enumerate(plan)],
        "source string, source_size long, target double, ends array<long>",
    )

    inside = (
        Window.partitionBy("source", "bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("d")
    placed = placed.join(
        starts.alias("s"),
        F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.bucket") == F.col("s.bucket")),
    ).select("d.doc_id", "d.source", "d.size", (F.col("within") + F.col("start")).alias("at"))
    joined = placed.alias("d").join(quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source")))
    passes = F.sequence(F.lit(0), F.lit(int(np.ceil(ceiling))))
    middle = lambda k: F.col("at") + k * F.col("source_size") + F.col("size") / 2
    taken = F.filter(passes, lambda k: middle(k) < F.col("target"))
    block = lambda k: F.floor(middle(k) * blocks / F.col("source_size"))
    steps = F.lit([1 << i for i in reversed(range(shards.bit_length()))])
    passed = lambda at, step, k: F.coalesce(F.get("ends", at + step - 1) <= block(k), F.lit(False))
    shard = lambda k: F.aggregate(steps, F.lit(0), lambda at, step: F.when(passed(at, step, k), at + step).otherwise(at))
    found = joined.select(
        "doc_id", "d.source", "size", "source_size", "target", F.transform(taken, shard).alias("shards")
    )
    return found, shards


def _blocks_drawn(size: int, target: float, blocks: int) -> int:
    """Blocks that a source's target reaches into; a block is ``size / blocks`` words."""
    return int(np.ceil(target * blocks / size)) if size else 0


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: every document as often as the mix takes it, with all its columns.

    Rows with equal ids are taken as one document would be: each as often as the
    first of them.  Every partition is one shard, with its quota of each source,
    and its rows are shuffled; written out, each file is a shard.
    """
    planned, shards = planned_shards(docs, **options)
    plan = planned.groupBy("doc_id").agg(F.max("shards").alias("shards"))
    plan = plan.select(F.col("doc_id").alias("planned_id"), F.posexplode("shards").alias("copy", "shard"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("mixed_id"))
    joined = rows.join(plan, F.col("mixed_id").eqNullSafe(F.col("planned_id")))
    placed = joined.repartitionById(shards, "shard").sortWithinPartitions(F.xxhash64("copy", "mixed_id"))
    return placed.select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all ``documents`` takes."""
    mixed = mixed_documents(read_table(spark, root, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards"
    )
