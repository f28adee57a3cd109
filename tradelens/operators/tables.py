"""Generic table operations: distinct rows, latest-version upserts, seeded splits, ranks, key and column checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import hash_fraction
from tradelens.session import checkpointed


def distinct_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Distinct full rows, through SQL over the table as a view.

    Duplicates are removed with partial aggregation before the shuffle, so a
    row repeated many times costs one row per task.
    """
    return spark.sql("SELECT DISTINCT * FROM {t}", t=df)


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row that is greatest under ``order``.

    Written as ``max(struct(order..., row))`` per key, which is aggregated
    partially on each task, so a key with very many versions never needs all
    of them in one place.  Null ordering values rank lowest.
    """
    cols = [c for c in df.columns if c != key]
    ranked = df.select(
        key,
        F.struct(
            *[
                F.struct(o.isNotNull().alias("present"), o.alias("v")).alias(f"o{i}")
                for i, o in enumerate(order)
            ],
            F.struct(*cols).alias("row"),
        ).alias("best"),
    )
    best = ranked.groupBy(key).agg(F.max("best").alias("best"))
    return best.select(key, *[F.col(f"best.row.{c}").alias(c) for c in cols]).select(*df.columns)


def upsert_latest(current: DataFrame | None, incoming: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Merge ``incoming`` versions into ``current``, keeping the latest row per key.

    The merge is idempotent: applying it again to its own output, or with
    older versions added, gives the same table.
    """
    merged = incoming if current is None else current.unionByName(incoming)
    return latest_per_key(merged, key, order)


def split_by_hash(
    df: DataFrame,
    key_cols: Sequence[str | Column],
    weights: Sequence[float],
    names: Sequence[str],
    seed: int,
    col: str = "split",
) -> DataFrame:
    """Label each row with a split name, by a seeded hash of its key columns.

    The assignment depends only on the key values and the seed, never on
    partitioning, so it is reproducible and survives task retries.
    """
    total = float(sum(weights))
    u = hash_fraction(key_cols, seed)
    expr = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = F.when(u < bound, F.lit(name)) if expr is None else expr.when(u < bound, F.lit(name))
    last = F.lit(names[-1])
    expr = last if expr is None else expr.otherwise(last)
    return df.withColumn(col, expr)


def ranked_in_groups(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``df`` with each row's place in its group, from 1, under ``order``, which must leave no ties.

    Rows are first split into ranges of group and order.  Places are counted in
    each range, and what a group has in earlier ranges is added.  So a group of any
    size is ranked by many tasks.
    """
    ranges = df.repartitionByRange(F.col(group), *order).select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"))
    split = checkpointed(ranges, "ranges")
    key = F.col(f"row.{group}")
    counts = split.groupBy(key.alias("key"), "part").count()
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("key", F.col("part").alias("range"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    rows = split.select("row.*", F.struct("row", "part").alias("placed"))
    place = F.row_number().over(Window.partitionBy("placed.part", group).orderBy(*order))
    placed = rows.select("placed", place.alias("place"))
    joined = placed.join(earlier, F.col(f"placed.row.{group}").eqNullSafe(F.col("key")) & (F.col("placed.part") == F.col("range")))
    return joined.select("placed.row.*", (F.col("place") + F.col("earlier")).cast("int").alias(name))


def unmatched_keys(rows: DataFrame, key: str, known: DataFrame, known_key: str) -> DataFrame:
    """One row on how the keys of ``rows`` occur in ``known``.

    ``rows`` counts all rows, ``no_key`` those whose key is null or 0 (an empty id),
    ``unmatched_rows`` those with another key that doesn't occur, and
    ``unmatched_keys`` such keys.  Keys are counted before the join, so neither a
    frequent key nor the empty one travels row by row.
    """
    counts = rows.groupBy(F.nullif(F.col(key), F.lit(0)).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    found = known.select(F.col(known_key).alias("key"), F.lit(True).alias("found")).where("key != 0").distinct()
    joined = counts.join(found, "key", "left")
    empty, missing = F.col("key").isNull(), F.col("key").isNotNull() & F.col("found").isNull()
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")
    return joined.agg(
        total(F.lit(True)).alias("rows"),
        total(empty).alias("no_key"),
        total(missing).alias("unmatched_rows"),
        F.count_if(missing).alias("unmatched_keys"),
    )


def column_catalogue(df: DataFrame, markers: Sequence[str] = ("", "?", "NULL")) -> DataFrame:
    """Columns of a table with their missing values, counted in one scan.

    One row per column: ``position`` (from 1), ``column_name, type, rows, nulls``,
    and ``marked_missing``: rows in which a text column holds exactly one of ``markers``.
    """
    counts = []
    for field in df.schema.fields:
        column = df[f"`{field.name}`"]
        marked = column.isin(*markers) if field.dataType.simpleString() == "string" else F.lit(False)
        counts.append(F.struct(F.count_if(column.isNull()).alias("nulls"), F.count_if(marked).alias("marked_missing")))
    names = [
        F.struct(F.lit(i).alias("position"), F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("type"))
        for i, field in enumerate(df.schema.fields, 1)
    ]
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*counts).alias("counts"))
    both = found.select("rows", F.explode(F.arrays_zip(F.array(*names).alias("name"), F.col("counts").alias("count"))).alias("column"))
    return both.select("column.name.*", "rows", "column.count.*")
