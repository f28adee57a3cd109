"""Near-duplicate embeddings: an exact cosine join over cells around pivot vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.graph import connected_components, local_components
from tradelens.llm.storage import stored
from tradelens.session import read_table

#: Slack, in radians, for rounding in the bounds that send a vector to a cell.
SLACK = 1e-6


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Usable vectors, equal ones once: ``node, embedding, copies, first_id``.

    Vectors that are null, empty or zero, or hold null or non-finite
    components, can't link and are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    once = usable.groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    return stored(once.withColumn("node", F.monotonically_increasing_id()), "vectors")


def visits(home: np.ndarray, block: int) -> np.ndarray:
    """Whether vectors living in block ``home`` go to ``block``, or its vectors come to them: one of the two for any two blocks."""
    return (home != block) & ((home < block) == ((home + block) % 2 == 1))


def linked_vectors(
    nodes: DataFrame, min_cosine: float = 0.9, *, cell_rows: int = 4096, max_pivots: int = 512, block_rows: int = 8192
) -> DataFrame:
    """All links among distinct vectors of one dimension, summed up where they are found.

    Returns rows ``a, b, links``: with ``b`` null, ``links`` other vectors (copies
    counted) found near ``a`` in one task; else a link of a spanning forest of the
    near pairs.  A vector without near ones has no row.

    Every vector lives in the cell of its nearest pivot.  A cell may hold a
    partner of it only if its angle to the cell's pivot is at most the cell's
    radius plus the link angle, and at most its angle to its own pivot plus twice
    the link angle, by the triangle inequality on angles.  Large cells are split
    into blocks.  Of two blocks that may link, one sends its vectors to the other,
    so each pair is compared once.  The guests of a block are dealt to parts, so
    that no task holds more than ``block_rows`` residents or guests.
    """
    count = nodes.count()
    if not count:
        return nodes.sparkSession.createDataFrame([], "a long, b long, links long")
    reach = float(np.arccos(min_cosine)) + SLACK
    wanted = min(max_pivots, -(-count // cell_rows))
    pivots = unit_rows(pd.Series([r[0] for r in nodes.orderBy(F.xxhash64("node")).limit(wanted).select("embedding").collect()]))

    def angles(batch: pd.DataFrame) -> np.ndarray:
        return np.arccos(np.clip(unit_rows(batch["embedding"]) @ pivots.T, -1, 1))

    def homes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                to = angles(batch)
                yield pd.DataFrame({"cell": to.argmin(axis=1), "angle": to.min(axis=1)})

    cells = nodes.select("embedding").mapInPandas(homes, "cell int, angle double").groupBy("cell")
    radius, blocks = np.full(len(pivots), -np.inf), np.ones(len(pivots), dtype=int)
    for row in cells.agg(F.max("angle").alias("radius"), F.count("*").alias("n")).collect():
        radius[row.cell], blocks[row.cell] = row.radius, -(-row.n // block_rows)
    cell_of, first_block = np.repeat(np.arange(len(pivots)), blocks), np.cumsum(blocks) - blocks

    def placed(batch: pd.DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each vector's home block, and the rows that visit each block."""
        to = angles(batch)
        own = to.argmin(axis=1)
        home = first_block[own] + batch["node"].to_numpy() % blocks[own]
        near = (to <= radius + reach) & (to <= to.min(axis=1, keepdims=True) + 2 * reach)
        return home, [np.flatnonzero(near[:, cell] & visits(home, block)) for block, cell in enumerate(cell_of)]

    def guest_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(len(cell_of), dtype=np.int64)
        for batch in batches:
            if len(batch):
                found += [len(guests) for guests in placed(batch)[1]]
        yield pd.DataFrame({"block": np.arange(len(cell_of)), "n": found})

    parts = np.ones(len(cell_of), dtype=int)
    guests_of = nodes.select("node", "embedding").mapInPandas(guest_counts, "block int, n long").groupBy("block")
    for row in guests_of.agg(F.sum("n").alias("n")).collect():
        parts[row.block] = max(1, -(-row.n // block_rows))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            home, visitors = placed(batch)
            node = batch["node"].to_numpy()
            for block, guests in enumerate(visitors):
                if len(guests):
                    yield batch.iloc[guests].assign(block=block, part=node[guests] // 7 % parts[block], guest=True)
            for part in range(parts[home].max()):
                rows = np.flatnonzero(parts[home] > part)
                yield batch.iloc[rows].assign(block=home[rows], part=part, guest=False)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("guest")
        unit, copies, ids = unit_rows(group["embedding"]), group["copies"].to_numpy(), group["node"].to_numpy()
        residents, links, labels = int((~group["guest"]).sum()), np.zeros(len(ids)), np.arange(len(ids))
        for start in range(0, residents, 128):
            # Residents meet the guests of every part, but one another in the first part only.
            after = start if group["part"].iloc[0] == 0 else residents
            near = unit[start : min(start + 128, residents)] @ unit[after:].T >= min_cosine
            left, right = np.divmod(np.flatnonzero(near), max(1, near.shape[1]))
            left, right = left + start, right + after
            left, right = left[left < right], right[left < right]
            links += np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
            labels = local_components(labels, left, right)
        linked, hung = np.flatnonzero(links), np.flatnonzero(labels != np.arange(len(ids)))
        sums = pd.DataFrame({"a": ids[linked], "b": None, "links": links[linked]})
        forest = pd.DataFrame({"a": ids[hung], "b": ids[labels[hung]], "links": 0})
        return pd.concat([sums.astype("Int64"), forest.astype("Int64")])

    keys = "block int, part int, guest boolean"
    sent = nodes.select("node", "embedding", "copies").mapInPandas(
        spread, f"node long, embedding {nodes.schema['embedding'].dataType.simpleString()}, copies long, {keys}"
    )
    return sent.groupBy("block", "part").applyInPandas(compare, "a long, b long, links long")


def embedding_groups(vectors: DataFrame, min_cosine: float = 0.9, **options) -> DataFrame:
    """Near-duplicate groups of ``vectors`` (``vec_id, embedding``): ``vec_id, n_links, component_id, kept``.

    Two vectors link if their cosine, in double precision, is ``min_cosine`` or
    more; ``n_links`` counts the others a vector links with.  ``component_id`` is
    the smallest ``vec_id`` reachable by links and ``kept`` marks that vector.
    Vectors that can't be compared (null, zero, null or non-finite components)
    link with nothing.  Vectors of different length don't link either.  Repeated
    rows are vectors of their own; other columns are ignored; an empty table
    gives an empty result.
    """
    nodes = distinct_vectors(vectors)
    sizes = [r[0] for r in nodes.select(F.size("embedding")).distinct().collect()]
    found = nodes.sparkSession.createDataFrame([], "a long, b long, links long")
    for size in sizes:
        found = found.unionByName(linked_vectors(nodes.where(F.size("embedding") == size), min_cosine, **options))
    found = stored(found, "vector-links")
    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    grouped = nodes.join(links, "node", "left").join(groups, "node", "left")
    grouped = grouped.withColumn("group", F.coalesce("component", "node"))
    grouped = grouped.withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    firsts = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    known = grouped.join(firsts, "group").select("embedding", "n_links", "component_id")
    return vectors.select("vec_id", "embedding").join(known, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all rows of ``embeddings``, at a cosine of 0.9 or more."""
    return embedding_groups(read_table(spark, root, "embeddings"))
