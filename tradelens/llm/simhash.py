"""Near-duplicate documents by SimHash fingerprints, found through shared fingerprint blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.graph import connected_components, local_components
from tradelens.llm.storage import stored
from tradelens.session import read_table


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is set if it is set in over half the shingles' hashes.

    A-Z are lower-cased; words are runs between ASCII white space.  Repeated
    shingles count as often as they occur.  Fewer words than a shingle has make
    one shingle; no words (or a null) give 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    width = min(shingle, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(line[s : e - 1], 42) for s, e in zip(starts, ends[width - 1 :])), dtype=np.uint64
    )
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def text_fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """Fingerprint of a text, its 64 bits as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(text, shingle) for text in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprints(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def close_fingerprints(prints: DataFrame, max_distance: int = 3, blocks: int = 6) -> DataFrame:
    """Links ``a, b`` that join all fingerprints at ``max_distance`` or fewer differing bits into components.

    ``prints`` holds distinct fingerprints.  With ``blocks`` blocks of bits, a
    close pair agrees in at least ``blocks - max_distance`` of them.  So each
    fingerprint is listed under every choice of that many blocks, and only
    fingerprints with equal values in all blocks of a choice are compared.  Each
    such group reports a spanning forest of its close pairs, not all of them.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [
        sum((1 << edges[i + 1]) - (1 << edges[i]) for i in choice)
        for choice in combinations(range(blocks), blocks - max_distance)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    listed = prints.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed]))
    )
    placed = listed.repartition("pos", "col").sortWithinPartitions("pos", "col")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        key = None
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys = batch[["pos", "col"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            found = []
            for start, end in zip([0, *cuts], [*cuts, len(values)]):
                if key is not None and tuple(keys[start]) != key:
                    found.append(_forest(np.concatenate(held), max_distance))
                    held = []
                key = tuple(keys[start])
                held.append(values[start:end])
            yield _as_links(found)
        if held:
            yield _as_links([_forest(np.concatenate(held), max_distance)])

    return placed.mapInPandas(verify, "a long, b long")


def _forest(values: np.ndarray, max_distance: int) -> np.ndarray:
    """Links from each fingerprint to the first one of its component within this group."""
    if len(values) < 2:
        return np.empty((0, 2), dtype=np.int64)
    bits = values.view(np.uint64)
    labels = np.arange(len(values))
    for start in range(0, len(values), 256):
        near = np.bitwise_count(bits[start : start + 256, None] ^ bits[None, start:]) <= max_distance
        left, right = np.nonzero(near)
        labels = local_components(labels, left + start, right + start)
    linked = np.flatnonzero(labels != np.arange(len(values)))
    return np.column_stack([values[linked], values[labels[linked]]])


def _as_links(found: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame(np.concatenate([np.empty((0, 2), dtype=np.int64), *found]), columns=["a", "b"])


def with_groups(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``prints`` with ``group``, equal for all rows whose ``fingerprint`` is reachable by links."""
    links = close_fingerprints(prints.select("fingerprint").distinct(), max_distance)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(groups, "fingerprint", "left")
    return grouped.withColumn("group", F.coalesce("component", "fingerprint")).drop("component")


def near_duplicates(docs: DataFrame, *, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Near-duplicate groups of documents: ``doc_id, fingerprint`` (signed long)``, component_id``.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable by links.  Null
    and empty texts have fingerprint 0 and link like any other.  Rows with equal
    ids are kept as they are.  Only fingerprints travel, never texts, and equal
    fingerprints are compared once.  Other columns are ignored; an empty table
    gives an empty result.
    """
    prints = stored(docs.select("doc_id", text_fingerprint("text", shingle).alias("fingerprint")), "fingerprints")
    grouped = with_groups(prints, max_distance)
    # Stored, as Spark splits a large group among tasks only in a join of plain tables.
    grouped = stored(grouped, "grouped-documents")
    first = stored(grouped.groupBy("group").agg(F.min("doc_id").alias("component_id")), "groups")
    return grouped.join(first, "group").select("doc_id", "fingerprint", "component_id")


def unique_documents(docs: DataFrame, *, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, all columns kept.

    It is a row with the group's smallest id; one without an id stays only if no
    row of the group has any.  Ids may repeat, so rows are told apart by a number
    that is stored with them.
    """
    numbered = stored(
        docs.select(
            F.struct("*").alias("document"),
            text_fingerprint("text", shingle).alias("fingerprint"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "numbered-documents",
    )
    prints = numbered.select("fingerprint", "row", F.col("document.doc_id").alias("doc_id"))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint", "row")
    first = with_groups(prints, max_distance).groupBy("group").agg(F.min(place).alias("first")).select("first.row")
    return numbered.join(first, "row", "left_semi").select("document.*")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    groups = near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
