"""Remove long passages that repeat anywhere in a corpus, by blockwise sorting of the suffixes that can tie.

Two suffixes that agree in their first ``length`` bytes need not start at
comparable places, so sorting would have to take in every suffix.  A difference
cover avoids that: a set of residues modulo a period in which every difference
occurs.  Whatever their starts, two such suffixes then have, less than one
period on, a pair of sample places that lie equally far from both starts, with
the same bytes behind them.

1. The short strings at all sample places (one byte in eleven) are sorted, one
   bucket at a time.  Strings that occur once rank alone, and suffixes that only
   meet such samples can't tie.
2. A repeated sample is widened by half of what is missing, once to the left and
   once to the right; any tie holds one of the two.  They are sorted likewise.
3. The suffixes left are sorted by their first ``length`` bytes, again one
   bucket at a time; neighbours that tie are repeated.

Both sorts work on digests of the strings, as only ties matter here and not
which string comes first.  A bucket's size is a parameter, so memory is bounded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.session import read_table

#: A perfect difference set: every difference modulo the period occurs exactly once.
PERIOD = 133
COVER = np.array([0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109])
#: Text bytes that are worked on at once.
BLOCK_BYTES = 250_000
PARTS = "block long, bucket long, places binary, keys binary, names array<string>, ends array<long>"
SPANS = "text_id string, starts array<int>, ends array<int>"
#: Places in a block of texts, with the two hashes that give a string its bucket and its key there.
Keyed = tuple[np.ndarray, np.ndarray, np.ndarray]


def string_hashes(data: np.ndarray, places: np.ndarray, length: int, seed: int) -> np.ndarray:
    """64-bit hashes of the ``length``-byte strings at ``places``."""
    words = np.ndarray(max(0, len(data) - 7), dtype="<u8", buffer=data, strides=(1,))
    found = np.full(len(places), seed, dtype=np.uint64)
    for step in (*range(0, length - 7, 8), length - 8):
        found ^= words[places + step]
        found *= np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found * np.uint64(0xD6E8FEB86659FD93)


def hashes_everywhere(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """64-bit hashes of the ``length``-byte strings at every place of ``data`` where one fits.

    Hashes of short strings are joined into those of strings twice as long, so a
    place takes a few steps instead of one for every eight bytes.
    """
    found = np.ndarray(max(0, len(data) - 7), dtype="<u8", buffer=data, strides=(1,)) ^ np.uint64(seed)
    size = 8
    while size < length:
        step = min(size, length - size)
        left = found[: max(0, len(found) - step)] * np.uint64(0x9E3779B97F4A7C15)
        left ^= left >> np.uint64(32)
        left += found[step:]
        left *= np.uint64(0xD6E8FEB86659FD93)
        left ^= left >> np.uint64(29)
        found, size = left, size + step
    return found * np.uint64(0x9E3779B97F4A7C15)


def packed(bucket: np.ndarray, places: np.ndarray, keys: np.ndarray, width: int) -> Iterator[tuple[int, bytes, bytes]]:
    """For each bucket its places, as byte planes of their distances, and the first ``width`` bytes of its keys."""
    # Small numbers are sorted by their digits, several times as fast.
    order = np.argsort(bucket.astype(np.uint16) if len(bucket) and bucket.max() < 1 << 16 else bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for rows in np.split(order, cuts) if len(order) else ():
        steps = np.diff(places[rows], prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4)
        octets = keys[rows].astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width]
        yield int(bucket[rows[0]]), steps.T.tobytes(), octets.tobytes()


def repeated_strings(
    texts: DataFrame, keyed: Callable[..., Keyed], spans: Callable[..., tuple[np.ndarray, np.ndarray]], buckets: int, width: int
) -> DataFrame:
    """Spans (``text_id, starts, ends``) around the places whose strings occur elsewhere.

    ``texts`` has ``text_id, text`` and what else ``keyed`` needs.  ``keyed``
    picks the places of a block of texts and hashes their strings; ``spans``
    turns repeated places into spans.  Only keys travel: a bucket gets those of
    all blocks, sorts them, and tells each block which of its places tie.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in once_per_task(batches):
            if not len(batch):
                continue
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < len(ends):
                done = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, side="right")))
                part = batch.slice(first, last - first)
                data = np.frombuffer(b"".join(part["text"].to_pylist()), dtype=np.uint8)
                bounds = ends[first:last] - done
                places, bucket, keys = keyed(part, data, bounds)
                rows = list(packed((bucket % np.uint64(buckets)).astype(np.int64), places, keys, width))
                if rows:
                    names = part["text_id"].to_pylist()
                    rows = [(block, b, p, k, None, None) for b, p, k in rows]
                    rows.append((block, -1 - block, None, None, names, bounds.tolist()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=PARTS_NAMES
                    )
                block += 1
                first = last

    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int64())]

    def sort_bucket(group: pd.DataFrame) -> pd.DataFrame:
        if group["keys"].iloc[0] is None:
            return group
        octets = np.frombuffer(b"".join(group["keys"]), dtype=np.uint8).reshape(-1, width)
        keys = np.zeros((len(octets), 8), dtype=np.uint8)
        keys[:, :width] = octets
        keys = keys.view(np.uint64).ravel()
        order = np.argsort(keys)
        ties = keys[order[1:]] == keys[order[:-1]]
        tied = np.zeros(len(keys), dtype=bool)
        tied[order[1:][ties]] = tied[order[:-1][ties]] = True
        counts = group["keys"].str.len().to_numpy() // width
        found = []
        for steps, mine in zip(group["places"], np.split(tied, np.cumsum(counts)[:-1])):
            planes = np.frombuffer(steps, dtype=np.uint8).reshape(4, -1).T
            found.append(np.cumsum(np.ascontiguousarray(planes).view("<u4").ravel())[mine].astype("<u4").tobytes())
        answer = group.assign(places=found, keys=None)
        return answer[answer["places"].str.len() > 0]

    def restore(group: pd.DataFrame) -> pd.DataFrame:
        texts_row = group[group["bucket"] < 0].iloc[0]
        places = np.frombuffer(b"".join(group.loc[group["bucket"] >= 0, "places"]), dtype="<u4").astype(np.int64)
        places = np.sort(places)
        bounds = np.asarray(texts_row["ends"], dtype=np.int64)
        text = np.searchsorted(bounds, places, side="right")
        begin = np.concatenate([[0], bounds[:-1]])[text]
        starts, ends = spans(places - begin, bounds[text] - begin)
        good = ends > starts
        if not good.any():
            return pd.DataFrame({"text_id": [], "starts": [], "ends": []}, dtype=object)
        text, starts, ends = text[good], starts[good], ends[good]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (starts[1:] > ends[:-1])
        firsts = np.flatnonzero(new)
        merged = pd.DataFrame({"text": text[firsts], "starts": starts[firsts], "ends": ends[np.append(firsts[1:], len(text))[: len(firsts)] - 1]})
        rows = merged.groupby("text").agg(list).reset_index()
        return pd.DataFrame({"text_id": [texts_row["names"][i] for i in rows["text"]], "starts": rows["starts"], "ends": rows["ends"]})

    sent = texts.mapInArrow(send, PARTS)
    told = sent.groupBy("bucket").applyInPandas(sort_bucket, PARTS)
    return told.groupBy("block").applyInPandas(restore, SPANS)


PARTS_NAMES = ["block", "bucket", "places", "keys", "names", "ends"]


def once_per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose ``text_id`` the task has not had yet, so that thousands of copies don't travel."""
    seen: set[str] = set()
    for batch in batches:
        new = []
        for name in batch["text_id"].to_pylist():
            new.append(name not in seen)
            seen.add(name)
        yield batch.filter(pa.array(new, pa.bool_()))


def named_texts(docs: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """``text_id`` (a digest) and ``text`` as bytes, a null text being empty."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(*columns, F.md5(text).alias("text_id"), text.alias("text"))


def repeated_passages(docs: DataFrame, length: int = 200, bucket_bytes: int = 16_000_000) -> tuple[DataFrame, DataFrame]:
    """Byte spans of each distinct text that lie in a ``length``-byte string occurring more than once.

    Returns the spans (``text_id, starts, ends``; texts without any are left out)
    and the texts that may have some (``text_id, text``).  A text that several
    documents share counts once here.  ``length`` must be 200 or more for
    samples long enough to be rare.
    """
    sample = length - PERIOD + 1
    if sample < 64:
        raise ValueError("length must be at least 196")
    texts = named_texts(docs).where(F.length("text") >= length)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // bucket_bytes + 1)

    def samples(part: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> Keyed:
        begins = np.concatenate([[0], bounds[:-1]])
        grid = (np.arange(0, int(np.diff(bounds, prepend=0).max()), PERIOD)[:, None] + COVER).ravel()
        fits = np.searchsorted(grid, bounds - begins - sample, side="right")
        places = np.concatenate([begin + grid[:n] for begin, n in zip(begins, fits)])
        found = string_hashes(data, places, sample, 1)
        return places, found >> np.uint64(40), found << np.uint64(24)

    def listed(part: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
        """The places that a block's spans hold."""
        begins = np.repeat(np.concatenate([[0], bounds[:-1]]), pc.list_value_length(part["starts"]).to_numpy())
        starts = part["starts"].flatten().to_numpy() + begins
        ends = part["ends"].flatten().to_numpy() + begins
        sizes = ends - starts
        return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    half = (sample + length) // 2

    def widened(part: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> Keyed:
        samples_at = listed(part, bounds)
        text = np.searchsorted(bounds, samples_at, side="right")
        back = samples_at - (half - sample)
        places = np.union1d(
            samples_at[samples_at + half <= bounds[text]], back[back >= np.concatenate([[0], bounds[:-1]])[text]]
        )
        found = string_hashes(data, places, half, 4)
        return places, found >> np.uint64(40), found << np.uint64(24)

    def suffixes(part: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> Keyed:
        places = listed(part, bounds)
        buckets, keys = (hashes_everywhere(data, length, seed)[places] for seed in (2, 3))
        return places, buckets >> np.uint64(8), keys

    alone = lambda places, size: (places, places + 1)
    before = lambda places, size: (np.maximum(places - (length - half), 0), np.minimum(places, size - length) + 1)
    covered = lambda places, size: (places, places + length)

    samples_met = stored(repeated_strings(texts, samples, alone, buckets, 5), "samples")
    suspected = stored(_with_spans(texts.mapInArrow(once_per_task, "text_id string, text binary"), samples_met), "suspected-texts")
    starts_met = stored(repeated_strings(suspected, widened, before, buckets, 5), "suffixes")
    suspected = stored(_with_spans(suspected.select("text_id", "text"), starts_met), "suspected-texts")
    found = stored(repeated_strings(suspected, suffixes, covered, buckets, 7), "repeated-passages")
    return found, suspected.select("text_id", "text")


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Texts that have spans, each once, with these."""
    once = spans.groupBy("text_id").agg(F.first("starts").alias("starts"), F.first("ends").alias("ends"))
    return texts.join(once, "text_id").dropDuplicates(["text_id"])


def cut(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """``text`` without the given spans."""
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def shared_texts(docs: DataFrame, length: int) -> DataFrame:
    """``text_id`` of the texts of ``length`` bytes or more that several rows have: all of their bytes repeat.

    They are stored, as Spark splits the copies of a text among tasks only in a join of plain tables.
    """
    ids = named_texts(docs).where(F.length("text") >= length).select("text_id")
    return stored(ids.groupBy("text_id").count().where("count > 1").select("text_id", F.lit(True).alias("shared")), "shared-texts")


def passage_digests(docs: DataFrame, length: int = 200) -> DataFrame:
    """What removing repeated passages leaves of every document.

    Removed is each byte covered by a ``length``-byte string that also starts
    anywhere else, in the same document or another.  Texts are taken as UTF-8;
    a null one is empty.  Returns a row for each input row: ``doc_id, n_bytes,
    n_removed, n_spans`` (maximal removed runs) and ``kept_sha256`` of the bytes
    left.  Other columns are ignored; an empty table gives an empty result.
    """
    spans, suspected = repeated_passages(docs, length)

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def digests(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(texts, starts, ends):
            kept = cut(text, a, b)
            rows.append((len(text) - len(kept), len(a), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256"])

    partly = stored(suspected.join(spans, "text_id").select("text_id", digests("text", "starts", "ends").alias("cut")), "cut-texts")
    whole = named_texts(docs, ("doc_id",)).select(
        "doc_id", "text_id", F.length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256")
    )
    known = whole.join(shared_texts(docs, length), "text_id", "left").join(partly, "text_id", "left")
    gone = F.col("shared").isNotNull()
    return known.select(
        "doc_id",
        "n_bytes",
        F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("cut.n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, F.lit(1)).otherwise(F.coalesce("cut.n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("cut.kept_sha256", "sha256")).alias("kept_sha256"),
    )


def without_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all rows and columns are kept.

    A character that a cut splits is removed whole.  Null texts stay null.
    ``n_chars``, if there is such a column, follows the new text.
    """
    spans, _ = repeated_passages(docs, length)

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([cut(text, a, b).decode("utf-8", "ignore") for text, a, b in zip(texts, starts, ends)])

    spans = stored(spans.join(shared_texts(docs, length), "text_id", "full"), "cuts")
    rows = docs.select(F.struct("*").alias("row"), F.md5(F.col("text").cast("binary")).alias("text_id"))
    found = rows.join(spans, "text_id", "left")
    none = F.array().cast("array<int>")
    octets = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    left = shortened(octets, F.coalesce("starts", none), F.coalesce("ends", none))
    text = F.when(F.col("shared"), F.lit("")).when(F.col("starts").isNotNull(), left).otherwise(F.col("row.text"))
    changed = found.select("row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Removal of passages of 200 bytes or more that repeat anywhere in ``documents``."""
    return passage_digests(read_table(spark, root, "documents").select("doc_id", "text"))
